"""Grade documents with an ordinal regression fitted on graded ratings.

One weight vector over hashed text features serves every grade; ordered
thresholds cut the score into grades (a cumulative-link model), so a document
gets an expected grade and the probability of reaching a given grade.  The
features are words, word endings and immediate word repetitions, averaged over the text's words, so length has no influence of its own.

Defined results: a text without words (null, empty, only white space) has
expected grade 0 and tail probability 0; without any usable rating every
document with words gets the top grade.  Ratings with a null are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.textbytes import blocks, byte_view, mix, prefix_sums, rows_of, span_hash, table_path, word_spans

FEATURE_BITS = 16
RATED_ROWS = 8000
"""Ratings used for fitting at most, chosen by a hash of doc_id."""

SMOOTHING_WORDS = 4.0
"""Neutral words added to every text, so that a few words decide little."""


REPEATED = np.uint64(12345 << 40)
"""Feature of a word that equals the word before it."""


@dataclass(frozen=True)
class GradeModel:
    """Hashed-feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up, one column per grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -60, 60)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hashed column of every feature occurrence, and the words per row."""
    data, off = byte_view(texts)
    starts, ends, first = word_spans(data, off)
    row = rows_of(first)
    sums = prefix_sums(data)
    word = span_hash(sums, starts, ends)
    ending = mix(span_hash(sums, np.maximum(starts, ends - 3), ends) + np.uint64(1))
    again = np.zeros(len(row), bool)
    again[1:] = (row[1:] == row[:-1]) & (word[1:] == word[:-1])
    word[again] = REPEATED  # a repetition counts as such, whatever the word
    rows = np.concatenate([row, row[~again]])
    columns = np.concatenate([word, ending[~again]]) >> np.uint64(64 - FEATURE_BITS)
    return rows, columns.astype(np.int64), np.diff(first)


def _rated_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            rows, columns, words = text_features(part["text"])
            key, count = np.unique((rows << FEATURE_BITS) + columns, return_counts=True)
            cuts = np.searchsorted(key >> FEATURE_BITS, np.arange(len(part) + 1))
            value = (count / (words[key >> FEATURE_BITS] + SMOOTHING_WORDS)).astype(np.float32)
            offsets = pa.array(cuts, pa.int32())
            yield pa.RecordBatch.from_pydict({
                "grade": part["grade"],
                "columns": pa.ListArray.from_arrays(offsets, pa.array((key & ((1 << FEATURE_BITS) - 1)).astype(np.int32))),
                "shares": pa.ListArray.from_arrays(offsets, pa.array(value)),
            })


def fit_grades(docs: DataFrame, ratings: DataFrame, rated_rows: int = RATED_ROWS, steps: int = 150) -> GradeModel | None:
    """Fit on at most ``rated_rows`` rows of ``ratings`` (``doc_id``, integer ``grade`` from 0 up)."""
    rated = (ratings.where("grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rated_rows))
    table = (docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(rated), "doc_id")
             .select("grade", "text")
             .mapInArrow(_rated_features, "grade int, columns array<int>, shares array<float>").toArrow())
    if not table.num_rows or len(np.unique(table["grade"].to_numpy())) < 2:
        return None
    table = table.combine_chunks()
    grade = table["grade"].to_numpy()
    size = np.asarray(table["columns"].combine_chunks().value_lengths())
    row = np.repeat(np.arange(len(grade)), size)
    column = np.asarray(table["columns"].combine_chunks().flatten())
    share = np.asarray(table["shares"].combine_chunks().flatten()).astype(np.float64)
    return _cumulative_link(grade, row, column, share, steps)


def _cumulative_link(grade, row, column, share, steps: int, decay: float = 1e-4) -> GradeModel:
    """Minimise the penalised negative log likelihood with Adam over all rated rows."""
    top, n = int(grade.max()), len(grade)
    below = np.array([np.mean(grade < k) for k in range(1, top + 1)]).clip(0.01, 0.99)
    weights, cut = np.zeros(1 << FEATURE_BITS), np.log(below / (1 - below))
    cut = np.maximum.accumulate(cut + 1e-3 * np.arange(top))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, cut)]
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[column] * share, n)
        reach = 1 / (1 + np.exp(np.clip(score[:, None] - cut, -60, 60)))  # chance of a grade below each threshold
        edge = np.concatenate([np.zeros((n, 1)), reach, np.ones((n, 1))], axis=1)
        slope = edge * (1 - edge)
        at = np.arange(n)
        chance = np.maximum(edge[at, grade + 1] - edge[at, grade], 1e-9)
        pull = (slope[at, grade + 1] - slope[at, grade]) / chance / n
        cut_grad = np.zeros((n, top + 2))
        cut_grad[at, grade + 1] -= slope[at, grade + 1] / chance / n
        cut_grad[at, grade] += slope[at, grade] / chance / n
        grads = (np.bincount(column, pull[row] * share, len(weights)) + decay * weights / n, cut_grad.sum(0)[1:-1])
        for value, grad, (mean, square), rate in zip((weights, cut), grads, moments, (0.5, 0.05)):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        cut[:] = np.maximum.accumulate(cut)
    return GradeModel(weights.astype(np.float32), cut)


def grade_texts(model: GradeModel | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Expected grade of each text and its tail probabilities, one column per grade from 1 up."""
    rows, columns, words = text_features(texts)
    if model is None:
        tails = (words > 0).astype(float)[:, None]
    else:
        total = np.bincount(rows, model.weights[columns], len(words))
        tails = model.tails(total / (words + SMOOTHING_WORDS)) * (words > 0)[:, None]
    return tails.sum(1), tails


def grade_documents(docs: DataFrame, model: GradeModel | None, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """Return ``doc_id, expected_grade, tail_probability, kept`` for every document.

    ``tail_probability`` is the chance of ``least_grade`` or better; a
    document is kept from ``least_chance`` on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                expected, tails = grade_texts(model, part["text"])
                tail = tails[:, min(least_grade, tails.shape[1]) - 1]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "expected_grade": pa.array(expected),
                    "tail_probability": pa.array(tail), "kept": pa.array(tail >= least_chance)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, expected_grade double, tail_probability double, kept boolean")


def keep_graded(docs: DataFrame, model: GradeModel | None, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that reach the grade, with all their columns."""
    @F.arrow_udf("boolean")
    def reached(texts: pa.Array) -> pa.Array:
        parts = [grade_texts(model, part["text"])[1] for part in blocks(pa.record_batch([texts], ["text"]))]
        return pa.array([bool(x) for t in parts for x in t[:, min(least_grade, t.shape[1]) - 1] >= least_chance], pa.bool_())

    return docs.where(reached(F.col("text").cast("string")))


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from the label table: 0 poor, 1 sound but toxic, 2 sound and civil."""
    return labels.where("quality is not null and toxic is not null").select(
        "doc_id", F.expr("case when quality = 0 then 0 when toxic = 1 then 1 else 2 end").alias("grade"))


def graded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document with a model fitted on the table's own labels."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return grade_documents(docs, fit_grades(docs, label_grades(spark.read.parquet(table_path(folder, "labels")))))
