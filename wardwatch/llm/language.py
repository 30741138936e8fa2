"""Identify languages with a string kernel and one-versus-rest ridge regression.

Two texts are as alike as the byte n-grams of one to three bytes that both
contain (a blended-spectrum presence kernel, scaled by both texts' own
counts).  Instead of all pairs, texts are compared with a fixed number of
landmark documents (the Nyström method), and one ridge regression per language
reads the comparisons.  Scoring is a few matrix products per batch.

Defined results: a null text or one without any letter is ``und`` with score
0; without training rows every text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.textbytes import LOWER, blocks, byte_view, table_path

GRAM_BITS = 12
LANDMARKS = 240
TRAINING_ROWS = 6000
"""Rows used for fitting at most, chosen by a hash of doc_id."""

RIDGE = 1e-3
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Landmark presence vectors and, per language, the weight of every landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        return kernel(present, self.landmarks) @ self.weights


def presence(texts: pa.Array) -> np.ndarray:
    """Which hashed n-grams every text contains: rows of zeros and ones."""
    data, off = byte_view(texts)
    found = np.zeros((len(texts), 1 << GRAM_BITS), np.float32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) << GRAM_BITS, np.diff(off))
    code = LOWER[data].astype(np.uint32)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, 4):
        gram = gram[:len(data) - n + 1] * np.uint32(257) + code[n - 1:] + np.uint32(1)
        if not len(gram):
            break
        same = row[:len(gram)] == row[n - 1:]
        slot = (gram * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
        found.ravel()[(row[:len(gram)] + slot)[same]] = 1
    return found


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams of each pair of rows, scaled so that a text is 1 to itself."""
    own = np.sqrt(np.maximum(a.sum(1), 1))[:, None] * np.sqrt(np.maximum(b.sum(1), 1))
    return (a @ b.T) / own


def fit_languages(rows: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on at most ``training_rows`` rows of ``doc_id, text, lang`` (nulls are not used)."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                bits = np.packbits(presence(part["text"]).astype(bool), axis=1)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "lang": part["lang"],
                                                  "bits": pa.array([b.tobytes() for b in bits], pa.binary())})

    # ids are chosen before any text is read into the sample
    usable = rows.where("text is not null and lang is not null")
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    table = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").mapInArrow(
        packed, "doc_id long, lang string, bits binary").orderBy("doc_id").toArrow()
    if not table.num_rows:
        return None
    names = np.array(table["lang"].to_pylist())
    seen = np.stack([np.unpackbits(np.frombuffer(b, np.uint8)) for b in table["bits"].to_pylist()]).astype(np.float32)
    languages = sorted(set(names))
    turn = np.empty(len(names), np.int64)  # landmarks are taken from each language in turn
    for lang in languages:
        turn[names == lang] = np.arange((names == lang).sum())
    landmarks = seen[np.argsort(turn, kind="stable")[:LANDMARKS]]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    root = vectors[:, solid] / np.sqrt(values[solid])
    mapped = kernel(seen, landmarks) @ root
    target = (names[:, None] == np.array(languages)).astype(np.float64)
    gram = mapped.T @ mapped + RIDGE * len(mapped) * np.eye(mapped.shape[1])
    return LanguageModel(languages, landmarks, (root @ np.linalg.solve(gram, mapped.T @ target)).astype(np.float32))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def label_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                known = np.array([_has_letter(t) for t in part["text"].to_pylist()], bool)
                if model is None:
                    names, score, known = [], np.zeros(len(part)), np.zeros(len(part), bool)
                else:
                    scores = model.scores(presence(part["text"]))
                    best = scores.argmax(1)
                    names, score = [model.languages[i] for i in best], scores.max(1).clip(0, 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "lang_pred": pa.array([names[i] if k else UNKNOWN for i, k in enumerate(known)], pa.string()),
                    "score": pa.array(np.where(known, score, 0).astype(np.float64))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them, told apart by a checksum of the id, is never learned from."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    model = fit_languages(docs.select("doc_id", "text", "lang").where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
