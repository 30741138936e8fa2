"""Rule counts and a corpus-comparison score that decide which documents to keep.

Each text is seen as character endings of words and pairs of neighbouring
words, n-grams that are hashed into a fixed number of buckets.  Two multinomials over the buckets, one counted on
trusted documents and one on the whole corpus, give every bucket a
log-likelihood ratio, and a document's score is the mean ratio of its n-grams,
so length has no influence.  A document is kept when it passes the rules and
its score reaches a fixed threshold; equal texts always get equal verdicts.

Words are runs of characters other than space and tab to carriage return.
Defined results: a null or empty text has zero counts and fails the rules;
without trusted documents every ratio is 0 and only the rules decide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.textbytes import table_path

BUCKETS = 1 << 14
TRUSTED_ROWS = 100_000
"""Trusted documents that set the target at most; their ids take about 2 MB."""

LEAST_SCORE = -0.35
"""Documents below this mean log-likelihood ratio read unlike the trusted ones."""

WINDOW = 5
SEPARATORS = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times but compute it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: str = "text") -> Column:
    return F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), SEPARATORS), lambda w: w != "")


def _hashed(docs: DataFrame, *more: str) -> DataFrame:
    """Add the text's words, the hash of each word and the hash of each pair of neighbours."""
    words = docs.select("doc_id", "text", *more, _words().alias("words"))
    hashes = words.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # a word that repeats the one before it forms a pair of bucket 0, whatever the word
    pairs = F.zip_with(F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 1, F.lit(0))), F.slice("hashes", 2, 1 << 30),
                       lambda x, y: F.when(x == y, x.bitwiseAND(F.lit(-BUCKETS))).otherwise(F.xxhash64(x, y)))
    return hashes.select("*", pairs.alias("pairs"))


def _joined(a: Column, b: str, distance: int) -> Column:
    """Hash of each element of ``a`` with the element of ``b`` that stands ``distance`` further on."""
    last = F.greatest(F.size(b) - distance, F.lit(0))
    return F.zip_with(F.slice(a, F.lit(1), last), F.slice(b, distance + 1, 1 << 30), lambda x, y: F.xxhash64(x, y))


def _buckets() -> Column:
    """Hash buckets of a text's n-grams: the last three characters of each word, and each pair of words."""
    return F.concat(F.transform("words", lambda w: F.xxhash64(F.right(w, F.lit(3))).bitwiseAND(F.lit(BUCKETS - 1))),
                    F.transform("pairs", lambda p: p.bitwiseAND(F.lit(BUCKETS - 1))))


def _repeated_words() -> Column:
    """Number of words inside five-word windows that stand in the text twice or more."""
    def covered(windows: Column) -> Column:
        # windows in order of their hash and place: equal neighbours are repeats
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(rows: Column) -> Column:
            return F.array_sort(F.transform(F.filter(rows, lambda x, i: (
                x.h == F.get(rows, i + 1).h) | (x.h == F.when(i > 0, F.get(rows, i - 1)).h)), lambda x: x.i))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return _let(_let(placed, places), total)

    four = _joined(F.col("pairs"), "pairs", 2)
    return F.when(F.size("hashes") < WINDOW, 0).otherwise(_let(_joined(four, "hashes", 4), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def _repeated_lines() -> Column:
    lines = F.filter(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n"),
                     lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def rule_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, words, pairs`` and the counts the rules use, with ``base_failed``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = _hashed(docs).select(
        "doc_id", "words", "pairs", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _repeated_lines().alias("n_dup_lines"), _repeated_words().alias("n_repeat_words"))
    return counted.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> list[float]:
    """Log-likelihood ratio of every bucket, trusted documents against the whole corpus.

    ``trusted`` holds the doc_ids that set the target; at most ``trusted_rows``
    of them are used, chosen by a hash, while every document counts towards the
    corpus.  Both counts are smoothed with one count per bucket; the result has
    ``BUCKETS`` numbers.
    """
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("is_trusted", F.lit(1))), "doc_id", "left")
    counts = _hashed(marked, "is_trusted").select("is_trusted", F.explode(_buckets()).alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias("raw"), F.count("is_trusted").alias("target")).collect()
    raw, target = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts:
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    from math import log

    shift = log(sum(raw) / sum(target))
    return [log(t / r) + shift for t, r in zip(target, raw)]


def select_documents(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Return every document's rule counts, ``base_failed``, ``ratio`` and ``kept``."""
    ratios = F.array(*map(F.lit, bucket_ratios(docs, trusted)))
    score = F.aggregate(_buckets(), F.lit(0.0), lambda total, b: total + F.get(ratios, b.cast("int")))
    scored = rule_counts(docs).withColumn("ratio", score / F.greatest(F.lit(1), 2 * F.size("words") - 1))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("ratio") >= least_score)).alias("kept"), "ratio")


def selected_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document against those labelled as good and civil."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return select_documents(spark.read.parquet(table_path(folder, "documents")), labels.where("quality = 1 and toxic = 0"))
