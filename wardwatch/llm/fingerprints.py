"""Fingerprint documents so that equal samples count their similarity.

Consistent weighted sampling draws, for every sample, one of a text's words
with a chance that follows the word's count, and draws it the same way in
every text.  Two texts therefore agree in a sample with a probability equal to
their generalised Jaccard similarity: the sum over words of the smaller count
by the sum of the larger.  The draw needs gamma variates per word and sample;
they are looked up by hash in a fixed table made from a seed.

Defined results: a text without words (null, empty) has a fingerprint of
zeros, which is like itself only.  Repeated rows, and different texts under one
id, are documents of their own that follow each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.textbytes import table_path

SAMPLES = 64
SLOTS = 2048
"""Rows of the variate table; words share them by hash."""

WORD_MASK = (1 << 31) - 1

RANGE_ROWS = 1000
"""Documents in one range of doc_id, within which neighbours are looked up (more beyond 10 million documents)."""


def _variates(spark: SparkSession, samples: int) -> DataFrame:
    """The fixed table of gamma(2, 1) and uniform variates: ``SLOTS`` rows with one entry per sample."""
    def drawn(k: Column) -> Column:
        def uniform(i: int) -> Column:
            return (F.xxhash64("id", k, F.lit(i)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)

        rate = -F.log(uniform(0) * uniform(1))
        start = F.log(-F.log(uniform(2) * uniform(3)))
        return F.struct(rate.alias("rate"), uniform(4).alias("shift"), start.alias("start"))

    table = spark.range(SLOTS).select("id", F.transform(F.sequence(F.lit(1), F.lit(samples)), drawn).alias("v"))
    return table.selectExpr(
        "id as slot", "transform(v, x -> x.rate) as rate", "transform(v, x -> 1 / x.rate) as inverse",
        "transform(v, x -> x.shift) as shift", "transform(v, x -> x.start - x.rate * (1 - x.shift)) as start")


def _sample(k: int) -> Column:
    """The smallest draw of sample ``k``: a long whose low bits name the word and its level."""
    level = f"floor(weight * inverse[{k}] + shift[{k}])"
    draw = f"cast((start[{k}] - rate[{k}] * {level} + 1024) * {1 << 20} as long)"
    return F.expr(f"min(shiftleft({draw}, 31) | ((word + 7919 * {level}) & {WORD_MASK}))")


def fingerprint_texts(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """Return ``keys`` and the array ``samples`` for every text with a word.

    When ``texts`` is partitioned by one of the keys already, no row moves.
    """
    words = F.explode(F.split(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+"))
    counts = (texts.select(*keys, words.alias("word")).where("word != ''")
              .select(*keys, F.xxhash64("word").bitwiseAND(F.lit(WORD_MASK)).alias("word"))
              .groupBy(*keys, "word").agg(F.log(F.count("*")).alias("weight")))
    # the table has a fixed size of about 4 MB
    placed = counts.join(F.broadcast(_variates(texts.sparkSession, samples)), F.expr(f"word % {SLOTS} = slot"))
    drawn = placed.groupBy(*keys).agg(*[_sample(k).alias(f"s{k}") for k in range(samples)])
    return drawn.select(*keys, F.array(*[F.expr(f"cast(s{k} & {WORD_MASK} as int)") for k in range(samples)]).alias("samples"))


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """Share of equal samples; two texts without words are alike, one without words is like no other."""
    same = sum((F.get(F.col(a), F.lit(k)) == F.get(F.col(b), F.lit(k))).cast("int") for k in range(samples))
    return F.coalesce(same / samples, (F.col(a).isNull() & F.col(b).isNull()).cast("double"))


def _as_text(samples: str, count: int) -> Column:
    return F.coalesce(F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), ""),
                      F.lit("0" * 8 * count))


def _ranges(ids: DataFrame) -> tuple[int, Column]:
    """The number of ranges, and the one a doc_id falls into; the cut points are looked up in two steps."""
    side = max(1, min(100, round((ids.count() / RANGE_ROWS) ** 0.5)))
    shares = [i / side**2 for i in range(1, side**2)]
    cuts = ids.agg(F.percentile_approx("doc_id", shares, 20_000)).first()[0] if shares else None
    cuts = cuts or [0] * len(shares)

    def number(values: list[int]) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values]).cast("array<long>")

    def below(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: b < F.col("doc_id")))

    coarse = below(number(cuts[side - 1::side]))
    fine = F.array(*[number(cuts[i * side:(i + 1) * side - 1]) for i in range(side)])
    return side**2, coarse * side + below(F.get(fine, coarse))


def following_texts(texts: DataFrame) -> DataFrame:
    """Every document with the next one's text, by descending doc_id; the last is followed by the first.

    Returns ``part, at, guest, doc_id, text, following``.  ``part`` is a range
    of ids and ``at`` the place in it, so the texts move once, to their range.
    The first document of a range also stands, as a guest, at the end of the
    range before it.
    """
    ranges, part = _ranges(texts.select("doc_id"))
    ranged = texts.withColumn("part", part)
    # one row per range
    firsts = ranged.groupBy("part").agg(F.max("doc_id").alias("first_id")).selectExpr(
        "first_id", "coalesce(lead(part) over (order by part), min(part) over ()) as also_in")
    places = """if(also_in is null, array(struct(part, false as guest)),
        array(struct(part, false as guest), struct(also_in as part, true as guest)))"""
    dealt = ranged.join(F.broadcast(firsts), F.col("doc_id") == F.col("first_id"), "left").select(
        "doc_id", "text", F.explode(F.expr(places)).alias("p")).select("doc_id", "text", "p.*")
    # few ranges a task, so that their words fit in memory; the filter, which a join would add on one side
    # only, keeps the shuffled texts the same for every use, so that Spark shuffles them once
    dealt = dealt.where("part is not null").repartition(ranges, "part")
    order = "over (partition by part order by guest, doc_id desc, text)"
    return dealt.selectExpr("part", f"row_number() {order} as at", "guest", "doc_id", "text", f"lead(text) {order} as following")


def edited_fingerprints(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every text and a version of it whose last third comes from the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    placed = following_texts(texts).selectExpr(
        "part", "at", "guest", "doc_id", "text", "length(text) as n_chars", """concat(
            substring(text, 1, length(text) - length(text) div 3),
            substring(coalesce(following, ''), 1, length(text) div 3)) as edited""")
    # both branches read the same columns of the same shuffled texts, which are therefore shuffled once
    versions = placed.where("doc_id is not null or guest").selectExpr(
        "part", "at", "stack(2, false, text, true, edited) as (is_edited, text)")
    prints = fingerprint_texts(versions, ["part", "at", "is_edited"], samples).groupBy("part", "at").agg(
        F.max(F.when(~F.col("is_edited"), F.col("samples"))).alias("own"),
        F.max(F.when(F.col("is_edited"), F.col("samples"))).alias("edited"))
    facts = placed.select("part", "at", "guest", "doc_id", F.col("n_chars").cast("long"),
                          F.sha2("edited", 256).alias("edited_sha256"))
    both = facts.join(prints, ["part", "at"], "left").selectExpr(
        "*", "lead(own) over (partition by part order by at) as after")
    return both.where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", _as_text("own", samples).alias("fingerprint"),
        _as_text("edited", samples).alias("edited_fingerprint"), likeness("own", "edited", samples).alias("near_edited"),
        likeness("own", "after", samples).alias("near_next"))


def fingerprinted_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited version."""
    return edited_fingerprints(spark.read.parquet(table_path(folder, "documents")))
