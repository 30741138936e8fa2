"""Mix sources to target weights by entropy balancing.

Every source gets a token target.  Among all ways to meet it, entropy
balancing picks the document rates that stay closest to one copy each (least
relative entropy), which makes a document's rate an exponential function of
its size, capped at the most copies allowed.  The exponent of each source
solves the convex dual problem by Newton steps, each one aggregation over the
counts of equal-sized documents.  Rates are then rounded into whole copies
along each source's running total of rates, so the copies follow the rates
closely and a rerun takes the same documents.

Defined results: a null source is a source of its own; a null or empty text
has size 0 and is never taken; sources without words get target 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.llm.textbytes import table_path
from wardwatch.session import cut_lineage

WORDS = r"regexp_count(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+')"
MOST_COPIES = 3
ROUNDING_PARTS = 256
"""Documents of one source and size are numbered in this many parts."""

NEWTON_STEPS = 6
"""Steps between two looks at the remaining error."""


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = MOST_COPIES) -> DataFrame:
    """Share out all tokens by weight: ``source, source_size, target``.

    Sources take the weights in turn by code point, null last.  No target
    exceeds ``most`` times its source's size; what is above goes to the others
    by weight.  The windows run over one row per source.
    """
    turn = " ".join(f"when {i} then {w}" for i, w in enumerate(weights))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).selectExpr(
        "*", "row_number() over (order by source nulls last) - 1 as place").selectExpr(
        "source", "source_size", f"{most} * source_size as cap",
        f"case place % {len(weights)} {turn} end as weight")
    # with sources ordered by cap per weight, the first whose level lies under its cap sets the level for all
    levels = totals.selectExpr(
        "*", "cap / weight as full_at", "row_number() over (order by cap / weight, source) as turn", """(sum(source_size) over ()
            - coalesce(sum(cap) over (order by cap / weight, source rows between unbounded preceding and 1 preceding), 0))
            / sum(weight) over (order by cap / weight, source rows between current row and unbounded following) as level""")
    return levels.selectExpr(
        "source", "source_size", """least(cast(cap as double), weight * coalesce(
            (min(if(level <= full_at, struct(turn, level), null)) over ()).level, 0d)) as target""")


def tilts(counts: DataFrame, targets: DataFrame, most: int = MOST_COPIES, tolerance: float = 1e-6) -> DataFrame:
    """Exponent of each source: ``source, longest, tilt`` with rates least(most, exp(tilt * size / longest))."""
    longest = counts.groupBy("source").agg(F.max("size").alias("longest"))
    state = cut_lineage(targets.alias("t").join(longest.alias("l"), F.expr("t.source <=> l.source")).selectExpr(
        "t.source", "target", "longest", "0d as tilt", "-1e3 as low", "1e6 as high", "1d as error"))
    for _ in range(20):
        for _ in range(NEWTON_STEPS):
            # the dual's gradient and curvature at the current exponents
            rate = f"least({float(most)}, exp(tilt * size / longest))"
            sums = counts.alias("c").join(state.alias("s"), F.expr("c.source <=> s.source")).selectExpr(
                "s.*", f"n * size * {rate} as taken",
                f"if({rate} < {most}, n * size * {rate} * size / longest, 0d) as slope")
            sums = sums.groupBy("source", "target", "longest", "tilt", "low", "high").agg(
                F.sum("taken").alias("taken"), F.sum("slope").alias("slope"))
            moved = sums.selectExpr(
                "source", "target", "longest", "tilt", "if(taken < target, tilt, low) as low",
                "if(taken > target, tilt, high) as high", "abs(taken - target) / greatest(target, 1) as error",
                "tilt - (taken - target) / if(slope > 0, slope, null) as step")
            # a step out of the bracket is replaced by the bracket's middle
            state = moved.selectExpr(
                "source", "target", "longest", f"""case when error <= {tolerance} then tilt
                    when step > low and step < high then step else (low + high) / 2 end as tilt""", "low", "high", "error")
        state = cut_lineage(state)
        if (state.agg(F.max("error")).first()[0] or 0) <= tolerance:
            break
    return state.select("source", "longest", "tilt")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = MOST_COPIES) -> DataFrame:
    """Return ``doc_id, size, source_size, target, copies, taken`` for every row of ``docs``."""
    sizes = cut_lineage(docs.selectExpr(
        "doc_id", "source", f"cast({WORDS} as long) as size", f"pmod(xxhash64(doc_id), {ROUNDING_PARTS}) as part"))
    targets = cut_lineage(source_targets(sizes, weights, most))
    parts = sizes.where("size > 0").groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    counts = cut_lineage(parts.groupBy("source", "size").agg(F.sum("n").alias("n")))
    # a source at its cap takes every document as often as allowed
    solved = tilts(counts, targets.where(f"target < {most} * source_size"), most)
    rates = parts.alias("p").join(solved.alias("s"), F.expr("p.source <=> s.source"), "left").selectExpr(
        "p.*", f"coalesce(least({float(most)}, exp(tilt * size / longest)), {float(most)}) as rate")
    starts = rates.selectExpr("*", """coalesce(sum(n * rate) over (
        partition by source order by size, part rows between unbounded preceding and 1 preceding), 0) + 0.5 as begin""")
    placed = sizes.selectExpr("*", "row_number() over (partition by source, size, part order by xxhash64(doc_id, 1), doc_id) as k")
    copies = cut_lineage(placed.alias("d").join(
        starts.alias("r"), F.expr("d.source <=> r.source and d.size = r.size and d.part = r.part"), "left").selectExpr(
        "d.*", f"least({most}, coalesce(cast(floor(begin + k * rate) - floor(begin + (k - 1) * rate) as int), 0)) as copies"))
    # one document per source, as large as what rounding left over, takes a copy more or less
    left = targets.alias("t").join(copies.groupBy("source").agg(F.sum(F.expr("copies * size")).alias("taken")).alias("c"),
                                   F.expr("t.source <=> c.source")).selectExpr(
        "t.source", "source_size", "target", "target - taken as rest")
    mixed = copies.alias("d").join(left.alias("t"), F.expr("d.source <=> t.source")).selectExpr(
        "doc_id", "d.source", "size", "source_size", "target", "copies", "rest", f"""size > 0 and abs(abs(rest) - size) < abs(rest)
            and if(rest > 0, copies < {most}, copies > 0) as fits""")
    closest = mixed.where("fits").groupBy("source").agg(
        F.min(F.struct(F.expr("abs(abs(rest) - size)"), "doc_id")).getField("doc_id").alias("moved"))
    return mixed.alias("d").join(closest.alias("m"), F.expr("d.source <=> m.source"), "left").selectExpr(
        "doc_id", "size", "source_size", "target", "copies + if(doc_id <=> moved, int(signum(rest)), 0) as copies").selectExpr(
        "*", "copies * size as taken")


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, with all their columns.

    Rows that share a doc_id share the copies that were found for them.
    """
    found = mix_sources(docs, weights, most).groupBy("doc_id").agg(
        F.sum("copies").alias("mixed_copies"), F.count("*").alias("mixed_rows")).where("mixed_copies > 0")
    found = found.withColumnRenamed("doc_id", "mixed_doc")
    rows = docs.withColumn("mixed_row", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    joined = rows.join(found, rows["doc_id"] == found["mixed_doc"]).withColumn("mixed_copies", F.expr(
        "mixed_copies * mixed_row div mixed_rows - mixed_copies * (mixed_row - 1) div mixed_rows")).where("mixed_copies > 0")
    return joined.withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_copies").cast("int")))).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document of the corpus, next to its source's target."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents"))).drop("copies")
