"""Connected components of links, with every step a join or a partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import cut_lineage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction step: hang neighbours on the smallest node around each centre."""
    if larger:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
    hung = both.join(least, "a")
    if larger:
        return hung.where("b > a and b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    moved = hung.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.where("a != root").select("a", F.col("root").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every linked node; the root is the component's smallest node.

    ``edges`` has two columns ``a`` and ``b`` of one type.  Alternates large
    and small stars until the edges stay the same, which takes a number of
    steps logarithmic in the component's size.  No row without links appears.
    """
    current = cut_lineage(edges.where("a != b").select("a", "b"))
    seen = None
    while True:
        current = cut_lineage(_stars(_stars(current, True), False))
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(current.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
