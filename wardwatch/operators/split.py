"""Entity labels, patient-level splits, row-level splits and samples.

Entities are shuffled by a seeded 64-bit hash of their key, so membership
does not depend on partitioning or row order.  Ranks inside a stratum are
computed without one task per stratum: the hash space is cut into
order-preserving buckets (the hash's top bits), each bucket ranks its own
rows, and a small per-bucket count table supplies the offsets.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.spec import ICU, Panel

log = logging.getLogger(__name__)

SPLITS = ["train", "validation", "test"]


class LeakageError(AssertionError):
    """Two splits share an entity."""


def entity_labels(df: DataFrame, panel: Panel = ICU, name: str = "patient_sepsis") -> DataFrame:
    """Largest label per entity (ever positive)."""
    return df.groupBy(panel.entity).agg(F.max(panel.label).cast("int").alias(name))


def entity_prevalence(df: DataFrame, panel: Panel = ICU) -> DataFrame:
    lab = entity_labels(df, panel, "label")
    return lab.agg(F.count(F.lit(1)).alias("patients"),
                   F.count_if(F.col("label") == 1).alias("positive_patients")).select(
        "patients", "positive_patients",
        (F.col("positive_patients") / F.col("patients")).alias("positive_share"))


def seeded_hash(seed: int, cols: list[Column]) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def hash_rank(df: DataFrame, strata: list[str], key: list[Column], seed: int = 42,
              bits: int | None = None, rank: str = "_rank", size: str = "_n") -> DataFrame:
    """Add a 1-based rank in seeded-hash order within each stratum, and the stratum size.

    ``bits`` sets the number of hash buckets (2**bits); by default it grows
    with the row count so a bucket holds about a million rows.
    """
    if bits is None:
        n = df.count()
        bits = max(4, min(20, math.ceil(math.log2(max(n, 1) / 1_000_000 + 1)) + 4))
    h = seeded_hash(seed, key)
    keyed = df.withColumn("_h", h).withColumn("_hb", F.shiftright(F.col("_h"), 64 - bits))
    tie = [F.col("_h")] + list(key)
    local = keyed.withColumn("_lr", F.row_number().over(
        Window.partitionBy(*strata, "_hb").orderBy(*tie)))
    counts = keyed.groupBy(*strata, "_hb").agg(F.count(F.lit(1)).alias("_bc"))
    before = Window.partitionBy(*strata).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = counts.select(*strata, "_hb",
                            F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"),
                            F.sum("_bc").over(whole).alias(size))
    # at most strata x 2**bits rows
    out = local.join(F.broadcast(offsets), on=[*strata, "_hb"], how="inner")
    return out.withColumn(rank, (F.col("_off") + F.col("_lr")).cast("long")).drop(
        "_h", "_hb", "_lr", "_off")


def _floor(n: Column, f: float) -> Column:
    return F.floor(n.cast("double") * F.lit(float(f))).cast("long")


def _holdout_size(n: Column, label: Column, f: float) -> Column:
    """max(1, floor(n f)) for the positive stratum, floor(n f) otherwise; never above n."""
    k = _floor(n, f)
    return F.least(n, F.when(label == 1, F.greatest(k, F.lit(1))).otherwise(k))


def _ranked_entities(df: DataFrame, panel: Panel, seed: int, stratified: bool = True) -> DataFrame:
    lab = entity_labels(df, panel, "label")
    strata = ["label"] if stratified else []
    return hash_rank(lab, strata, [F.col(panel.entity)], seed, bits=10)


def stratified_holdout(df: DataFrame, f: float = 0.15, seed: int = 42, panel: Panel = ICU) -> DataFrame:
    """Per ever-positive stratum, hold out max(1, floor(nf)) positive and floor(nf) negative entities."""
    r = _ranked_entities(df, panel, seed)
    k = _holdout_size(F.col("_n"), F.col("label"), f)
    return r.select(panel.entity, "label",
                    F.when(F.col("_rank") <= k, "holdout").otherwise("rest").alias("split"))


def three_way_split(df: DataFrame, test: float = 0.15, val: float = 0.15, seed: int = 42,
                    panel: Panel = ICU) -> DataFrame:
    """Test = holdout of ``test``; validation = holdout of val / (1 - test) of the rest."""
    rel = val / (1 - test)
    r = _ranked_entities(df, panel, seed)
    k_test = _holdout_size(F.col("_n"), F.col("label"), test)
    m = F.col("_n") - k_test
    k_val = _holdout_size(m, F.col("label"), rel)
    split = (F.when(F.col("_rank") <= k_test, "test")
             .when(F.col("_rank") <= k_test + k_val, "validation").otherwise("train"))
    return r.select(panel.entity, "label", split.alias("split"))


def cutpoint_split(df: DataFrame, train: float = 0.7, val: float = 0.15, seed: int = 42,
                   panel: Panel = ICU) -> DataFrame:
    """Per stratum: train up to floor(0.7n), validation up to floor(0.85n), test the rest."""
    r = _ranked_entities(df, panel, seed)
    n = F.col("_n")
    split = (F.when(F.col("_rank") <= _floor(n, train), "train")
             .when(F.col("_rank") <= _floor(n, train + val), "validation").otherwise("test"))
    return r.select(panel.entity, "label", split.alias("split"))


def tail_split(df: DataFrame, test: float = 0.15, val: float = 0.15, seed: int = 42,
               panel: Panel = ICU) -> DataFrame:
    """Per stratum: the last floor(0.15n) test, the floor(0.15n) before them validation."""
    r = _ranked_entities(df, panel, seed)
    n = F.col("_n")
    k_t, k_v = _floor(n, test), _floor(n, val)
    split = (F.when(F.col("_rank") > n - k_t, "test")
             .when(F.col("_rank") > n - k_t - k_v, "validation").otherwise("train"))
    return r.select(panel.entity, "label", split.alias("split"))


def group_split(df: DataFrame, train: float = 0.8, seed: int = 42, panel: Panel = ICU) -> DataFrame:
    """Unstratified: the first floor(0.8n) shuffled entities train, the rest test."""
    ents = df.select(panel.entity).distinct()
    r = hash_rank(ents, [], [F.col(panel.entity)], seed, bits=10)
    split = F.when(F.col("_rank") <= _floor(F.col("_n"), train), "train").otherwise("test")
    return r.select(panel.entity, split.alias("split"))


def row_key(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def row_stratified_split(df: DataFrame, f: float = 0.15, seed: int = 42, panel: Panel = ICU) -> DataFrame:
    """Move ceil(f * rows) rows, stratified by row label, into validation.

    Quotas per class are floor(v * share) plus the remainder by largest
    fractional part (the positive class first on a tie).
    """
    counts = {r[0]: r[1] for r in df.groupBy(panel.label).count().collect()}
    total = sum(counts.values())
    v = math.ceil(f * total)
    quota, frac = {}, []
    for lab, n in counts.items():
        exact = v * n / total if total else 0.0
        quota[lab] = math.floor(exact)
        frac.append((-(exact - quota[lab]), -(lab if lab is not None else -1), lab))
    for _, _, lab in sorted(frac)[: v - sum(quota.values())]:
        quota[lab] += 1
    q = F.lit(0)
    for lab, k in quota.items():
        cond = F.col(panel.label).isNull() if lab is None else (F.col(panel.label) == lab)
        q = F.when(cond, F.lit(k)).otherwise(q)
    r = hash_rank(df, [panel.label], row_key(df), seed)
    return r.withColumn("split", F.when(F.col("_rank") <= q, "validation").otherwise("train")).drop(
        "_rank", "_n")


def row_sample(df: DataFrame, f: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly round-half-even(f * rows) rows without replacement, fixed for a given input."""
    total = df.count()
    k = round(f * total)
    r = hash_rank(df, [], row_key(df), seed)
    return r.where(F.col("_rank") <= k).drop("_rank", "_n")


def first_n_entities(df: DataFrame, n: int = 5000, panel: Panel = ICU) -> DataFrame:
    """All rows of the n smallest entity keys (a top-n, then a broadcast semi-join of n keys)."""
    ids = df.select(panel.entity).distinct().orderBy(panel.entity).limit(n)
    return df.join(F.broadcast(ids), on=panel.entity, how="left_semi")


def case_sample(df: DataFrame, k: int = 5, panel: Panel = ICU) -> DataFrame:
    """The k smallest entities of each ever-positive stratum, ranked within it."""
    lab = entity_labels(df, panel, "label")
    parts = None
    for v in (1, 0):
        top = lab.where(F.col("label") == v).orderBy(panel.entity).limit(k)
        parts = top if parts is None else parts.unionByName(top)
    w = Window.partitionBy("label").orderBy(panel.entity)
    # at most 2k rows
    return parts.withColumn("rank", F.row_number().over(w).cast("int"))


def leakage_counts(assignment: DataFrame, panel: Panel = ICU) -> DataFrame:
    """Entities shared by each pair of splits (all 0 for a correct split)."""
    per = assignment.groupBy(panel.entity).agg(F.collect_set("split").alias("_s"))
    pairs = [("train", "validation"), ("train", "test"), ("validation", "test")]
    aggs = [F.count_if(F.array_contains("_s", a) & F.array_contains("_s", b)).alias(f"{a}_{b}")
            for a, b in pairs]
    wide = per.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f"{a}_{b}").alias("pair"), F.col(f"{a}_{b}").alias("shared")) for a, b in pairs
    ])).alias("_p")).select("_p.*")


def check_leakage(assignment: DataFrame, panel: Panel = ICU) -> DataFrame:
    """Leakage counts; raises LeakageError when any pair shares an entity."""
    counts = leakage_counts(assignment, panel)
    bad = [(r["pair"], r["shared"]) for r in counts.collect() if r["shared"]]
    if bad:
        raise LeakageError(f"splits share entities: {bad}")
    return counts


def split_summary(df: DataFrame, assignment: DataFrame, panel: Panel = ICU) -> DataFrame:
    """Entities, rows and row-level positive rate per split."""
    rows = df.select(panel.entity, panel.label).join(assignment.select(panel.entity, "split"),
                                                    on=panel.entity, how="inner")
    return rows.groupBy("split").agg(
        F.count_distinct(panel.entity).alias("patients"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(panel.label).cast("double")).alias("positive_rate"))


def class_weights(df: DataFrame, panel: Panel = ICU) -> DataFrame:
    """Weight of the positive class: negatives / max(positives, 1); negatives weigh 1."""
    agg = df.agg(F.count_if(F.col(panel.label) == 0).alias("negatives"),
                 F.count_if(F.col(panel.label) == 1).alias("positives"))
    return agg.withColumn("positive_weight",
                          F.col("negatives") / F.greatest(F.col("positives"), F.lit(1)))


def with_weights(df: DataFrame, positive_weight: float, panel: Panel = ICU, name: str = "weight") -> DataFrame:
    return df.withColumn(name, F.when(F.col(panel.label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))
