"""Logistic recalibration of scores, fitted for all runs and models at once."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.metrics import GROUPS, histogram
from wardwatch.session import cut_lineage

STEPS = 60
"""Newton steps at most; a fit usually takes under ten."""


def fit_logistic(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    """``intercept`` and ``slope`` per group that make its labels most likely, without a penalty.

    Labels are counted per distinct score once; each Newton step is one
    aggregation of the counts that serves every group, and is halved where it
    would lower the likelihood.  A group has no row where no finite fit exists:
    one class, or scores that part the classes.  Where all scores are equal the
    slope is 0.
    """
    counts = cut_lineage(histogram(scored, groups))
    pos, neg = F.col("pos") > 0, F.col("neg") > 0
    score = F.col("score")
    ends = counts.groupBy(*groups).agg(
        F.min(F.when(pos, score)), F.max(F.when(pos, score)), F.min(F.when(neg, score)), F.max(F.when(neg, score)),
        F.sum("pos"), F.sum("neg")).collect()  # one row per run and model
    found, state = {}, {}
    for *key, low1, high1, low0, high0, p, n in ends:
        if not p or not n:
            continue
        if low1 == high1 == low0 == high0:
            found[tuple(key)] = math.log(p / n), 0.0
        elif high0 > low1 and high1 > low0:
            state[tuple(key)] = {"at": (0.0, 0.0), "step": (0.0, 0.0), "best": -math.inf}
    spark = counts.sparkSession
    kinds = ", ".join(f"`{g}` {dict(counts.dtypes)[g]}" for g in groups)
    for _ in range(STEPS):
        if not state:
            break
        tried = [(*k, s["at"][0] + s["step"][0], s["at"][1] + s["step"][1]) for k, s in state.items()]
        at = spark.createDataFrame(tried, kinds + ", _a double, _b double")
        line = F.col("_a") + F.col("_b") * score
        p = 1 / (1 + F.exp(-line))
        rows = F.col("pos") + F.col("neg")
        missing, bend = F.col("pos") - rows * p, rows * p * (1 - p)
        softplus = F.greatest(line, F.lit(0.0)) + F.log1p(F.exp(-F.abs(line)))
        sums = counts.join(F.broadcast(at), groups).groupBy(*groups, "_a", "_b").agg(
            F.sum(F.col("pos") * line - rows * softplus), F.sum(missing), F.sum(missing * score), F.sum(bend),
            F.sum(bend * score), F.sum(bend * score * score), F.sum(rows)).collect()
        for r in sums:
            key, (a, b, likely, g0, g1, h00, h01, h11, n) = tuple(r[:len(groups)]), r[len(groups):]
            s = state[key]
            if likely < s["best"] - 1e-9 * abs(s["best"]):
                s["step"] = s["step"][0] / 2, s["step"][1] / 2
                continue
            s["at"], s["best"] = (a, b), likely
            det = h00 * h11 - h01 * h01
            if abs(g0) + abs(g1) <= 1e-10 * n or det <= 0:
                found[key] = a, b
                del state[key]
            else:
                s["step"] = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
    found |= {k: s["at"] for k, s in state.items()}
    return spark.createDataFrame([(*k, *v) for k, v in found.items()], kinds + ", intercept double, slope double")


def calibration_table(scored: DataFrame, fits: DataFrame, groups: list[str] = GROUPS, bins: int = 10) -> DataFrame:
    """Per group and score bin: rows, mean score, observed rate and mean recalibrated score."""
    at = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    counts = histogram(scored, groups).join(F.broadcast(fits), groups, "left")  # fits: one row per run and model
    rows = F.col("pos") + F.col("neg")
    line = F.col("intercept") + F.col("slope") * F.col("score")
    return counts.groupBy(*groups, at.alias("bin")).agg(
        F.sum(rows).alias("rows"), (F.sum(rows * F.col("score")) / F.sum(rows)).alias("mean_score"),
        (F.sum("pos") / F.sum(rows)).alias("observed_rate"),
        (F.sum(rows / (1 + F.exp(-line))) / F.sum(rows)).alias("mean_calibrated"),
        F.first("intercept").alias("intercept"), F.first("slope").alias("slope"))
