"""Explanations, calibration, cross-validation, validation between hospitals and run records."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardwatch.operators import calibrate, metrics
from wardwatch.operators.boosting import TreePreset
from wardwatch.plans import evaluation
from wardwatch.sources import stores
from wardwatch.sources.tables import model_scores, observations, validation_scores


def expected_value(tree, x, known, node=0):
    """What the tree expects of ``x`` when only the features ``known`` are."""
    if tree.left[node] == node:
        return tree.value[node]
    f, ways = tree.feature[node], (tree.left[node], tree.right[node])
    if f in known:
        return expected_value(tree, x, known, ways[0] if x[f] <= tree.threshold[node] else ways[1])
    return sum(tree.cover[w] / tree.cover[node] * expected_value(tree, x, known, w) for w in ways)


def test_logistic_fits(spark, sf001):
    rng = np.random.default_rng(2)
    rows = [("noisy", round(s, 2), int(rng.random() < s ** 2)) for s in rng.random(400).tolist()]
    rows += [("parted", 0.2, 0), ("parted", 0.4, 1), ("one class", 0.5, 0), ("flat", 0.5, 0), ("flat", 0.5, 0), ("flat", 0.5, 1)]
    fits = {r.g: (r.intercept, r.slope) for r in calibrate.fit_logistic(
        spark.createDataFrame(rows, "g string, score double, label int"), ["g"]).collect()}
    assert set(fits) == {"noisy", "flat"} and fits["flat"] == pytest.approx((math.log(0.5), 0))
    s, y = (np.array(c, float) for c in zip(*[r[1:] for r in rows if r[0] == "noisy"]))

    def loss(a, b):
        return np.logaddexp(0, a + b * s).sum() - (y * (a + b * s)).sum()

    a, b = fits["noisy"]
    assert all(loss(a, b) <= loss(a + d, b + e) for d in (-1e-3, 0, 1e-3) for e in (-1e-3, 0, 1e-3))
    scored = metrics.scored_rows(validation_scores(spark, sf001), observations(spark, sf001))
    p = 1 / (1 + F.exp(-(F.col("intercept") + F.col("slope") * F.col("score"))))
    for r in scored.join(calibrate.fit_logistic(scored), metrics.GROUPS).groupBy(*metrics.GROUPS).agg(
            F.avg(p).alias("mean"), F.avg("label").alias("rate")).collect():
        assert r["mean"] == pytest.approx(r["rate"], abs=1e-8)


def test_calibration_bins(spark, sf001):
    table = evaluation.score_calibration(spark, sf001).toPandas()
    assert table.groupby(["run_id", "model_name", "bin"]).size().max() == 1 and table["bin"].between(0, 9).all()
    scored = evaluation.scored(spark, sf001).toPandas()
    assert table["rows"].sum() == len(scored)
    assert (table["rows"] * table["observed_rate"]).sum() == pytest.approx(scored["label"].sum())


def test_run_records_are_shared_and_counted_once(spark, sf001, tmp_path):
    table = str(tmp_path / "records")
    other = spark.createDataFrame([("earlier", "auroc", 0.7)], "run_id string, metric string, value double")
    stores.record_run(other, table)
    record = evaluation.run_metrics_sink(spark, sf001, table)
    evaluation.run_metrics_sink(spark, sf001, table)
    rows = spark.read.parquet(table).collect()
    assert len(rows) == record.count() + 1 and ("earlier", "auroc", 0.7) in map(tuple, rows)
    hours = observations(spark, sf001).toPandas()
    values = {(r.run_id, r.metric): r.value for r in record.collect()}
    scores = pd.concat([t(spark, sf001).toPandas() for t in (validation_scores, model_scores)])
    for run, tested in scores.groupby("run_id"):
        rest = hours[~hours["Patient_ID"].isin(tested["Patient_ID"])]
        assert values[run, "train_size"] == len(rest)
        assert values[run, "class_imbalance"] == pytest.approx((rest["SepsisLabel"] == 0).sum() / max(1, rest["SepsisLabel"].sum()))
        assert 0 <= values[run, "test_f1"] <= 1 and values[run, "best_threshold"] in metrics.F1_GRID
