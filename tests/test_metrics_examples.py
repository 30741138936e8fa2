"""Worked examples of the ranking and threshold metrics on ten scored rows."""

import pytest
from pyspark.sql import functions as F

from wardwatch.operators import metrics

LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [.92, .81, .81, .62, .52, .42, .32, .22, .12, .02]
ICULOS = [10, 11, 12, 13, 14, 15, 16, 17, 18, 19]


@pytest.fixture()
def scored(spark):
    rows = [("r", "m", 1, t, s, y) for t, s, y in zip(ICULOS, SCORES, LABELS)]
    return spark.createDataFrame(rows, "run_id string, model_name string, Patient_ID long, ICULOS long, "
                                       "score double, label int")


def test_auroc_ap_and_sensitivity(scored):
    r = metrics.curve_metrics(scored).first()
    assert r["auroc"] == pytest.approx(0.8125)
    assert r["average_precision"] == pytest.approx(0.747024, abs=1e-6)
    assert r["sens_at_spec_95"] == pytest.approx(0.25)
    assert r["sens_at_spec_90"] == pytest.approx(0.25)


def test_binned_auroc_is_close(scored):
    assert metrics.auroc_binned(scored).first()["auroc"] == pytest.approx(0.8125, rel=0.005)


def test_utility(scored):
    assert metrics.utility_score(scored).first()["utility"] == pytest.approx(0.225)


def test_thresholds(scored):
    b = metrics.best_threshold(scored).first()
    assert (b["threshold"], b["f1"]) == (pytest.approx(0.55), pytest.approx(0.75))
    c = metrics.constrained_threshold(scored).first()
    assert (c["threshold"], c["f1"]) == (pytest.approx(0.53), pytest.approx(0.75))


def test_timed_utility(spark, scored):
    # onsets chosen so that the true positives (hours 10, 11, 13) have leads 6, 18 and -1
    s = scored.withColumn("Patient_ID", F.when(F.col("ICULOS") == 10, 1)
                          .when(F.col("ICULOS") == 11, 2).when(F.col("ICULOS") == 13, 3).otherwise(4))
    hours = spark.createDataFrame([(1, 16, 1), (2, 29, 1), (3, 12, 1)],
                                  "Patient_ID long, ICULOS long, SepsisLabel int")
    assert metrics.timed_utility_score(s, hours).first()["utility"] == pytest.approx(-0.1)


def test_all_zero_f1_falls_back(spark):
    rows = [("r", "m", 1, t, 0.01, 1) for t in range(5)]
    df = spark.createDataFrame(rows, "run_id string, model_name string, Patient_ID long, ICULOS long, "
                                     "score double, label int")
    b = metrics.best_threshold(df).first()
    assert (b["threshold"], b["f1"]) == (0.5, 0.0)
    c = metrics.constrained_threshold(df).first()
    assert c["threshold"] == 0.3


def test_one_class_defaults(spark):
    rows = [("r", "m", 1, t, 0.3, 0) for t in range(5)]
    df = spark.createDataFrame(rows, "run_id string, model_name string, Patient_ID long, ICULOS long, "
                                     "score double, label int")
    r = metrics.curve_metrics(df).first()
    assert r["auroc"] == 0.5 and r["average_precision"] == 0.0


def test_many_distinct_scores_cross_buckets(spark):
    """Running totals stay exact when scores spread over many buckets and outside [0, 1]."""
    import random
    rnd = random.Random(7)
    rows = [("r", "m", 1, i, rnd.uniform(-0.5, 1.5), rnd.randint(0, 1)) for i in range(400)]
    df = spark.createDataFrame(rows, "run_id string, model_name string, Patient_ID long, ICULOS long, "
                                     "score double, label int")
    pos = [s for *_, s, y in rows if y == 1]
    neg = [s for *_, s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.auroc(df).first()["auroc"] == pytest.approx(brute)
