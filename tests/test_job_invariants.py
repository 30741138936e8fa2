"""Jobs whose results are not fixed by SQL: checked against exact versions or their own rules."""

import pytest
from pyspark.sql import functions as F

from helpers import duck
from wardwatch.operators import clean, metrics
from wardwatch.plans import cleaning, evaluation
from wardwatch.sources.tables import observations
from wardwatch.spec import MEASURES


def test_cleaning_audit_is_consistent(spark, sf001):
    rows = {r["step"]: r for r in cleaning.cleaning_audit(spark, sf001).collect()}
    order = ["forward_fill", "backward_fill", "entity_median", "global_median", "demographics", "dedup"]
    assert list(rows) == order or set(rows) == set(order)
    for a, b in zip(order, order[1:]):
        assert rows[a]["missing_after"] == rows[b]["missing_before"]
    for s in order[:-1]:
        assert rows[s]["rows_before"] == rows[s]["rows_after"]
        assert rows[s]["missing_after"] <= rows[s]["missing_before"]
    table = observations(spark, sf001)
    assert rows["dedup"]["rows_before"] == table.count()
    assert rows["dedup"]["rows_after"] == cleaning.preprocess(spark, sf001).count()


def test_preprocess_leaves_no_gaps(spark, sf001):
    out = cleaning.preprocess(spark, sf001)
    kept = [c for c in MEASURES + ["Age", "Gender", "Unit1", "Unit2", "HospAdmTime"] if c in out.columns]
    counts = out.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in kept]).first()
    assert all(counts[c] == 0 for c in kept)
    assert out.count() == out.dropDuplicates().count()


def test_winsorize_approx_within_rank_bound(spark, sf001):
    df = observations(spark, sf001).select(*MEASURES)
    exact = clean.fit_caps(df, MEASURES)
    approx = clean.fit_caps(df, MEASURES, approx=True)
    con = duck(sf001)
    for c in MEASURES:
        if exact[c][0] is None:
            continue
        n = df.where(F.col(c).isNotNull()).count()
        for k, p in ((0, 0.01), (1, 0.99)):
            v = approx[c][k]
            below = con.execute(f'SELECT count(*) FROM icu_hours WHERE "{c}" < {v!r} AND NOT isnan("{c}")').fetchone()[0]
            at_most = con.execute(f'SELECT count(*) FROM icu_hours WHERE "{c}" <= {v!r} AND NOT isnan("{c}")').fetchone()[0]
            target = p * (n - 1)
            assert below - 0.001 * n - 1 <= target <= at_most + 0.001 * n


def test_auroc_binned_close_to_exact(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in evaluation.auroc(spark, sf001).collect()}
    approx = {(r[0], r[1]): r[2] for r in evaluation.auroc_binned(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert approx[k] == pytest.approx(v, rel=0.005)


def test_model_comparison_and_gate(spark, sf001):
    comp = evaluation.model_comparison(spark, sf001).collect()
    assert {r["model_name"] for r in comp} >= {"ensemble"}
    for r in comp:
        assert 0.0 <= r["auroc"] <= 1.0 and 0.0 <= r["f1"] <= 1.0
    gate = evaluation.quality_gate(spark, sf001).collect()
    assert all(r["passed"] == (r["auroc"] >= 0.75) for r in gate)


def test_class_report_rows(spark, sf001):
    rep = evaluation.class_report(spark, sf001).collect()
    by = {}
    for r in rep:
        by.setdefault((r["run_id"], r["model_name"]), {})[r["entry"]] = r
    cm = {(r["run_id"], r["model_name"]): r for r in evaluation.confusion_matrix(spark, sf001).collect()}
    for k, entries in by.items():
        c = cm[k]
        assert entries["1"]["support"] == c["tp"] + c["fn"]
        assert entries["0"]["support"] == c["tn"] + c["fp"]
        total = c["tp"] + c["fn"] + c["tn"] + c["fp"]
        assert entries["accuracy"]["precision"] == pytest.approx((c["tp"] + c["tn"]) / total)


def test_best_model_tie_order(spark):
    rows = [("r", m, 1, t, s, y) for m in ("gbm_b", "gbm_a") for t, s, y in ((1, 0.9, 1), (2, 0.1, 0))]
    df = spark.createDataFrame(rows, "run_id string, model_name string, Patient_ID long, ICULOS long, "
                                     "score double, label int")
    assert metrics.best_model(df).first()["model_name"] == "gbm_a"
