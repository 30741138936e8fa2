"""Physical plans: one exchange for all window features, pruned scans, no Python in the hot path."""

from wardwatch.operators import features, metrics
from wardwatch.plans import cleaning, evaluation
from wardwatch.sources.tables import observations


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_windows_share_one_exchange(spark, sf001):
    df = features.engineer_features(observations(spark, sf001))
    p = plan(df)
    assert p.count("Exchange hashpartitioning(Patient_ID") == 1
    for python in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(cleaning.forward_fill(spark, sf001))
    read = [line for line in p.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("HospAdmTime" not in line and "SepsisLabel" not in line for line in read)


def test_score_curve_has_no_single_partition_window(spark, sf001):
    p = plan(metrics.score_curve(evaluation.scored(spark, sf001)))
    assert "SinglePartition" not in p
