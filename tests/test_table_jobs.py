"""Table-level jobs without reference SQL: schema checks, feature sets, the split
job, reports and ingest, checked against their rules and brute-force counts."""

import os

import pytest
from pyspark.sql import functions as F

from wardwatch.operators import features, metrics, split
from wardwatch.plans import cleaning, evaluation, featuring, ingest, splitting
from wardwatch.sources import stores
from wardwatch.sources.tables import observations


def test_compact_features_are_whole(spark, sf001):
    out = featuring.compact_features(spark, sf001)
    feats = [c for c in out.columns if c not in ("Patient_ID", "ICULOS", "csv_index", "SepsisLabel")]
    assert len(feats) == 28
    assert out.count() == observations(spark, sf001).count()
    gaps = out.agg(*[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in feats]).first()
    assert all(v == 0 for v in gaps.asDict().values())


def test_sequence_dataset_histories(spark, sf001):
    out = featuring.sequence_dataset(spark, sf001).cache()
    ids = [r[0] for r in observations(spark, sf001).select("Patient_ID").distinct().orderBy("Patient_ID")
           .limit(5000).collect()]
    assert set(r[0] for r in out.select("Patient_ID").distinct().collect()) == set(ids)
    shape = out.select(F.size("seq").alias("n"), F.size(F.col("seq")[0]).alias("w")).distinct().collect()
    assert [(r["n"]) for r in shape] == [12] and len(shape) == 1
    # the i-th row of a patient (0-based) has 11 - i zero vectors in front when i < 11
    from pyspark.sql import Window
    w = Window.partitionBy("Patient_ID").orderBy("ICULOS", "csv_index")
    pos = out.withColumn("i", F.row_number().over(w) - 1)
    zeros = F.size(F.filter("seq", lambda v: F.aggregate(v, F.lit(0.0), lambda a, x: a + F.abs(x)) == 0))
    wrong = pos.where((F.col("i") < 11) & (zeros < 11 - F.col("i")))
    assert wrong.count() == 0
    out.unpersist()


def test_patient_split_job(spark, sf001):
    a = splitting.patient_split(spark, sf001).cache()
    total = cleaning.preprocess(spark, sf001)  # no clean store yet: the job cleans the raw rows
    assert a.agg(F.sum("rows")).first()[0] == total.count()
    assert a.select("Patient_ID").distinct().count() == a.count()
    shares = {r["split"]: r["n"] for r in a.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(shares.values())
    assert abs(shares["test"] / n - 0.15) < 0.02 and abs(shares["validation"] / n - 0.15) < 0.02
    a.unpersist()


def test_patient_split_reads_the_named_clean_store(spark, sf001, tmp_path):
    few = observations(spark, sf001).where("Patient_ID % 2 = 0")
    stores.overwrite_clean(few, str(tmp_path / "prepared"))
    a = splitting.patient_split(spark, sf001, clean_store=str(tmp_path / "prepared"))
    assert a.agg(F.sum("rows")).first()[0] == few.count()


def test_split_job_finds_what_data_preparation_wrote(spark, sf001, tmp_path):
    store = str(tmp_path / "shared")
    spark.conf.set("wardwatch.cleanStore", store)
    try:
        assert stores.latest_version(spark, store) is None
        observations(spark, sf001).limit(5).write.parquet(stores.new_version(store))  # an older version
        prepared = cleaning.data_pipeline(spark, sf001)
        a = splitting.patient_split(spark, sf001)
        assert stores.latest_version(spark, store) in prepared.inputFiles()[0]
        assert a.agg(F.sum("rows")).first()[0] == prepared.count() > 5
    finally:
        spark.conf.unset("wardwatch.cleanStore")


def test_leak_in_written_splits_fails(spark, tmp_path):
    rows = spark.createDataFrame([(1, "train"), (2, "test"), (1, "test")], "Patient_ID long, split string")
    stores.write_splits(rows.withColumn("HR", F.lit(80.0)), str(tmp_path / "splits"))
    with pytest.raises(split.LeakageError):
        splitting.check_written_splits(spark, str(tmp_path / "splits"))


def test_missingness_features_describe_the_rows_before_filling(spark, sf001):
    raw = observations(spark, sf001)
    counts = ["vital_count", "vital_missing_count", "key_lab_count", "all_lab_count"]
    keys = ["Patient_ID", "ICULOS", "csv_index"]
    want = features.add_missingness_features(raw).select(*keys, *counts).distinct()
    got = cleaning.featured_rows(raw).select(*keys, *counts)
    assert got.select("vital_count").distinct().count() > 1
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_split_summary_and_leakage(spark, sf001):
    leak = splitting.split_leakage_check(spark, sf001).collect()
    assert len(leak) == 3 and all(r["shared"] == 0 for r in leak)
    summary = splitting.split_summary(spark, sf001).collect()
    total = observations(spark, sf001)
    assert sum(r["rows"] for r in summary) == total.count()
    assert sum(r["patients"] for r in summary) == total.select("Patient_ID").distinct().count()


def test_evaluation_report_agrees_with_its_parts(spark, sf001):
    rep = evaluation.evaluation_report(spark, sf001)
    thr = evaluation.threshold_metrics(spark, sf001)
    keys = ["run_id", "model_name"]
    shared = [c for c in thr.columns if c in rep.columns and c not in keys]
    j = rep.select(*keys, *[F.col(c).alias(f"r_{c}") for c in shared]).join(thr, keys)
    assert j.count() == thr.count() > 0
    bad = j.where(" OR ".join(f"NOT (abs(coalesce(r_{c}, -1) - coalesce({c}, -1)) < 1e-12)" for c in shared))
    assert bad.count() == 0


def test_best_iteration_takes_earliest_best_run(spark):
    # made-up scores: run-2 and run-3 rank perfectly, run-1 does not
    rows = []
    for run, scores in [("run-1", [0.9, 0.1, 0.8, 0.2]), ("run-2", [0.9, 0.8, 0.2, 0.1]),
                        ("run-3", [0.7, 0.6, 0.3, 0.2])]:
        for label, s in zip([1, 1, 0, 0], scores):
            rows.append((run, "m", s, label))
    scored = spark.createDataFrame(rows, "run_id string, model_name string, score double, label int")
    best = metrics.best_iteration(scored).collect()
    assert len(best) == 1 and best[0]["run_id"] == "run-2" and best[0]["runs"] == 3
    assert best[0]["average_precision"] == pytest.approx(1.0)


def test_raw_ingest_appends(spark, sf001, tmp_path):
    store = str(tmp_path / "raw")
    first = ingest.raw_ingest(spark, sf001, store).count()
    ingest.ingest(spark, os.path.join(sf001, "icu_hours.parquet"), store)
    assert first == observations(spark, sf001).count()
    assert spark.read.parquet(store).count() == 2 * first
