"""Stores written and read back: overwrite semantics, source fallback, split files, row order."""

import os
import tempfile

from pyspark.sql import functions as F

from wardwatch.operators import features, ordered, split
from wardwatch.plans import featuring, storage
from wardwatch.sources import stores
from wardwatch.sources.tables import observations


def test_clean_store_holds_one_copy_after_two_writes(spark, sf001):
    work = tempfile.mkdtemp(prefix="clean-store-")
    first = storage.clean_overwrite(spark, sf001, work).count()
    second = storage.clean_overwrite(spark, sf001, work).count()
    assert first == second > 0


def test_fallback_skips_empty_store_then_reads_csv_copy(spark, sf001):
    work = tempfile.mkdtemp(prefix="fallback-")
    df = observations(spark, sf001)
    df.where(F.lit(False)).write.parquet(os.path.join(work, "clean"))
    stores.write_csv(df.where(F.col("Patient_ID") > 0), os.path.join(work, "clean_csv"))
    out = storage.fallback_source(spark, sf001, work)
    assert out.select("source").distinct().first()[0].endswith("clean_csv")
    assert out.count() == df.where(F.col("Patient_ID") > 0).count()


def test_split_files_read_back_every_row_once(spark, sf001):
    df = observations(spark, sf001)
    back = storage.split_files(spark, sf001)
    assert back.count() == df.count()
    per = back.groupBy("Patient_ID").agg(F.countDistinct("split").alias("k"))
    assert per.where("k > 1").count() == 0
    assignment = split.three_way_split(df)
    mismatched = back.select("Patient_ID", "split").distinct().join(
        assignment.select("Patient_ID", F.col("split").alias("assigned")), "Patient_ID").where("split != assigned")
    assert mismatched.count() == 0


def test_sorted_rows_are_in_key_order_across_partitions(spark, sf001):
    out = storage.sorted_rows(spark, sf001, partitions=6)
    keys = ["Patient_ID", "ICULOS", "csv_index"]
    rows = out.select(*keys, F.spark_partition_id().alias("p")).collect()
    seq = [(r["p"], tuple(r[k] for k in keys)) for r in rows]
    assert [k for _, k in seq] == sorted(k for _, k in seq)
    assert [p for p, _ in seq] == sorted(p for p, _ in seq)


def test_sorted_rows_spread_a_hot_patient(spark, sf001):
    out = storage.sorted_rows(spark, sf001, partitions=16)
    parts = out.where("Patient_ID = 0").select(F.spark_partition_id()).distinct().count()
    assert parts > 1


def test_available_columns_keep_list_order(spark, sf001):
    rows = featuring.available_columns(spark, sf001).where("group = 'vital'").orderBy("position").collect()
    assert [r["column"] for r in rows] == ["HR", "O2Sat", "Temp", "SBP", "MAP", "DBP", "Resp"]


def test_align_to_adds_absent_drops_extra_and_fills(spark):
    df = spark.createDataFrame([(1, 2, None, 5.0, "x"), (1, 3, 80.0, None, "y")],
                               "Patient_ID long, ICULOS long, HR double, Extra double, note string")
    out = features.align_to(df, ["Temp", "HR"])
    assert out.columns == ["Patient_ID", "ICULOS", "Temp", "HR"]
    assert [tuple(r) for r in out.orderBy("ICULOS").collect()] == [(1, 2, 0.0, 0.0), (1, 3, 0.0, 80.0)]


def test_hot_positions_cover_every_row(spark, sf001, hot):
    df = observations(spark, sf001).select("Patient_ID", "ICULOS", "csv_index")
    out = ordered.with_position(df)
    per = out.groupBy("Patient_ID").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"),
                                        F.max("position").alias("hi"),
                                        F.countDistinct("position").alias("d"))
    assert per.where("lo != 0 OR hi != n - 1 OR d != n").count() == 0


def test_empty_csv_column_keeps_its_type(spark, sf001, tmp_path):
    raw = observations(spark, sf001).limit(50).withColumn("EtCO2", F.lit(None).cast("double"))
    stores.write_csv(raw, str(tmp_path / "copy"))
    found, source = stores.fallback_scan(spark, [(str(tmp_path / "copy"), "csv")], sf001)
    assert source.endswith("copy") and dict(found.dtypes) == dict(raw.dtypes)


def test_rows_meet_patient_lists_unsorted(spark, sf001, tmp_path, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with very many patients
    written = []
    monkeypatch.setattr(stores, "write_splits", lambda rows, path: written.append(rows) or rows.limit(9).write.partitionBy(
        "split").parquet(path))
    try:
        storage.split_files(spark, sf001, str(tmp_path))
        for df in (storage.septic_patient_rows(spark, sf001), *written):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
