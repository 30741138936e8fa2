"""Patient splits: exact sizes, disjoint, complete, and independent of partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from wardwatch.operators import split
from wardwatch.sources.tables import observations


@pytest.fixture(scope="module")
def table(spark, sf001):
    return observations(spark, sf001)


def sizes(df, col="split"):
    return {(r["label"], r[col]): r["count"] for r in df.groupBy("label", col).count().collect()}


def strata(table):
    lab = split.entity_labels(table, name="label")
    return {r["label"]: r["count"] for r in lab.groupBy("label").count().collect()}


def test_three_way_sizes_and_disjoint(table):
    a = split.three_way_split(table)
    n = strata(table)
    got = sizes(a)
    for lab, cnt in n.items():
        k_test = math.floor(cnt * 0.15)
        k_test = min(cnt, max(1, k_test)) if lab == 1 else k_test
        m = cnt - k_test
        k_val = math.floor(m * (0.15 / (1 - 0.15)))
        k_val = min(m, max(1, k_val)) if lab == 1 else k_val
        assert got.get((lab, "test"), 0) == k_test
        assert got.get((lab, "validation"), 0) == k_val
        assert got.get((lab, "train"), 0) == cnt - k_test - k_val
    assert a.count() == a.select("Patient_ID").distinct().count() == sum(n.values())
    assert all(r["shared"] == 0 for r in split.check_leakage(a).collect())


def test_same_assignment_after_repartition(table):
    a = {r[0]: r[1] for r in split.three_way_split(table).select("Patient_ID", "split").collect()}
    b = {r[0]: r[1] for r in split.three_way_split(table.repartition(13)).select("Patient_ID", "split").collect()}
    assert a == b


def test_other_splits_sizes(table):
    n = strata(table)
    cut = sizes(split.cutpoint_split(table))
    tail = sizes(split.tail_split(table))
    hold = sizes(split.stratified_holdout(table))
    for lab, cnt in n.items():
        assert cut.get((lab, "train"), 0) == math.floor(0.7 * cnt)
        assert cut.get((lab, "validation"), 0) == math.floor(0.85 * cnt) - math.floor(0.7 * cnt)
        assert tail.get((lab, "test"), 0) == math.floor(0.15 * cnt)
        assert tail.get((lab, "validation"), 0) == math.floor(0.15 * cnt)
        k = math.floor(cnt * 0.15)
        assert hold.get((lab, "holdout"), 0) == (min(cnt, max(1, k)) if lab == 1 else k)
    g = split.group_split(table)
    total = sum(n.values())
    assert g.where("split = 'train'").count() == math.floor(0.8 * total)


def test_small_strata(spark):
    # three positive patients: tail split keeps all of them in train
    df = spark.createDataFrame([(i, 1, 1, i) for i in range(3)] + [(10 + i, 1, 0, 10 + i) for i in range(30)],
                               "Patient_ID long, ICULOS long, SepsisLabel int, csv_index long")
    t = sizes(split.tail_split(df))
    assert t.get((1, "train")) == 3 and t.get((0, "train")) == 22 and t.get((0, "test")) == 4


def test_row_sample_exact_size(table):
    n = table.count()
    s = split.row_sample(table)
    assert s.count() == round(0.1 * n)
    assert s.join(table.select("csv_index").distinct(), "csv_index", "left_anti").count() == 0


def test_row_stratified_split_quotas(table):
    out = split.row_stratified_split(table)
    n = table.count()
    v = math.ceil(0.15 * n)
    assert out.where("split = 'validation'").count() == v
    per = {r["SepsisLabel"]: r["count"] for r in out.where("split = 'validation'").groupBy("SepsisLabel").count().collect()}
    cls = {r["SepsisLabel"]: r["count"] for r in table.groupBy("SepsisLabel").count().collect()}
    for lab, c in cls.items():
        assert abs(per.get(lab, 0) - v * c / n) < 1.0


def test_first_n_entities(table):
    out = split.first_n_entities(table, 10)
    ids = sorted(r[0] for r in table.select("Patient_ID").distinct().collect())[:10]
    assert sorted(r[0] for r in out.select("Patient_ID").distinct().collect()) == ids
    assert out.count() == table.where(F.col("Patient_ID").isin(ids)).count()
