"""Hot-entity splitting gives the same answers as one window per entity."""

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from wardwatch.operators import features, ordered
from wardwatch.spec import Panel

P = Panel(entity="e", time="t", tiebreak="i", label="y", hour="h")


def build(spark):
    # a big entity 0 with repeated times, exact copies and long gaps, plus small entities
    rows = []
    i = 0
    for t in range(1, 40):
        for rep in range(3 if t % 4 else 1):
            i += 1
            v = None if (t + rep) % 3 else float(t * 10 + rep)
            rows.append((0, t, i, v, float(t) if t % 7 == 0 else None, 0))
    rows.append(rows[5])
    rows.append(rows[5])
    for e in (1, 2, 3):
        for t in range(1, 6):
            i += 1
            rows.append((e, t, i, None if t % 2 else float(e * 100 + t), None, 1 if t > 3 else 0))
    return spark.createDataFrame(rows, "e long, t long, i long, a double, b double, y int")


def both(spark, fn):
    plain = fn()
    spark.conf.set("wardwatch.hotEntityRows", "10")
    spark.conf.set("wardwatch.chunkRows", "4")
    try:
        split = fn()
        assert ordered.hot_entities(build(spark), P) is not None
    finally:
        spark.conf.unset("wardwatch.hotEntityRows")
        spark.conf.unset("wardwatch.chunkRows")
    return plain, split


@pytest.mark.parametrize("name", ["fill_forward", "fill_backward", "fill_forward_backward"])
def test_fills(spark, name):
    fn = getattr(ordered, name)
    plain, split = both(spark, lambda: fn(build(spark), ["a", "b"], P).toPandas())
    cols = ["e", "t", "i", "a", "b"]
    assert rows_of(plain, cols) == rows_of(split, cols)


def test_bounded_windows(spark):
    def run():
        df = build(spark)
        return ordered.over_entities(df, lambda w: {
            **features.lag_exprs(w, ["a"], [1, 3, 6]),
            **features.rolling_exprs(w, ["a"], [6], ["mean", "std", "min", "max"]),
            "hist": F.collect_list("i").over(w.rowsBetween(-11, 0)),
        }, 11, P).toPandas()
    plain, split = both(spark, run)
    cols = [c for c in plain.columns]
    assert rows_of(plain, cols) == rows_of(split, cols)


def test_positions(spark):
    plain, split = both(spark, lambda: ordered.with_position(build(spark), "pos", P).toPandas())
    cols = ["e", "t", "i", "a", "pos"]
    assert rows_of(plain, cols) == rows_of(split, cols)
    assert sorted(split[split.e == 0].pos.tolist()) == list(range(int((split.e == 0).sum())))


def test_global_fill_crosses_entities(spark):
    df = spark.createDataFrame([(1, 1, 1, None), (1, 2, 2, 5.0), (2, 1, 3, None), (3, 1, 4, None),
                                (3, 2, 5, 7.0), (4, 1, 6, None)], "e long, t long, i long, a double")
    out = ordered.fill_global(df, ["a"], P, buckets=2).orderBy("e", "t").toPandas()
    assert out.a.tolist() == [5.0, 5.0, 5.0, 5.0, 7.0, 7.0]


def test_values_never_cross_entities(spark):
    df = spark.createDataFrame([(1, 1, 1, 3.0), (2, 1, 2, None), (2, 2, 3, None)],
                               "e long, t long, i long, a double")
    out = ordered.fill_forward_backward(df, ["a"], P).where("e = 2").toPandas()
    assert out.a.isna().all()
