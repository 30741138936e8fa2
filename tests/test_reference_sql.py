"""Every job that has reference SQL returns exactly what the SQL returns."""

import os

import pytest

from helpers import duck, same_rows
from wardwatch.plans import cleaning, featuring


WINDOWED = [
    (cleaning.forward_fill, cleaning.FORWARD_FILL_SQL),
    (cleaning.backward_fill, cleaning.BACKWARD_FILL_SQL),
    (cleaning.global_fill, cleaning.GLOBAL_FILL_SQL),
    (featuring.lag_features, featuring.LAG_FEATURES_SQL),
    (featuring.lab_trends, featuring.LAB_TRENDS_SQL),
    (featuring.sirs_score, featuring.SIRS_SCORE_SQL),
    (featuring.rolling_stats, featuring.ROLLING_STATS_SQL),
    (featuring.entity_timeline, featuring.ENTITY_TIMELINE_SQL),
    (featuring.sequence_windows, featuring.SEQUENCE_WINDOWS_SQL),
    (cleaning.entity_median_fill, cleaning.ENTITY_MEDIAN_FILL_SQL),
]


@pytest.mark.parametrize("job,sql", WINDOWED, ids=[j.__name__ for j, _ in WINDOWED])
def test_windowed_jobs_split_hot_entities_exactly(spark, sf001, hot, job, sql):
    """With every entity above 20 rows treated as hot, results are unchanged."""
    ref = duck(sf001).execute(sql).df()
    assert same_rows(job(spark, sf001), ref)


@pytest.fixture()
def sampled_hot(spark):
    """Entities above 1,000 rows are hot and are found from a 20% sample of the keys."""
    spark.conf.set("wardwatch.hotEntityRows", "1000")
    spark.conf.set("wardwatch.chunkRows", "300")
    spark.conf.set("wardwatch.hotSampleRows", "200")
    yield
    for k in ("wardwatch.hotEntityRows", "wardwatch.chunkRows", "wardwatch.hotSampleRows"):
        spark.conf.unset(k)


def test_sampled_detection_finds_the_unlinked_key(spark, sf001, sampled_hot):
    from wardwatch.operators import ordered
    from wardwatch.sources.tables import observations

    df = observations(spark, sf001)
    params = ordered.hot_entities(df)
    exact = df.groupBy("Patient_ID").count().where("count > 1000").collect()
    assert params is not None and exact
    assert sorted(r["Patient_ID"] for r in params.collect()) == sorted(r["Patient_ID"] for r in exact)


@pytest.mark.parametrize("job,sql", WINDOWED[:2] + WINDOWED[4:5], ids=["forward_fill", "backward_fill", "rolling"])
def test_windowed_jobs_with_sampled_detection(spark, sf001, sampled_hot, job, sql):
    ref = duck(sf001).execute(sql).df()
    assert same_rows(job(spark, sf001), ref)
