"""Live scores: last known vitals against brute force, whatever the order of arrival, and across a restart."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardwatch.operators import models
from wardwatch.operators.boosting import TreePreset
from wardwatch.sources.tables import bedside_feed, observations
from wardwatch.spec import VITALS
from wardwatch.streaming import bedside, inference


def brute_force(feed: pd.DataFrame) -> dict:
    feed = feed.drop_duplicates("reading_id").dropna(subset=["value"])
    vital = feed["measure"].str.strip().str.lower().map(bedside.CANONICAL)
    feed = feed.assign(vital=vital, hour=feed["measured_at"].dt.floor("h")).dropna(subset=["vital"])
    out = {}
    for patient, rows in feed.sort_values(["measured_at", "reading_id"]).groupby("Patient_ID"):
        known = dict.fromkeys(VITALS)
        for hour, part in rows.groupby("hour"):
            known |= dict(zip(part["vital"], part["value"]))
            out[patient, hour] = tuple(known.values())
    return out


@pytest.fixture(scope="module")
def bundle(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("live") / "bundle")
    model = inference.fit_live_model(observations(spark, sf001), TreePreset(trees=5, depth=3))
    models.save_bundle(path, {"live": model}, {"features": model.features})
    return path


def test_arrival_and_restart_do_not_change_the_table(spark, sf001, bundle, tmp_path):
    feed = bedside_feed(spark, sf001).where("pmod(Patient_ID, 5) = 0")
    tables = []
    for name, order in (("as sent", F.col("received_at")), ("shuffled", F.xxhash64("reading_id", "received_at"))):
        source, out, state = (str(tmp_path / name / part) for part in ("feed", "out", "state"))
        first = F.ntile(2).over(inference.Window.orderBy(order)) == 1
        halves = feed.withColumn("_first", first).cache()
        for half in ("_first", "not _first"):  # the second start goes on where the first ended
            halves.where(half).drop("_first").write.mode("append").parquet(source)
            bedside.start(spark, source, out, state).awaitTermination()
        rows = inference.scored_hours(spark, out, bundle).toPandas()
        assert not rows.duplicated(["Patient_ID", "hour_start"]).any() and rows["score"].between(0, 1).all()
        tables.append(rows.sort_values(["Patient_ID", "hour_start"]).reset_index(drop=True))
        halves.unpersist()
    pd.testing.assert_frame_equal(*tables)
    want = brute_force(feed.toPandas())
    got = {(r.Patient_ID, r.hour_start): tuple(getattr(r, v) for v in VITALS) for r in tables[0].itertuples()}
    assert got.keys() == want.keys()
    assert all(np.array_equal(np.array(got[k], float), np.array(want[k], float), equal_nan=True) for k in want)
