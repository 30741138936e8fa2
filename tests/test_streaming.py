"""Bedside stream: late, re-sent and misnamed readings; restart without double counting."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wardwatch.streaming import bedside

SCHEMA = bedside.FEED_SCHEMA


def ts(h, m=0):
    return dt.datetime(2025, 3, 1, h, m)


ARROW = pa.schema([("reading_id", pa.int64()), ("Patient_ID", pa.int64()), ("device_id", pa.string()),
                   ("measure", pa.string()), ("value", pa.float64()), ("unit", pa.string()),
                   ("measured_at", pa.timestamp("us")), ("received_at", pa.timestamp("us"))])


def write(spark, folder, name, rows):
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, ARROW)], schema=ARROW)
    pq.write_table(table, os.path.join(folder, name))


def summary(spark, out):
    return {(r["Patient_ID"], r["measure"], r["hour_start"].hour): (r["readings"], r["mean_value"])
            for r in bedside.hourly_summary(spark, out).collect()}


def test_stream_counts_once_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="bedside-")
    src, out, ckpt = os.path.join(root, "src"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    os.makedirs(src)
    # readings made up for the test: one re-sent, one misnamed, one NaN, one 30 hours late
    first = [
        (1, 7, "m1", " hr", 80.0, "bpm", ts(1, 5), ts(1, 6)),
        (2, 7, "m1", "HeartRate", 90.0, "bpm", ts(1, 40), ts(1, 41)),
        (3, 0, "m2", "SpO2", 97.0, "%", ts(1, 10), ts(1, 11)),
        (4, 7, "m1", "pulse", 70.0, None, ts(1, 12), ts(1, 13)),
        (5, 7, "m1", "Temp ", float("nan"), "C", ts(1, 15), ts(1, 16)),
    ]
    write(spark, src, "a.parquet", first)
    q = bedside.start(spark, src, out, ckpt)
    q.awaitTermination()
    assert summary(spark, out) == {(7, "HR", 1): (2, 85.0), (0, "O2Sat", 1): (1, 97.0)}
    assert [r["reading_id"] for r in bedside.quarantined(spark, out).collect()] == [4]

    # restart on the same checkpoint with a second file: a re-send and a late reading
    second = [
        (2, 7, "m1", "HeartRate", 90.0, "bpm", ts(1, 40), ts(2, 1)),
        (6, 7, "m1", "HR", 100.0, "bpm", ts(1, 50), ts(7, 0)),
    ]
    write(spark, src, "b.parquet", second)
    q = bedside.start(spark, src, out, ckpt)
    q.awaitTermination()
    assert summary(spark, out) == {(7, "HR", 1): (3, 90.0), (0, "O2Sat", 1): (1, 97.0)}

    # a third run with nothing new changes nothing
    q = bedside.start(spark, src, out, ckpt)
    q.awaitTermination()
    assert summary(spark, out) == {(7, "HR", 1): (3, 90.0), (0, "O2Sat", 1): (1, 97.0)}


def test_late_and_resent_readings_count_once(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    # made-up readings: files out of arrival order, and a copy sent again weeks later
    late = (1, 7, "m1", "HR", 80.0, "bpm", ts(1), ts(2))
    write(spark, src, "a.parquet", [(2, 7, "m1", "HR", 90.0, "bpm", ts(1, 9), ts(1, 9) + dt.timedelta(days=30))])
    write(spark, src, "b.parquet", [late])
    write(spark, src, "c.parquet", [late[:7] + (ts(2) + dt.timedelta(days=60),)])
    out = str(tmp_path / "out")
    bedside.start(spark, str(src), out, str(tmp_path / "ckpt"), files_per_trigger=1).awaitTermination()
    assert summary(spark, out) == {(7, "HR", 1): (2, 85.0)}


def test_feed_as_a_file_or_a_folder(spark, tmp_path):
    rows = [(i, i % 3, "m1", "HR", 60.0 + i, "bpm", ts(i % 5), ts(i % 5, 30)) for i in range(40)]  # made up
    found = []
    for kind in ("file", "folder"):
        base = tmp_path / kind
        base.mkdir()
        if kind == "file":
            write(spark, base, "bedside_feed.parquet", rows)
        else:
            (base / "bedside_feed.parquet").mkdir()
            write(spark, base / "bedside_feed.parquet", "part-0.parquet", rows[:20])
            write(spark, base / "bedside_feed.parquet", "part-1.parquet", rows[20:])
        found.append(sorted(map(tuple, bedside.bedside_hourly_vitals(spark, str(base)).collect())))
    assert found[0] == found[1] and sum(r[3] for r in found[0]) == 40
    with pytest.raises(Exception):
        bedside.bedside_hourly_vitals(spark, str(tmp_path / "nowhere"))
