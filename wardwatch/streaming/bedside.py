"""Streaming: hourly vital summaries per patient from the bedside monitor feed.

The feed arrives in arrival order with late, re-sent and misnamed readings.
The stream

* canonicalises measure names (trimmed, case-insensitive, with the two
  synonyms) and sends unknown names to a quarantine sink;
* writes each micro-batch's readings under the batch id, overwriting that
  batch's folder, so a batch replayed after a restart replaces its own output
  instead of adding to it.

The hourly summary drops re-sent readings and aggregates.  The stream keeps no
state, so a reading counts in its measured hour however late
or out of order it arrives, and a copy never counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.sources.stores import job_folder
from wardwatch.sources.tables import table_path
from wardwatch.spec import VITALS

# Accepted spellings (after trimming and lower-casing) of the seven vitals.
SYNONYMS = {"heartrate": "HR", "spo2": "O2Sat"}
CANONICAL = {v.lower(): v for v in VITALS} | SYNONYMS

FEED_SCHEMA = ("reading_id long, Patient_ID long, device_id string, measure string, value double, "
               "unit string, measured_at timestamp_ntz, received_at timestamp_ntz")


def canonical_measure(col) -> F.Column:
    key = F.lower(F.trim(col))
    out = F.lit(None).cast("string")
    for k, v in CANONICAL.items():
        out = F.when(key == k, F.lit(v)).otherwise(out)
    return out


def start(spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_trigger: int = 200,
          available_now: bool = True):
    """Start the stream over ``source``, a Parquet file or a folder of them; returns the StreamingQuery."""
    spark.read.schema(FEED_SCHEMA).parquet(source)  # raises an error when there is no such source
    # a stream takes a single file only as a pattern, so the last letter becomes one
    pattern = f"{source[:-1]}[{source[-1]}]"
    feed = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(pattern)
    feed = feed.withColumn("vital", canonical_measure(F.col("measure")))
    readings_dir, quarantine_dir = os.path.join(out_dir, "readings"), os.path.join(out_dir, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("vital").isNull()).drop("vital").write.mode("overwrite").parquet(
            os.path.join(quarantine_dir, f"batch_id={batch_id}"))
        known = batch.where(F.col("vital").isNotNull()).select(
            "reading_id", "Patient_ID", F.col("vital").alias("measure"), "value", "measured_at")
        known.write.mode("overwrite").parquet(os.path.join(readings_dir, f"batch_id={batch_id}"))

    w = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def counted_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All readings with a value stored so far, each once."""
    schema = "reading_id long, Patient_ID long, measure string, value double, measured_at timestamp_ntz, batch_id long"
    readings = spark.read.schema(schema).parquet(os.path.join(out_dir, "readings"))
    return readings.where("value is not null and not isnan(value)").dropDuplicates(["reading_id"])


def hourly_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings, mean, min and max per (patient, measure, hour) from all batches so far."""
    hour = F.date_trunc("hour", F.col("measured_at")).cast("timestamp_ntz")
    return counted_readings(spark, out_dir).groupBy("Patient_ID", "measure", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


def bedside_hourly_vitals(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over the feed until it is consumed, then return the hourly summary."""
    work = work_dir or job_folder(spark, "bedside_hourly_vitals")
    q = start(spark, table_path(folder, "bedside_feed"), os.path.join(work, "out"), os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return hourly_summary(spark, os.path.join(work, "out"))


# The final hourly summary over the whole feed, as reference SQL.
BEDSIDE_HOURLY_VITALS_SQL = """
WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS k
                             FROM bedside_feed) WHERE k = 1),
named AS (SELECT *, CASE lower(trim(measure)) {cases} END AS vital FROM once)
SELECT Patient_ID, vital AS measure, CAST(date_trunc('hour', measured_at) AS TIMESTAMP) AS hour_start,
       CAST(count(*) AS BIGINT) AS readings, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM named WHERE vital IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2, 3
""".format(cases=" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CANONICAL.items()))
