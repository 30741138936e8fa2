"""Stores the jobs write and read: raw and clean observation stores, splits, CSV.

The raw store is append-only (a rerun appends another copy, as the export
loader always did); the clean store and the splits are replaced on each
write.  All of them are Parquet folders by default; ``fmt`` selects any
other Spark data source.
"""

from __future__ import annotations

import logging
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wardwatch.functions.missing import nan_to_null
from wardwatch.session import checkpoint_dir
from wardwatch.sources.tables import observations

log = logging.getLogger(__name__)


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def append_raw(df: DataFrame, store: str, fmt: str = "parquet") -> None:
    """Append every row (repeats kept, NaN stored as NULL); nothing validated or sorted."""
    nan_to_null(df).write.format(fmt).mode("append").save(store)


def read_store(spark: SparkSession, store: str, fmt: str = "parquet") -> DataFrame:
    """Full read of a store; Parquet stores merge the schemas of their files."""
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return nan_to_null(reader.load(store))


def overwrite_clean(df: DataFrame, store: str, fmt: str = "parquet",
                    max_records_per_file: int = 1_000_000) -> None:
    """Replace the clean store's content."""
    (df.write.format(fmt).mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .save(store))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, replacing what is there."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """CSV with a header; an explicit schema avoids inferring empty columns as strings."""
    r = spark.read.option("header", True)
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return nan_to_null(r.csv(path))


def _typed(df: DataFrame, like: DataFrame) -> DataFrame:
    """Columns that ``like`` has too get its types; an empty CSV column would be read as text."""
    types = dict(like.dtypes)
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def fallback_scan(spark: SparkSession, candidates: list, folder: str) -> tuple[DataFrame, str]:
    """The first candidate store that exists and holds rows; else the raw observation table.

    A candidate is a path (a Parquet store) or a ``(path, format)`` pair;
    CSV candidates are read with a header row.  Returns the frame and the
    name of the source that was read.
    """
    raw = observations(spark, folder)
    for cand in candidates:
        path, fmt = (cand, "parquet") if isinstance(cand, str) else cand
        try:
            df = _typed(read_csv(spark, path), raw) if fmt == "csv" else read_store(spark, path, fmt)
            if not df.isEmpty():
                return df, path
            log.info("store %s is empty", path)
        except AnalysisException as e:
            log.info("store %s unreadable: %s", path, str(e).splitlines()[0])
    return raw, "icu_hours"


def new_version(store: str) -> str:
    """A folder for new content of a store that jobs share; earlier content stays."""
    return f"{store}/version={time.time_ns()}"


def latest_version(spark: SparkSession, store: str) -> str | None:
    """The folder of the newest content that was written to a shared store, if there is any."""
    try:
        newest = spark.read.parquet(store).agg(F.max("version")).first()[0]
    except AnalysisException as missing:
        log.info("no content at %s: %s", store, str(missing).splitlines()[0])
        return None
    return newest and f"{store}/version={newest}"


def run_records(spark: SparkSession) -> str:
    """The table of run records that all training runs share: ``wardwatch.runRecords``,
    else a folder under the shared checkpoint folder."""
    return spark.conf.get("wardwatch.runRecords", None) or os.path.join(checkpoint_dir(spark), "run_records")


def record_run(record: DataFrame, table: str) -> DataFrame:
    """Append records (``run_id, metric, value``) to the shared table and return its content.

    What the table has already of a run is left as it is, so a run that is
    recorded again adds nothing, and a record that broke off is completed.
    """
    spark = record.sparkSession
    record = record.select("run_id", "metric", F.col("value").cast("double"))
    try:
        known = spark.read.schema(record.schema).parquet(table)
        record = record.join(known.select("run_id", "metric"), ["run_id", "metric"], "left_anti")
    except AnalysisException as missing:
        log.info("starting the run records at %s: %s", table, str(missing).splitlines()[0])
    record.coalesce(1).write.mode("append").parquet(table)  # a few dozen rows per run
    return read_records(spark, table)


def read_records(spark: SparkSession, table: str) -> DataFrame:
    """The shared records, one row per run and metric even where two writers met."""
    rows = spark.read.schema("run_id string, metric string, value double").parquet(table)
    return rows.groupBy("run_id", "metric").agg(F.min("value").alias("value"))


def write_splits(rows: DataFrame, out_dir: str) -> None:
    """All rows, partitioned by ``split`` (replaces earlier splits).

    A writing task sorts its rows by split, so the rows are dealt out evenly first.
    """
    rows.hint("rebalance").write.mode("overwrite").partitionBy("split").parquet(out_dir)


def read_split(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One split; the filter prunes the other partitions."""
    return spark.read.parquet(out_dir).where(F.col("split") == name)
