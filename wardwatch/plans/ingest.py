"""Ingest the hourly patient export into the raw observation store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardwatch.sources import stores
from wardwatch.sources.tables import table_path


def ingest(spark: SparkSession, export_path: str, store: str, fmt: str = "parquet") -> None:
    """Append every row of the export, read with its own schema, to the raw store."""
    stores.append_raw(spark.read.parquet(export_path), store, fmt)


def raw_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """One ingest run into an empty store; returns the store's content (NaN stored as NULL)."""
    store = store or os.path.join(stores.job_folder(spark, "raw_ingest"), "raw")
    ingest(spark, table_path(folder, "icu_hours"), store)
    return stores.read_store(spark, store)
