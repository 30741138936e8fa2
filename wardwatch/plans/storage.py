"""Jobs that write a store and read it back: CSV copies, the raw and clean
stores, split files, the source fallback and the written row order.

Each job writes under a fresh folder of the shared checkpoint folder (or a
``work_dir`` the caller names), reads back what it wrote and returns it, so
the result is exactly what a later job would load.  ``*_SQL`` constants
state the expected content in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import ordered, split
from wardwatch.plans.quality import DOUBLE_COLUMNS, TABLE_COLUMNS
from wardwatch.plans.sqltext import nz
from wardwatch.sources import stores
from wardwatch.sources.tables import observations, table_path
from wardwatch.spec import ICU

# The observation table with NaN read as missing, in export column order.
OBSERVATIONS_SQL = "SELECT " + ", ".join(
    f'{nz(c)} AS "{c}"' if c in DOUBLE_COLUMNS else f'"{c}"' for c in TABLE_COLUMNS) + " FROM icu_hours"


def csv_round_trip(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write the observation table as CSV with a header row, then read it back.

    The read uses the table's own schema, so a column that is empty in the
    file stays numeric, and both a blank cell and the text ``NaN`` come back
    as missing.
    """
    work = work_dir or stores.job_folder(spark, "csv_copy")
    df = observations(spark, folder)
    path = os.path.join(work, "observations_csv")
    stores.write_csv(df, path)
    return stores.read_csv(spark, path, schema=df.schema)


CSV_ROUND_TRIP_SQL = OBSERVATIONS_SQL


def raw_fetch(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Load the export into a fresh raw store, then read the whole store back.

    The store's schema is the union of its files' columns; a store id
    column, if a loader added one, is dropped.
    """
    work = work_dir or stores.job_folder(spark, "raw_fetch")
    store = os.path.join(work, "raw")
    stores.append_raw(spark.read.parquet(table_path(folder, "icu_hours")), store)
    return stores.read_store(spark, store).drop("_id")


RAW_FETCH_SQL = OBSERVATIONS_SQL


def clean_overwrite(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Clean the observation table, replace the clean store with it, read the store back."""
    from wardwatch.plans.cleaning import preprocess_frame

    work = work_dir or stores.job_folder(spark, "clean_store")
    store = os.path.join(work, "clean")
    cleaned = preprocess_frame(observations(spark, folder)).frame
    stores.overwrite_clean(cleaned, store)
    return stores.read_store(spark, store)


def fallback_source(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Rows of the first usable source: the clean store, its CSV copy, the raw table.

    A source that is absent, unreadable or empty is skipped.  ``source``
    names the one that was read.
    """
    work = work_dir or stores.job_folder(spark, "fallback_source")
    candidates = [(os.path.join(work, "clean"), "parquet"), (os.path.join(work, "clean_csv"), "csv")]
    df, used = stores.fallback_scan(spark, candidates, folder)
    return df.withColumn("source", F.lit(used))


FALLBACK_SOURCE_SQL = OBSERVATIONS_SQL.replace(" FROM icu_hours", ", 'icu_hours' AS source FROM icu_hours")


def split_files(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write every row under its patient's 70/15/15 split, then read the three splits back.

    Each read filters on the partition column, so it lists only its own
    split's files.
    """
    work = work_dir or stores.job_folder(spark, "split_files")
    out_dir = os.path.join(work, "splits")
    df = observations(spark, folder)
    assignment = split.three_way_split(df)
    stores.write_splits(df.join(assignment.select(ICU.entity, "split").hint("shuffle_hash"), ICU.entity, "inner"), out_dir)
    parts = [stores.read_split(spark, out_dir, s) for s in split.SPLITS]
    return reduce(DataFrame.unionByName, parts)


def sorted_rows(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The observation table laid out in (patient, hour, export index) order for writing.

    Range partitioning on the whole key spreads a very large patient over
    several partitions; missing times sort last.
    """
    return ordered.panel_sort(observations(spark, folder), partitions)


SORTED_ROWS_SQL = OBSERVATIONS_SQL


def septic_patient_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the patients who were ever septic (a semi-join on the patient list).

    Only the list is held in memory, so a patient of any size passes through a task unsorted.
    """
    df = observations(spark, folder)
    ids = split.entity_labels(df, ICU, "label").where(F.col("label") == 1).select(ICU.entity)
    return df.join(ids.hint("shuffle_hash"), on=ICU.entity, how="left_semi")


SEPTIC_PATIENT_ROWS_SQL = OBSERVATIONS_SQL + (
    " WHERE Patient_ID IN (SELECT Patient_ID FROM icu_hours GROUP BY 1 HAVING max(SepsisLabel) = 1)")
