"""Readers for the project's tables.

Every reader takes a folder (or a full path) from the caller and returns a
lazy DataFrame, so column pruning and filters reach the Parquet scan.
Floating-point columns are NULL-normalised here (see ``functions.missing``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardwatch.functions.missing import nan_to_null


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, normalise: bool = True) -> DataFrame:
    """Read ``name`` from ``folder``; NaN becomes NULL when ``normalise``."""
    df = spark.read.parquet(table_path(folder, name))
    return nan_to_null(df) if normalise else df


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly observation table (one row per patient-hour)."""
    return read_table(spark, folder, "icu_hours")


def stays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "icu_stays")


def bedside_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bedside_feed")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores written by past model runs."""
    return read_table(spark, folder, "model_scores")


def validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the same runs on their validation patients."""
    return read_table(spark, folder, "validation_scores")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def measure_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue of the observation table's columns: group, required, flagged, unit."""
    return read_table(spark, folder, "measure_catalog")
