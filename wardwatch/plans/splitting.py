"""Patient-level labels and splits, row-level splits and samples, with reference SQL."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import profile, split
from wardwatch.plans import cleaning
from wardwatch.plans.quality import DOUBLE_COLUMNS
from wardwatch.plans.sqltext import nz
from wardwatch.sources import stores
from wardwatch.sources.tables import observations
from wardwatch.spec import ICU

log = logging.getLogger(__name__)


def entity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Ever-positive label per patient."""
    return split.entity_labels(observations(spark, folder))


ENTITY_LABELS_SQL = "SELECT Patient_ID, max(SepsisLabel) AS patient_sepsis FROM icu_hours GROUP BY 1"


def entity_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return split.entity_prevalence(observations(spark, folder))


ENTITY_PREVALENCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS patients, CAST(count_if(l = 1) AS BIGINT) AS positive_patients,
       count_if(l = 1)::DOUBLE / count(*) AS positive_share
FROM (SELECT Patient_ID, max(SepsisLabel) AS l FROM icu_hours GROUP BY 1)
"""


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return split.class_weights(observations(spark, folder))


CLASS_WEIGHTS_SQL = """
SELECT CAST(count_if(SepsisLabel = 0) AS BIGINT) AS negatives, CAST(count_if(SepsisLabel = 1) AS BIGINT) AS positives,
       count_if(SepsisLabel = 0)::DOUBLE / greatest(count_if(SepsisLabel = 1), 1) AS positive_weight
FROM icu_hours
"""


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """15% of patients per ever-positive stratum held out, at least one positive."""
    return split.stratified_holdout(observations(spark, folder))


def three_way_split(spark: SparkSession, folder: str) -> DataFrame:
    """Patients split 70/15/15 within each ever-positive stratum: 15% test first,
    then 15/85 of the rest validation (each holdout keeps at least one positive)."""
    return split.three_way_split(observations(spark, folder))


def cutpoint_split(spark: SparkSession, folder: str) -> DataFrame:
    return split.cutpoint_split(observations(spark, folder))


def tail_split(spark: SparkSession, folder: str) -> DataFrame:
    return split.tail_split(observations(spark, folder))


def group_split(spark: SparkSession, folder: str) -> DataFrame:
    return split.group_split(observations(spark, folder))


def row_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """15% of rows, stratified by row label, moved into validation (patients may straddle)."""
    df = observations(spark, folder)
    out = split.row_stratified_split(df)
    return out.select("Patient_ID", "ICULOS", "csv_index", "SepsisLabel", "split")


def row_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A fixed-size 10% sample of rows without replacement (quick-test mode)."""
    return split.row_sample(observations(spark, folder))


def first_n_entities(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    return split.first_n_entities(observations(spark, folder), n)


FIRST_N_ENTITIES_SQL = """
SELECT * REPLACE ({repl}) FROM icu_hours
WHERE Patient_ID IN (SELECT DISTINCT Patient_ID FROM icu_hours ORDER BY 1 LIMIT 5000)
""".format(repl=", ".join(f'{nz(c)} AS "{c}"' for c in DOUBLE_COLUMNS))


def case_sample(spark: SparkSession, folder: str) -> DataFrame:
    return split.case_sample(observations(spark, folder))


CASE_SAMPLE_SQL = """
SELECT Patient_ID, label, rank FROM (
  SELECT Patient_ID, label, CAST(row_number() OVER (PARTITION BY label ORDER BY Patient_ID) AS INTEGER) AS rank
  FROM (SELECT Patient_ID, max(SepsisLabel) AS label FROM icu_hours GROUP BY 1)) WHERE rank <= 5
"""


def assignment_with_rows(df: DataFrame) -> DataFrame:
    """70/15/15 patient split with each patient's row count."""
    a = split.three_way_split(df)
    counts = df.groupBy(ICU.entity).agg(F.count(F.lit(1)).alias("rows"))
    return a.join(counts, on=ICU.entity, how="inner").select(ICU.entity, "label", "split", "rows")


def patient_split_job(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Resolve keys, split patients, check leakage, summarise, write all rows by split.

    Writes replace earlier splits.  Returns the per-patient assignment.
    """
    ent, tim = profile.resolve_keys(source.columns)
    log.info("split keys: entity=%s time=%s", ent, tim)
    assignment = assignment_with_rows(source)
    assignment = assignment.cache()
    split.check_leakage(assignment)
    for r in split.split_summary(source, assignment).collect():
        log.info("split %s: %d patients, %d rows, positive rate %.4f", r["split"], r["patients"],
                 r["rows"], r["positive_rate"] or 0.0)
    rows = source.join(assignment.select(ICU.entity, "split"), on=ICU.entity, how="inner")
    stores.write_splits(rows, out_dir)
    check_written_splits(source.sparkSession, out_dir)
    return assignment


def check_written_splits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Shared patients per pair of splits, counted on the written rows; fails when any is non-zero."""
    return split.check_leakage(spark.read.parquet(out_dir).select(ICU.entity, "split"))


def patient_split(spark: SparkSession, folder: str, work_dir: str | None = None,
                  clean_store: str | None = None) -> DataFrame:
    """The whole split job over the clean store that data preparation wrote.

    ``clean_store`` names it (by default the newest version in the folder that
    ``wardwatch.cleanStore`` sets, else ``clean`` in the job's folder).
    While it is absent or empty, the raw rows are cleaned first.
    """
    work = work_dir or stores.job_folder(spark, "patient_split")
    shared = spark.conf.get("wardwatch.cleanStore", None)
    if shared and not clean_store:
        clean_store = stores.latest_version(spark, shared)
    source, used = stores.fallback_scan(spark, [clean_store or os.path.join(work, "clean")], folder)
    if used == "icu_hours":
        source, used = cleaning.preprocess_frame(source).frame, "the cleaned raw table"
    log.info("patient_split read %s", used)
    return patient_split_job(spark, source, os.path.join(work, "splits"))


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = observations(spark, folder)
    return split.split_summary(df, split.three_way_split(df))


def split_leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 70/15/15 split and count patients shared by its files; fails when any is non-zero."""
    out_dir = os.path.join(stores.job_folder(spark, "split_leakage_check"), "splits")
    patient_split_job(spark, observations(spark, folder), out_dir)
    return check_written_splits(spark, out_dir)
