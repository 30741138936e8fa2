"""Live sepsis scores from the bedside monitor feed.

The stream of ``streaming.bedside`` stores readings as they arrive.  From them
each patient's last known vitals are taken as of the end of every hour, however
old they are, and a saved model scores each hour.  The table follows from the
stored readings alone: a late reading corrects every later hour it bears on,
and neither the order of arrival nor a restart changes the outcome.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.rules import clinical_scores, risk_band
from wardwatch.operators import clean, models, ordered
from wardwatch.operators.boosting import TreeModel, TreePreset
from wardwatch.operators.split import class_weights
from wardwatch.session import cut_lineage
from wardwatch.sources.stores import job_folder
from wardwatch.sources.tables import observations, table_path
from wardwatch.spec import ICU, VITALS
from wardwatch.streaming import bedside

DERIVED = ["Shock_Index", "qSOFA_partial"]
LIVE = TreePreset(trees=150, depth=5, leaves=24, min_rows=5)


def last_known_vitals(readings: DataFrame) -> DataFrame:
    """``Patient_ID, hour_start`` of every hour with a reading, and each vital's latest value before the hour's end.

    Of readings taken at the same moment the largest ``reading_id`` counts.
    Readings are merged per hour first, so a patient, and the monitors linked to
    none, have at most one row per hour in the window that follows.
    """
    hour = F.date_trunc("hour", F.col("measured_at")).cast("timestamp_ntz").alias("hour_start")
    newest = F.struct("measured_at", "reading_id", "value")
    hours = readings.groupBy("Patient_ID", hour).agg(
        *[F.max(F.when(F.col("measure") == v, newest))["value"].alias(v) for v in VITALS])
    so_far = Window.partitionBy("Patient_ID").orderBy("hour_start")
    return hours.select("Patient_ID", "hour_start", *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in VITALS])


def with_derived(df: DataFrame) -> DataFrame:
    rules = clinical_scores(VITALS)
    return df.withColumns({c: rules[c] for c in DERIVED})


def fit_live_model(hours: DataFrame, preset: TreePreset = LIVE) -> TreeModel:
    """A class-weighted model over the last known vitals of every patient-hour."""
    known = cut_lineage(with_derived(ordered.fill_forward(hours.select(*ICU.id_cols, ICU.label, *VITALS), VITALS, ICU)))
    weight = float(class_weights(known).first()["positive_weight"])
    inputs = VITALS + DERIVED
    return models.fit_trees(models.training_rows(clean.zero_fill(known, inputs), ICU.label, weight), inputs, preset)


def scored_hours(spark: SparkSession, out_dir: str, bundle_dir: str) -> DataFrame:
    """Last known vitals, score and risk band per patient and hour, from all readings stored so far."""
    fitted, manifest = models.load_bundle(spark, bundle_dir)
    vitals = with_derived(last_known_vitals(bedside.counted_readings(spark, out_dir)))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_{c}") for c in manifest["features"]}
    model = fitted["live"]
    model.features = [f"_{c}" for c in model.features]
    scored = models.positive_probability(model, vitals.select("*", *filled.values()))
    return scored.select("Patient_ID", "hour_start", *VITALS, *DERIVED, "score", risk_band(F.col("score")).alias("band"))


def streaming_inference(spark: SparkSession, folder: str, work_dir: str | None = None, preset: TreePreset = LIVE) -> DataFrame:
    """Fit and save the live model, run the stream until the feed is consumed, and score every patient-hour."""
    work = work_dir or job_folder(spark, "streaming_inference")
    bundle, out = os.path.join(work, "bundle"), os.path.join(work, "out")
    models.save_bundle(bundle, {"live": fit_live_model(observations(spark, folder), preset)}, {"features": VITALS + DERIVED})
    bedside.start(spark, table_path(folder, "bedside_feed"), out, os.path.join(work, "checkpoint")).awaitTermination()
    return scored_hours(spark, out, bundle)
