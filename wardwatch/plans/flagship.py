"""Flagship query: which patients look worst at their latest observation?

Scan -> fill within patients and by column medians -> heart-rate change and
6-row mean -> shock index and partial qSOFA -> each patient's latest row ->
top 10 by qSOFA, shock index and patient id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.rules import clinical_scores
from wardwatch.operators import clean, features, ordered
from wardwatch.sources.tables import observations
from wardwatch.spec import ICU, VITALS


def worst_latest_frame(df: DataFrame, k: int = 10) -> DataFrame:
    cols = [c for c in VITALS if c in df.columns]
    df = df.select(*ICU.id_cols, ICU.label, *cols)
    df = ordered.fill_forward_backward(df, cols, ICU)
    df = clean.apply_fill(df, clean.fit_medians(df, cols), 0.0)
    df = ordered.over_entities(df, lambda w: {
        **features.delta_exprs(w, ["HR"], [1]),
        **features.rolling_exprs(w, ["HR"], [6], ["mean"]),
    }, 5, ICU)
    rules = clinical_scores(df.columns)
    df = df.withColumns({k2: rules[k2] for k2 in ["Shock_Index", "qSOFA_partial"]})
    last = F.max(F.struct(*[F.col(o) for o in ICU.order], F.col("qSOFA_partial"), F.col("Shock_Index"),
                          F.col("HR"), F.col("HR_delta_1h"), F.col("HR_rolling_mean_6h")))
    latest = df.groupBy(ICU.entity).agg(last.alias("l"), F.max(ICU.label).alias("ever_positive"))
    out = latest.select(ICU.entity, F.col("l.ICULOS").alias("ICULOS"), "l.qSOFA_partial", "l.Shock_Index",
                        "l.HR", "l.HR_delta_1h", "l.HR_rolling_mean_6h", F.col("ever_positive").cast("int"))
    return out.orderBy(F.col("qSOFA_partial").desc(), F.col("Shock_Index").desc_nulls_last(), ICU.entity).limit(k)


def worst_latest(spark: SparkSession, folder: str) -> DataFrame:
    return worst_latest_frame(observations(spark, folder))
