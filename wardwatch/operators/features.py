"""Feature derivation: temporal windows, clinical rules, missingness, stay time.

Temporal features count *rows*, not hours (the names end in ``h`` for
compatibility).  All windowed families of one call share one window spec
and are added in a single ``withColumns``, which plans as one exchange and
one sort; see ``ordered`` for how a huge entity is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wardwatch.functions.missing import flag, present_count
from wardwatch.functions.rules import clinical_scores
from wardwatch.operators import ordered
from wardwatch.operators.clean import present
from wardwatch.spec import (AVAILABILITY_LABS, DEMO_FEATURES, ICU, KEY_LABS, LABS, LAGS,
                            ROLLING, VITALS, Panel)

ROLLING_STATS = ["mean", "std", "min", "max"]


def lag_exprs(w: WindowSpec, cols: list[str], lags: list[int] = LAGS) -> dict[str, Column]:
    return {f"{c}_lag_{k}h": F.lag(c, k).over(w) for c in cols for k in lags}


def delta_exprs(w: WindowSpec, cols: list[str], lags: list[int] = LAGS) -> dict[str, Column]:
    return {f"{c}_delta_{k}h": F.col(c) - F.lag(c, k).over(w) for c in cols for k in lags}


def rolling_exprs(w: WindowSpec, cols: list[str], sizes: list[int] = ROLLING,
                  stats: list[str] = ROLLING_STATS) -> dict[str, Column]:
    """Trailing frames of n rows including the current one; missing values skipped.

    mean, min and max need one present value; std is the sample deviation
    and needs two.
    """
    fns = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    out = {}
    for c in cols:
        for n in sizes:
            frame = w.rowsBetween(1 - n, 0)
            for s in stats:
                out[f"{c}_rolling_{s}_{n}h"] = fns[s](F.col(c)).over(frame)
    return out


def lag_features(df: DataFrame, cols: list[str] = VITALS, lags: list[int] = LAGS,
                 panel: Panel = ICU) -> DataFrame:
    """``{c}_lag_{k}h``: the value k rows earlier in the entity."""
    cols = present(df, cols)
    return ordered.over_entities(df, lambda w: lag_exprs(w, cols, lags), max(lags), panel)


def delta_features(df: DataFrame, cols: list[str] = VITALS, lags: list[int] = LAGS,
                   panel: Panel = ICU) -> DataFrame:
    """``{c}_delta_{k}h``: the value minus the value k rows earlier (not divided by k)."""
    cols = present(df, cols)
    return ordered.over_entities(df, lambda w: delta_exprs(w, cols, lags), max(lags), panel)


def rolling_features(df: DataFrame, cols: list[str] = VITALS, sizes: list[int] = ROLLING,
                     stats: list[str] = ROLLING_STATS, panel: Panel = ICU) -> DataFrame:
    cols = present(df, cols)
    return ordered.over_entities(df, lambda w: rolling_exprs(w, cols, sizes, stats),
                                 max(sizes) - 1, panel)


def add_clinical_scores(df: DataFrame) -> DataFrame:
    """Shock indices, pulse pressure, threshold flags and partial qSOFA."""
    return df.withColumns(clinical_scores(df.columns))


def missingness_exprs(columns: list[str]) -> dict[str, Column]:
    have = set(columns)
    vit = [c for c in VITALS if c in have]
    key = [c for c in KEY_LABS if c in have]
    labs = [c for c in LABS if c in have]
    out: dict[str, Column] = {}
    if vit:
        out["vital_count"] = present_count(vit).cast("int")
        out["vital_missing_count"] = (F.lit(len(vit)) - present_count(vit)).cast("int")
    if key:
        out["key_lab_count"] = present_count(key).cast("int")
        out["key_lab_missing_count"] = (F.lit(len(key)) - present_count(key)).cast("int")
    if labs:
        out["all_lab_count"] = present_count(labs).cast("int")
        out["labs_ordered_flag"] = flag(present_count(labs) > 3)
    for c in AVAILABILITY_LABS:
        if c in have:
            out[f"{c}_available"] = F.col(c).isNotNull().cast("int")
    return out


def add_missingness_features(df: DataFrame) -> DataFrame:
    """Counts of present and missing vitals and labs per row, and availability flags."""
    return df.withColumns(missingness_exprs(df.columns))


def time_exprs(columns: list[str], panel: Panel = ICU) -> dict[str, Column]:
    """Stay-time, hour-of-stay and admission features.

    ``hour_of_day`` is hours since admission modulo 24 (not the clock hour).
    """
    have = set(columns)
    out: dict[str, Column] = {}
    if panel.time in have:
        t = F.col(panel.time)
        out["hours_since_admission"] = t
        out["early_admission"] = flag(t <= 6)
        out["first_day"] = flag(t <= 24)
        out["first_two_days"] = flag(t <= 48)
        out["log_hours"] = F.log1p(t.cast("double"))
    if panel.hour in have:
        hod = F.pmod(F.col(panel.hour), F.lit(24))
        out["hour_of_day"] = hod
        out["is_night"] = flag((hod >= 22) | (hod <= 6))
    if "HospAdmTime" in have:
        h = F.col("HospAdmTime")
        out["hosp_adm_hours"] = F.abs(h)
        out["transferred_from_floor"] = flag(h < 0)
    return out


def add_time_features(df: DataFrame, panel: Panel = ICU) -> DataFrame:
    return df.withColumns(time_exprs(df.columns, panel))


def engineer_features(df: DataFrame, lags: bool = True, deltas: bool = True, rolling: bool = True,
                      scores: bool = True, missingness: bool = True, panel: Panel = ICU) -> DataFrame:
    """All feature families in one pass; time features are always added.

    Gaps in the new columns stay missing.
    """
    vit = present(df, VITALS)
    look = 0
    if lags or deltas:
        look = max(look, max(LAGS))
    if rolling:
        look = max(look, max(ROLLING) - 1)

    def build(w):
        out = {}
        if lags:
            out.update(lag_exprs(w, vit))
        if deltas:
            out.update(delta_exprs(w, vit))
        if rolling:
            out.update(rolling_exprs(w, vit))
        return out

    row_level = {}
    if scores:
        row_level.update(clinical_scores(df.columns))
    if missingness:
        row_level.update(missingness_exprs(df.columns))
    row_level.update(time_exprs(df.columns, panel))
    out = df.withColumns(row_level)
    if look:
        out = ordered.over_entities(out, build, look, panel)
    return out


def vector_of(cols: list[str]) -> Column:
    """The row's values as array<double>, missing as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def sequence_windows(df: DataFrame, cols: list[str] = VITALS, length: int = 12,
                     panel: Panel = ICU, keep: list[str] | None = None) -> DataFrame:
    """Per row: its own and up to ``length - 1`` earlier vectors, oldest first,
    left-padded with zero vectors to ``length``.  ``label`` is the row's label."""
    cols = present(df, cols)
    zero = F.array(*[F.lit(0.0) for _ in cols])
    base = df.select(*(keep or panel.id_cols), F.col(panel.label).alias("label"),
                     vector_of(cols).alias("_vec"))

    def build(w):
        hist = F.collect_list("_vec").over(w.rowsBetween(1 - length, 0))
        pad = F.array_repeat(zero, F.lit(length) - F.size(hist))
        return {"seq": F.concat(pad, hist)}

    out = ordered.over_entities(base, build, length - 1, panel)
    return out.drop("_vec")


def sequence_last_step(seqs: DataFrame) -> DataFrame:
    """The most recent vector of each history."""
    return seqs.withColumn("last", F.element_at("seq", -1)).drop("seq")


def latest_observation(df: DataFrame, cols: list[str] = DEMO_FEATURES, panel: Panel = ICU) -> DataFrame:
    """Each entity's last row in time order, zero-filled, with its ever-positive label.

    An aggregation (max of an ordered struct), so a huge entity is reduced
    map-side instead of being sorted in one task.
    """
    cols = [panel.hour, panel.time] + present(df, [c for c in cols if c not in (panel.hour, panel.time)])
    last = F.max(F.struct(*[F.col(o) for o in panel.order], *[F.col(c).alias(f"v_{c}") for c in cols]))
    agg = df.groupBy(panel.entity).agg(F.max(panel.label).cast("int").alias("ever_positive"),
                                       last.alias("_last"))
    return agg.select(panel.entity, "ever_positive",
                      *[F.coalesce(F.col(f"_last.v_{c}"), F.lit(0).cast(df.schema[c].dataType)).alias(c)
                        for c in cols])


def entity_timeline(df: DataFrame, entity_id=None, cols: list[str] = DEMO_FEATURES,
                    panel: Panel = ICU) -> DataFrame:
    """All rows of one entity in time order with their 0-based position.

    By default the smallest entity that has a positive row.
    """
    if entity_id is None:
        entity_id = df.where(F.col(panel.label) == 1).agg(F.min(panel.entity)).first()[0]
    one = df.where(F.col(panel.entity) == F.lit(entity_id))
    keep = [panel.entity, panel.hour, panel.time] + present(df, cols) + [panel.label] + (
        [panel.tiebreak] if panel.tiebreak else [])
    out = ordered.with_position(one.select(*keep), "position", panel)
    return out.drop(panel.tiebreak) if panel.tiebreak else out


def feature_matrix(df: DataFrame, panel: Panel = ICU, features: list[str] | None = None) -> DataFrame:
    """Model inputs as one ordered array<double> per row, with their names."""
    feats = features if features is not None else [c for c in df.columns if c not in panel.non_features]
    return df.select(*panel.id_cols, F.col(panel.label).alias("label"),
                     F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
                     F.array(*[F.lit(c) for c in feats]).alias("feature_names"))


def align_to(df: DataFrame, feats: list[str], panel: Panel = ICU) -> DataFrame:
    """The inputs ``feats`` in order: absent ones as 0, extras dropped, gaps as 0.

    Key, label and request-id columns the table has are kept in front.
    """
    have = set(df.columns)
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in have else F.lit(0.0).alias(c)
            for c in feats]
    keep = [c for c in [*panel.id_cols, panel.label, "request_id"] if c in have and c not in feats]
    return df.select(*keep, *cols)
