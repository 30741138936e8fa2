"""Table-level feature jobs over the observation table, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.missing import flag
from wardwatch.functions.rules import FLAG_RULES
from wardwatch.functions.rules import clinical_scores as rule_columns
from wardwatch.operators import clean, features, ordered, profile, split
from wardwatch.plans.sqltext import nz
from wardwatch.session import cut_lineage
from wardwatch.sources.tables import observations
from wardwatch.spec import (AVAILABILITY_LABS, DEMO_FEATURES, DEMOGRAPHICS, ICU, KEY_LABS, LABS, LAGS, MEASURES,
                            VITALS, Panel)

IDS = ["Patient_ID", "ICULOS", "csv_index"]
_IDS = ", ".join(IDS)
_W = "OVER (PARTITION BY Patient_ID ORDER BY ICULOS, csv_index)"


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Values of each vital 1, 3 and 6 rows earlier within the patient."""
    df = observations(spark, folder).select(*IDS, *VITALS)
    out = features.lag_features(df)
    return out.select(*IDS, *[f"{c}_lag_{k}h" for c in VITALS for k in LAGS])


LAG_FEATURES_SQL = f"SELECT {_IDS}, " + ", ".join(
    f'lag({nz(c)}, {k}) {_W} AS "{c}_lag_{k}h"' for c in VITALS for k in LAGS) + " FROM icu_hours"


def delta_features(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each vital against 1, 3 and 6 rows earlier within the patient."""
    df = observations(spark, folder).select(*IDS, *VITALS)
    out = features.delta_features(df)
    return out.select(*IDS, *[f"{c}_delta_{k}h" for c in VITALS for k in LAGS])


DELTA_FEATURES_SQL = f"SELECT {_IDS}, " + ", ".join(
    f'{nz(c)} - lag({nz(c)}, {k}) {_W} AS "{c}_delta_{k}h"' for c in VITALS for k in LAGS) + " FROM icu_hours"


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 6, 12 and 24-row mean, sample std, min and max of each vital."""
    df = observations(spark, folder).select(*IDS, *VITALS)
    return features.rolling_features(df).drop(*VITALS)


_ROLLING_FNS = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


def _rolling_sql(stats: list[str]) -> str:
    return f"SELECT {_IDS}, " + ", ".join(
        f'{_ROLLING_FNS[s]}({nz(c)}) OVER (PARTITION BY Patient_ID ORDER BY ICULOS, csv_index ROWS BETWEEN '
        f'{n - 1} PRECEDING AND CURRENT ROW) AS "{c}_rolling_{s}_{n}h"'
        for c in VITALS for n in (6, 12, 24) for s in stats) + " FROM icu_hours"


ROLLING_STATS_SQL = _rolling_sql(["mean", "std", "min", "max"])


def _rolling_one(spark: SparkSession, folder: str, stat: str) -> DataFrame:
    df = observations(spark, folder).select(*IDS, *VITALS)
    return features.rolling_features(df, stats=[stat]).drop(*VITALS)


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 6, 12 and 24-row mean of each vital (missing values skipped)."""
    return _rolling_one(spark, folder, "mean")


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 6, 12 and 24-row sample standard deviation of each vital (two values needed)."""
    return _rolling_one(spark, folder, "std")


def rolling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 6, 12 and 24-row minimum of each vital."""
    return _rolling_one(spark, folder, "min")


def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 6, 12 and 24-row maximum of each vital."""
    return _rolling_one(spark, folder, "max")


ROLLING_MEAN_SQL = _rolling_sql(["mean"])
ROLLING_STD_SQL = _rolling_sql(["std"])
ROLLING_MIN_SQL = _rolling_sql(["min"])
ROLLING_MAX_SQL = _rolling_sql(["max"])

SCORE_COLUMNS = ["Shock_Index", "Shock_Index_High", "Modified_Shock_Index", "Pulse_Pressure", "Fever",
                 "Hypothermia", "Temp_Abnormal", "Tachypnea", "Hypoxemia", "Hypotension",
                 "Severe_Hypotension", "MAP_Low", "Tachycardia", "Severe_Tachycardia", "Bradycardia",
                 "Leukocytosis", "Leukopenia", "WBC_Abnormal", "Lactate_Elevated", "Lactate_High",
                 "Creatinine_Elevated", "qSOFA_partial"]


def clinical_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Shock index, pulse pressure, threshold flags and partial qSOFA per patient-hour."""
    df = observations(spark, folder)
    return features.add_clinical_scores(df).select(*IDS, *SCORE_COLUMNS)


def _flag_sql(expr: str) -> str:
    return f"CAST(coalesce({expr}, false) AS INTEGER)"


_RULES = {name: f"{nz(c)} {op} {v}" for name, c, op, v in FLAG_RULES}
CLINICAL_SCORES_SQL = f"""
SELECT {_IDS},
  {nz('HR')} / ({nz('SBP')} + 1e-6) AS Shock_Index,
  {_flag_sql(f"{nz('HR')} / ({nz('SBP')} + 1e-6) > 1")} AS Shock_Index_High,
  {nz('HR')} / ({nz('MAP')} + 1e-6) AS Modified_Shock_Index,
  {nz('SBP')} - {nz('DBP')} AS Pulse_Pressure,
  {_flag_sql(_RULES['Fever'])} AS Fever, {_flag_sql(_RULES['Hypothermia'])} AS Hypothermia,
  {_flag_sql(_RULES['Fever'] + ' OR ' + _RULES['Hypothermia'])} AS Temp_Abnormal,
  {_flag_sql(_RULES['Tachypnea'])} AS Tachypnea, {_flag_sql(_RULES['Hypoxemia'])} AS Hypoxemia,
  {_flag_sql(_RULES['Hypotension'])} AS Hypotension, {_flag_sql(_RULES['Severe_Hypotension'])} AS Severe_Hypotension,
  {_flag_sql(_RULES['MAP_Low'])} AS MAP_Low, {_flag_sql(_RULES['Tachycardia'])} AS Tachycardia,
  {_flag_sql(_RULES['Severe_Tachycardia'])} AS Severe_Tachycardia, {_flag_sql(_RULES['Bradycardia'])} AS Bradycardia,
  {_flag_sql(_RULES['Leukocytosis'])} AS Leukocytosis, {_flag_sql(_RULES['Leukopenia'])} AS Leukopenia,
  {_flag_sql(_RULES['Leukocytosis'] + ' OR ' + _RULES['Leukopenia'])} AS WBC_Abnormal,
  {_flag_sql(_RULES['Lactate_Elevated'])} AS Lactate_Elevated, {_flag_sql(_RULES['Lactate_High'])} AS Lactate_High,
  {_flag_sql(_RULES['Creatinine_Elevated'])} AS Creatinine_Elevated,
  {_flag_sql(_RULES['Tachypnea'])} + {_flag_sql(_RULES['Hypotension'])} AS qSOFA_partial
FROM icu_hours
"""

MISSINGNESS_COLUMNS = ["vital_count", "vital_missing_count", "key_lab_count", "key_lab_missing_count",
                       "all_lab_count", "labs_ordered_flag"] + [f"{c}_available" for c in AVAILABILITY_LABS]


def missingness_features(spark: SparkSession, folder: str) -> DataFrame:
    """Present and missing counts of vitals and labs, labs-ordered flag, lab availability."""
    df = observations(spark, folder)
    return features.add_missingness_features(df).select(*IDS, *MISSINGNESS_COLUMNS)


def _present_sum(cols: list[str]) -> str:
    return " + ".join(f"CAST({nz(c)} IS NOT NULL AS INTEGER)" for c in cols)


MISSINGNESS_FEATURES_SQL = f"""
SELECT {_IDS},
  {_present_sum(VITALS)} AS vital_count, {len(VITALS)} - ({_present_sum(VITALS)}) AS vital_missing_count,
  {_present_sum(KEY_LABS)} AS key_lab_count, {len(KEY_LABS)} - ({_present_sum(KEY_LABS)}) AS key_lab_missing_count,
  {_present_sum(LABS)} AS all_lab_count, CAST(({_present_sum(LABS)}) > 3 AS INTEGER) AS labs_ordered_flag,
  {", ".join(f'CAST({nz(c)} IS NOT NULL AS INTEGER) AS "{c}_available"' for c in AVAILABILITY_LABS)}
FROM icu_hours
"""

TIME_COLUMNS = ["hours_since_admission", "early_admission", "first_day", "first_two_days", "log_hours",
                "hour_of_day", "is_night", "hosp_adm_hours", "transferred_from_floor"]


def time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stay time, hour of stay modulo 24 and admission features per patient-hour."""
    df = observations(spark, folder)
    return features.add_time_features(df).select(*IDS, *TIME_COLUMNS)


TIME_FEATURES_SQL = f"""
SELECT {_IDS}, ICULOS AS hours_since_admission,
  CAST(ICULOS <= 6 AS INTEGER) AS early_admission, CAST(ICULOS <= 24 AS INTEGER) AS first_day,
  CAST(ICULOS <= 48 AS INTEGER) AS first_two_days, ln(1 + ICULOS) AS log_hours,
  ((Hour % 24) + 24) % 24 AS hour_of_day,
  CAST((((Hour % 24) + 24) % 24) >= 22 OR (((Hour % 24) + 24) % 24) <= 6 AS INTEGER) AS is_night,
  abs({nz('HospAdmTime')}) AS hosp_adm_hours,
  CAST(coalesce({nz('HospAdmTime')} < 0, false) AS INTEGER) AS transferred_from_floor
FROM icu_hours
"""


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """For every patient-hour, the last 12 vital vectors, oldest first, zero-padded."""
    df = observations(spark, folder)
    return features.sequence_windows(df, VITALS, 12).select(*IDS, "label", "seq")


_VEC = "[" + ", ".join(f"coalesce({nz(c)}, 0)" for c in VITALS) + "]"
_ZERO = "[" + ", ".join("0.0" for _ in VITALS) + "]"
SEQUENCE_WINDOWS_SQL = f"""
SELECT {_IDS}, label, list_concat(list_transform(range(12 - len(h)), lambda x: {_ZERO}), h) AS seq
FROM (SELECT {_IDS}, SepsisLabel AS label,
        list({_VEC}) OVER (PARTITION BY Patient_ID ORDER BY ICULOS, csv_index
                           ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS h
      FROM icu_hours)
"""


def sequence_last_step(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent vector of each 12-step history."""
    return features.sequence_last_step(sequence_windows(spark, folder)).select(*IDS, "label", "last")


SEQUENCE_LAST_STEP_SQL = f"SELECT {_IDS}, SepsisLabel AS label, [" + ", ".join(
    f"coalesce({nz(c)}, 0)" for c in VITALS) + "] AS last FROM icu_hours"


def latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's latest row with the demo columns zero-filled and its ever-positive label."""
    return features.latest_observation(observations(spark, folder), DEMO_FEATURES)


_DEMO_OUT = ["Hour", "ICULOS"] + DEMO_FEATURES
LATEST_OBSERVATION_SQL = f"""
SELECT Patient_ID, ever_positive, {", ".join(f'coalesce("{c}", 0) AS "{c}"' for c in _DEMO_OUT)}
FROM (
  SELECT Patient_ID, max(SepsisLabel) OVER (PARTITION BY Patient_ID) AS ever_positive,
    {", ".join(f'{nz(c)} AS "{c}"' if c in MEASURES or c in ('Age', 'Gender') else f'"{c}"' for c in _DEMO_OUT)},
    row_number() OVER (PARTITION BY Patient_ID ORDER BY ICULOS DESC, csv_index DESC) AS rn
  FROM icu_hours) WHERE rn = 1
"""


def entity_timeline(spark: SparkSession, folder: str, entity_id=None) -> DataFrame:
    """All rows of one patient (by default the smallest with a positive row), in time order."""
    out = features.entity_timeline(observations(spark, folder), entity_id, DEMO_FEATURES)
    return out.select("Patient_ID", "Hour", "ICULOS", *DEMO_FEATURES, "SepsisLabel", "position")


ENTITY_TIMELINE_SQL = f"""
SELECT Patient_ID, Hour, ICULOS, {", ".join(f'{nz(c)} AS "{c}"' for c in DEMO_FEATURES)}, SepsisLabel,
  row_number() OVER (ORDER BY ICULOS, csv_index) - 1 AS position
FROM icu_hours WHERE Patient_ID = (SELECT min(Patient_ID) FROM icu_hours WHERE SepsisLabel = 1)
"""


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric column but index, patient, times and label, as one ordered array."""
    df = observations(spark, folder)
    feats = profile.numeric_inputs(df)
    return features.feature_matrix(df, ICU, feats).select(*IDS, "label", "features", "feature_names")


FEATURE_MATRIX_SQL = "SELECT {ids}, SepsisLabel AS label, [{vals}] AS features, [{names}] AS feature_names " \
    "FROM icu_hours".format(ids=_IDS,
                           vals=", ".join(f'{nz(c)}' for c in MEASURES + ["Age", "Gender", "Unit1", "Unit2",
                                                                           "HospAdmTime"]),
                           names=", ".join(f"'{c}'" for c in MEASURES + ["Age", "Gender", "Unit1", "Unit2",
                                                                          "HospAdmTime"]))


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    """All feature families (lags, deltas, rolling statistics, rules, missingness, time)."""
    return features.engineer_features(observations(spark, folder))


def compact_features_frame(df: DataFrame) -> DataFrame:
    """Lighter cleaning and a fixed set of 28 features with no remaining gaps.

    Drop numeric columns over 95% missing, fill every numeric column forward
    then its leading gaps backward within the patient, fill the rest with
    column medians, clip the vitals, derive the features, then fill any
    missing feature with its median (0 if none).
    """
    numeric = profile.numeric_inputs(df, exclude=["Patient_ID", "ICULOS", "csv_index", "SepsisLabel", "Hour"])
    dropped = profile.columns_to_drop(df, 0.95, candidates=numeric)
    df = df.drop(*dropped)
    numeric = [c for c in numeric if c not in dropped]
    df = cut_lineage(ordered.fill_forward_backward(df, numeric, ICU))
    df = clean.apply_fill(df, clean.fit_medians(df, numeric), 0.0)
    vit = [c for c in VITALS if c in df.columns]
    df = clean.apply_caps(df, clean.fit_caps(df, vit))
    four = [c for c in ["HR", "MAP", "Resp", "O2Sat"] if c in df.columns]

    def build(w):
        out = features.lag_exprs(w, four, LAGS)
        out.update(features.delta_exprs(w, four, [1]))
        out.update(features.rolling_exprs(w, [c for c in ["HR", "MAP"] if c in df.columns], [6], ["mean", "std"]))
        return out

    r = rule_columns(df.columns)
    keep_rules = ["Shock_Index", "Modified_Shock_Index", "Pulse_Pressure", "Fever", "Hypothermia",
                  "Hypotension", "Tachypnea", "Tachycardia"]
    df = df.withColumns({k: r[k] for k in keep_rules if k in r})
    df = ordered.over_entities(df, build, 6, ICU)
    names = [k for k in keep_rules if k in r] + [f"{c}_lag_{k}h" for c in four for k in LAGS] + \
        [f"{c}_delta_1h" for c in four] + [f"{c}_rolling_{s}_6h" for c in ["HR", "MAP"] if c in vit
                                           for s in ("mean", "std")]
    df = cut_lineage(df.select(*IDS, "SepsisLabel", *names))
    return clean.apply_fill(df, clean.fit_medians(df, names), 0.0)


def compact_features(spark: SparkSession, folder: str) -> DataFrame:
    return compact_features_frame(observations(spark, folder))


def sequence_rows(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """The gap-free rows that histories are made of, and their features.

    Drop numeric columns over 90% missing; fill forward within the patient,
    then the remaining gaps from the next present value down the whole table
    (crossing patients); column medians for the rest; features are the
    remaining numeric inputs in table order, unscaled.
    """
    numeric = profile.numeric_inputs(df, exclude=["Patient_ID", "SepsisLabel", "ICULOS", "Hour", "csv_index"])
    dropped = profile.columns_to_drop(df, 0.90, candidates=numeric)
    df = df.drop(*dropped)
    feats = [c for c in numeric if c not in dropped]
    df = cut_lineage(ordered.fill_forward(df, feats, ICU))
    df = cut_lineage(fill_next_global(df, feats))
    return clean.apply_fill(df, clean.fit_medians(df, feats), 0.0), feats


def histories(rows: DataFrame, feats: list[str], length: int = 12) -> DataFrame:
    """One history of ``length`` steps per row, with the row's keys and label."""
    seq = features.sequence_windows(rows, feats, length, keep=IDS)
    return seq.select("Patient_ID", "ICULOS", "csv_index", "label", "seq")


def sequence_dataset_frame(df: DataFrame, n_entities: int | None = 5000, length: int = 12) -> DataFrame:
    """Histories of the sequence model over the n smallest patients (``None``: over all)."""
    rows, feats = sequence_rows(df)
    return histories(rows if n_entities is None else split.first_n_entities(rows, n_entities), feats, length)


def fill_next_global(df: DataFrame, cols: list[str]) -> DataFrame:
    """Gaps take the next present value in whole-table (patient, time, index) order.

    Reuses the whole-table fill by reversing the order: negated keys turn
    "next" into "previous".
    """
    rev = df.withColumns({"_e": -F.col("Patient_ID"), "_t": -F.col("ICULOS"), "_i": -F.col("csv_index")})
    p = Panel(entity="_e", time="_t", tiebreak="_i")
    return ordered.fill_global(rev, cols, p, head=False).drop("_e", "_t", "_i")


def sequence_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return sequence_dataset_frame(observations(spark, folder))


# Column groups whose available members the feature steps use, in list order.
FEATURE_GROUPS = {"vital": VITALS, "key_lab": KEY_LABS, "lab": LABS, "demographic": DEMOGRAPHICS}


def available_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per column group, the listed columns the observation table has, in list
    order, with the number of rows in which each holds a value (one aggregation)."""
    df = observations(spark, folder)
    listed = [(g, i, c) for g, cols in FEATURE_GROUPS.items()
              for i, c in enumerate(clean.present_in(df.columns, cols))]
    names = sorted({c for _, _, c in listed})
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in names])
    rows = F.explode(F.array(*[F.struct(F.lit(g).alias("group"), F.lit(i).alias("position"),
                                        F.lit(c).alias("column"), F.col(c).alias("present"))
                               for g, i, c in listed]))
    return counts.select(rows.alias("r")).select("r.*")


AVAILABLE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS \"group\", {i} AS position, '{c}' AS \"column\", count({nz(c)}) AS present FROM icu_hours"
    for g, cols in {"vital": VITALS, "key_lab": KEY_LABS, "lab": LABS, "demographic": DEMOGRAPHICS}.items()
    for i, c in enumerate(cols))


def aligned_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient-hour as the demo model's inputs: aligned to the model's
    feature list (absent features 0, extras dropped, gaps 0), then
    standardised with the mean and population deviation of the aligned table.
    """
    df = observations(spark, folder)
    aligned = features.align_to(df, DEMO_FEATURES)
    return clean.standard_scale(aligned, DEMO_FEATURES)


ALIGNED_INPUTS_SQL = f"""
WITH a AS (
  SELECT {_IDS}, SepsisLabel, {", ".join(f'coalesce({nz(c)}, 0)::DOUBLE AS "{c}"' for c in DEMO_FEATURES)}
  FROM icu_hours),
s AS (SELECT {", ".join(f'avg("{c}") AS "m_{c}", stddev_pop("{c}") AS "s_{c}"' for c in DEMO_FEATURES)} FROM a)
SELECT {_IDS}, SepsisLabel, {", ".join(
    f'("{c}" - "m_{c}") / (CASE WHEN "s_{c}" = 0 OR "s_{c}" IS NULL THEN 1 ELSE "s_{c}" END) AS "{c}"'
    for c in DEMO_FEATURES)}
FROM a, s
"""


def sirs_score(spark: SparkSession, folder: str) -> DataFrame:
    """The four systemic-inflammation criteria per patient-hour, their count, and the partial qSOFA."""
    df = observations(spark, folder)
    holds = {
        "SIRS_Temperature": flag((F.col("Temp") > 38) | (F.col("Temp") < 36)),
        "SIRS_Heart_Rate": flag(F.col("HR") > 90),
        "SIRS_Respiration": flag((F.col("Resp") > 20) | (F.col("PaCO2") < 32)),
        "SIRS_White_Cells": flag((F.col("WBC") > 12) | (F.col("WBC") < 4)),
    }
    count = sum(list(holds.values())[1:], list(holds.values())[0])
    return df.select(*IDS, *[c.alias(n) for n, c in holds.items()], count.cast("int").alias("SIRS_Score"),
                     flag(count >= 2).alias("SIRS_Positive"), rule_columns(df.columns)["qSOFA_partial"].alias("qSOFA_partial"))


_SIRS = {"Temperature": f"{nz('Temp')} > 38 OR {nz('Temp')} < 36", "Heart_Rate": f"{nz('HR')} > 90",
         "Respiration": f"{nz('Resp')} > 20 OR {nz('PaCO2')} < 32", "White_Cells": f"{nz('WBC')} > 12 OR {nz('WBC')} < 4"}
SIRS_SCORE_SQL = f"""
WITH s AS (SELECT {_IDS}, {", ".join(f"{_flag_sql(e)} AS SIRS_{n}" for n, e in _SIRS.items())},
  {_flag_sql(f"{nz('Resp')} > 22")} + {_flag_sql(f"{nz('SBP')} <= 100")} AS qSOFA_partial FROM icu_hours)
SELECT *, {" + ".join(f"SIRS_{n}" for n in _SIRS)} AS SIRS_Score,
  CAST({" + ".join(f"SIRS_{n}" for n in _SIRS)} >= 2 AS INTEGER) AS SIRS_Positive FROM s
"""


def lab_trends_frame(df: DataFrame, labs: list[str] = KEY_LABS) -> DataFrame:
    """Per patient and hour, each lab's change against its last measured value, and the change of that change.

    Rows of an hour are merged first (the largest export index that has a value
    counts).  That leaves a patient, and the readings linked to none, at most
    one row per hour of stay, so the windows stay small whatever the row count.
    """
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(ICU.tiebreak, c)))[c].alias(c) for c in labs]
    hours = df.groupBy(ICU.entity, ICU.time).agg(*newest)
    before = Window.partitionBy(ICU.entity).orderBy(ICU.time).rowsBetween(Window.unboundedPreceding, -1)
    for name, of in (("{}_change", "{}"), ("{}_change_of_change", "{}_change")):
        hours = hours.withColumns({name.format(c): F.col(of.format(c)) - F.last(of.format(c), ignorenulls=True).over(before)
                                   for c in labs})
    return hours.select(ICU.entity, ICU.time, *[f"{c}_{n}" for c in labs for n in ("change", "change_of_change")])


def lab_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the key labs from one measurement to the next."""
    return lab_trends_frame(observations(spark, folder))


def _lab_trend_sql(c: str) -> str:
    """One lab by self-contained steps over its measured hours alone."""
    return f"""SELECT Patient_ID, ICULOS, '{c}' AS lab, v - lag(v) OVER w AS change,
  (v - lag(v) OVER w) - (lag(v) OVER w - lag(v, 2) OVER w) AS change_of_change
FROM (SELECT Patient_ID, ICULOS, arg_max({nz(c)}, csv_index) FILTER ({nz(c)} IS NOT NULL) AS v FROM icu_hours GROUP BY 1, 2)
WHERE v IS NOT NULL WINDOW w AS (PARTITION BY Patient_ID ORDER BY ICULOS)"""


LAB_TRENDS_SQL = "WITH t AS (" + " UNION ALL ".join(map(_lab_trend_sql, KEY_LABS)) + """)
SELECT h.Patient_ID, h.ICULOS, """ + ", ".join(
    f"max({n}) FILTER (lab = '{c}') AS {c}_{n}" for c in KEY_LABS for n in ("change", "change_of_change")) + """
FROM (SELECT DISTINCT Patient_ID, ICULOS FROM icu_hours) h LEFT JOIN t USING (Patient_ID, ICULOS) GROUP BY 1, 2
"""
