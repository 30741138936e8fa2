"""Table-level cleaning jobs over the observation table, with reference SQL."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import clean, features, ordered, profile, split
from wardwatch.plans.quality import DOUBLE_COLUMNS, TABLE_COLUMNS
from wardwatch.plans.sqltext import nz
from wardwatch.session import cut_lineage
from wardwatch.sources.tables import observations
from wardwatch.spec import DEMOGRAPHICS, ICU, MEASURES, WATCHED, Panel

log = logging.getLogger(__name__)

IDS = ["Patient_ID", "ICULOS", "csv_index"]
_IDS = ", ".join(IDS)


def _measures(spark, folder) -> DataFrame:
    return observations(spark, folder).select(*IDS, *MEASURES)


def _win_sql(fn: str, frame: str, order: str = "ICULOS, csv_index") -> str:
    return ", ".join(
        f'{fn}({nz(c)} IGNORE NULLS) OVER (PARTITION BY Patient_ID ORDER BY {order} ROWS BETWEEN {frame}) AS "{c}"'
        for c in MEASURES)


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's last known vital or lab value carried forward (no gap limit)."""
    return clean.forward_fill(_measures(spark, folder)).select(*IDS, *MEASURES)


FORWARD_FILL_SQL = (f"SELECT {_IDS}, {_win_sql('last', 'UNBOUNDED PRECEDING AND CURRENT ROW')} "
                    "FROM icu_hours")


def backward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each gap takes the patient's next known value later in time."""
    return clean.backward_fill(_measures(spark, folder)).select(*IDS, *MEASURES)


BACKWARD_FILL_SQL = (f"SELECT {_IDS}, {_win_sql('first', 'CURRENT ROW AND UNBOUNDED FOLLOWING')} "
                     "FROM icu_hours")


def global_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward then backward fill down the whole table, crossing patients."""
    return ordered.fill_global(_measures(spark, folder), MEASURES, ICU).select(*IDS, *MEASURES)


GLOBAL_FILL_SQL = "SELECT {ids}, {cols} FROM icu_hours".format(ids=_IDS, cols=", ".join(
    f'coalesce(last({nz(c)} IGNORE NULLS) OVER (ORDER BY Patient_ID, ICULOS, csv_index ROWS BETWEEN '
    f'UNBOUNDED PRECEDING AND CURRENT ROW), first({nz(c)} IGNORE NULLS) OVER (ORDER BY Patient_ID, ICULOS, '
    f'csv_index ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS "{c}"' for c in MEASURES))


def entity_median_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each gap takes the patient's own median of that measure."""
    return clean.entity_median_fill(_measures(spark, folder)).select(*IDS, *MEASURES)


ENTITY_MEDIAN_FILL_SQL = "SELECT {ids}, {cols} FROM icu_hours".format(ids=_IDS, cols=", ".join(
    f'coalesce({nz(c)}, quantile_cont({nz(c)}, 0.5) OVER (PARTITION BY Patient_ID)) AS "{c}"' for c in MEASURES))


def global_median_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each gap takes the column median over all rows; an all-missing column becomes 0."""
    return clean.global_median_fill(_measures(spark, folder)).select(*IDS, *MEASURES)


GLOBAL_MEDIAN_FILL_SQL = "SELECT {ids}, {cols} FROM icu_hours".format(ids=_IDS, cols=", ".join(
    f'coalesce({nz(c)}, quantile_cont({nz(c)}, 0.5) OVER (), 0) AS "{c}"' for c in MEASURES))


def demographic_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Age by median, Gender by mode (smallest on a tie), unit flags and admission offset by 0."""
    df = observations(spark, folder).select(*IDS, *DEMOGRAPHICS)
    return clean.demographic_fill(df).select(*IDS, *DEMOGRAPHICS)


DEMOGRAPHIC_FILL_SQL = f"""
WITH g AS (
  SELECT {nz('Gender')} AS v, count(*) AS n FROM icu_hours WHERE {nz('Gender')} IS NOT NULL GROUP BY 1
), mode_g AS (SELECT min(v) AS v FROM g WHERE n = (SELECT max(n) FROM g)),
med AS (SELECT quantile_cont({nz('Age')}, 0.5) AS v FROM icu_hours)
SELECT {_IDS},
  coalesce({nz('Age')}, (SELECT v FROM med), 0) AS Age,
  coalesce({nz('Gender')}, (SELECT v FROM mode_g), 0) AS Gender,
  coalesce({nz('Unit1')}, 0) AS Unit1, coalesce({nz('Unit2')}, 0) AS Unit2,
  coalesce({nz('HospAdmTime')}, 0) AS HospAdmTime
FROM icu_hours
"""


def missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """A was-missing indicator for the 14 watched vitals and labs, before any fill."""
    df = observations(spark, folder)
    out = clean.missing_flags(df, WATCHED)
    return out.select(*IDS, *[f"{c}_was_missing" for c in WATCHED if c in df.columns])


MISSING_FLAGS_SQL = f"SELECT {_IDS}, " + ", ".join(
    f'CAST({nz(c)} IS NULL AS INTEGER) AS "{c}_was_missing"' for c in WATCHED) + " FROM icu_hours"


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numeric cells to 0, infinities to the extreme finite doubles."""
    return clean.zero_fill(observations(spark, folder))


ZERO_FILL_SQL = "SELECT " + ", ".join(
    (f'CASE WHEN "{c}" IS NULL OR isnan("{c}") THEN 0 WHEN "{c}" = \'infinity\'::DOUBLE THEN 1.7976931348623157e308 '
     f'WHEN "{c}" = \'-infinity\'::DOUBLE THEN -1.7976931348623157e308 ELSE "{c}" END AS "{c}"')
    if c in DOUBLE_COLUMNS else f'coalesce("{c}", 0) AS "{c}"' for c in TABLE_COLUMNS) + " FROM icu_hours"


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows removed (missing equals missing)."""
    return clean.dedup_rows(observations(spark, folder))


DEDUP_ROWS_SQL = "SELECT DISTINCT " + ", ".join(
    f'{nz(c)} AS "{c}"' if c in DOUBLE_COLUMNS else f'"{c}"' for c in TABLE_COLUMNS) + " FROM icu_hours"


def winsorize(spark: SparkSession, folder: str) -> DataFrame:
    """Every vital and lab clipped to its global 1st and 99th percentiles."""
    return clean.winsorize(_measures(spark, folder)).select(*IDS, *MEASURES)


def _clip_sql(c: str) -> str:
    lo = f"quantile_cont({nz(c)}, 0.01) OVER ()"
    hi = f"quantile_cont({nz(c)}, 0.99) OVER ()"
    return f'CASE WHEN {nz(c)} < {lo} THEN {lo} WHEN {nz(c)} > {hi} THEN {hi} ELSE {nz(c)} END AS "{c}"'


WINSORIZE_SQL = f"SELECT {_IDS}, " + ", ".join(_clip_sql(c) for c in MEASURES) + " FROM icu_hours"


def winsorize_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As winsorize, with approximate percentiles (rank error below 0.0001 n) for very large tables."""
    return clean.winsorize(_measures(spark, folder), approx=True).select(*IDS, *MEASURES)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """(x - mean) / population std per vital and lab; a constant column is divided by 1."""
    return clean.standard_scale(_measures(spark, folder)).select(*IDS, *MEASURES)


STANDARD_SCALE_SQL = f"SELECT {_IDS}, " + ", ".join(
    f'({nz(c)} - avg({nz(c)}) OVER ()) / CASE WHEN coalesce(stddev_pop({nz(c)}) OVER (), 0) = 0 THEN 1 '
    f'ELSE stddev_pop({nz(c)}) OVER () END AS "{c}"' for c in MEASURES) + " FROM icu_hours"


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per vital and lab: 1st and 99th percentile caps and the counts outside them."""
    return clean.outlier_counts(_measures(spark, folder))


OUTLIER_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", lo AS lower, hi AS upper, "
    f"CAST((SELECT count(*) FROM icu_hours WHERE {nz(c)} < lo) AS BIGINT) AS below, "
    f"CAST((SELECT count(*) FROM icu_hours WHERE {nz(c)} > hi) AS BIGINT) AS above "
    f"FROM (SELECT quantile_cont({nz(c)}, 0.01) AS lo, quantile_cont({nz(c)}, 0.99) AS hi FROM icu_hours)"
    for c in MEASURES)


# -- the cleaning pipeline -------------------------------------------------------------------


class Cleaned:
    """Result of ``preprocess``: the clean table plus what each step did."""

    def __init__(self, frame: DataFrame, dropped: list[str], stages: dict[str, DataFrame],
                 kept: list[str]):
        self.frame = frame
        self.dropped = dropped
        self.stages = stages
        self.kept = kept


def preprocess_frame(df: DataFrame, sparse_limit: float = 0.99, flags: bool = True,
                     panel: Panel = ICU, causal: bool = False,
                     fit_rows: Column | None = None) -> Cleaned:
    """Drop near-empty measures, flag gaps, fill within entities, fill the rest,
    fill demographics, remove duplicates, clip outliers -- in that order.

    The entity-median step is not run: after the forward and leading
    backward fill inside each entity, a gap remains only where the entity
    has no value at all, so its median is missing too.

    By default the missing shares, medians, modes and caps are fitted on the
    whole table as it is at that step, and an entity's leading gaps take its
    first later value.  ``causal=True`` fills forward only, so no row uses a
    later reading; ``fit_rows`` (a boolean column, such as the training split)
    restricts every fit to those rows while every row is cleaned.

    Plan: the fills never touch demographics, so the demographic values are
    fitted in the same pass as the missing shares.  When the panel has a
    tiebreak column (an export index shared only by exact copies), copies
    stay copies through every fill and distinct rows stay distinct, so
    duplicates are removed right after the within-entity fill, while rows
    are still partitioned by entity (no extra exchange); each kept row
    carries its number of copies, and the medians are fitted with those
    counts as frequencies, which equals fitting on the table with its copies.
    """
    def fit(frame: DataFrame) -> DataFrame:
        return frame.where(fit_rows) if fit_rows is not None else frame

    shares, demo_fit = profile.missing_shares_with(fit(df), clean.demographic_aggs(df))
    dropped = profile.columns_to_drop(df, sparse_limit, candidates=MEASURES, shares=shares)
    log.info("preprocess: dropped %s", dropped)
    df = df.drop(*dropped)
    demo_values = clean.demographic_values(demo_fit, df.columns)
    measures = [c for c in MEASURES if c in df.columns]
    kept = list(df.columns)
    stages = {"input": df}
    if flags:
        df = clean.missing_flags(df, WATCHED)
    fill = ordered.fill_forward if causal else ordered.fill_forward_backward
    filled = fill(df, measures, panel)
    stages["filled"] = filled
    if panel.tiebreak:
        cols = filled.columns
        counted = cut_lineage(filled.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
        medians = clean.fit_medians(fit(counted), measures, weight="_copies")
        deduped = clean.apply_fill(clean.apply_fill(counted, medians, 0.0), demo_values, 0.0).select(*cols)
        stages["global_median"] = clean.apply_fill(filled, medians, 0.0)
        stages["demographics"] = clean.apply_fill(stages["global_median"], demo_values, 0.0)
    else:
        # the filled table feeds the median fit and the output: compute it once
        filled = cut_lineage(filled)
        medians = clean.fit_medians(fit(filled), measures)
        stages["global_median"] = clean.apply_fill(filled, medians, 0.0)
        stages["demographics"] = clean.apply_fill(stages["global_median"], demo_values, 0.0)
        deduped = cut_lineage(clean.dedup_rows(stages["demographics"]))
    stages["dedup"] = deduped
    out = clean.apply_caps(deduped, clean.fit_caps(fit(deduped), measures))
    return Cleaned(out, dropped, stages, kept)


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning pipeline over the observation table (keeps export column order, flags last)."""
    res = preprocess_frame(observations(spark, folder))
    return res.frame


def preprocess_causal(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning for live scoring: patients are split 70/15/15 first, every
    statistic is fitted on the training patients' rows only, and gaps are
    filled forward only, so no row depends on a later reading or on a held-out
    patient.  ``split`` tells which side each row is on.
    """
    df = observations(spark, folder)
    assignment = split.three_way_split(df).select(ICU.entity, "split")
    rows = df.join(assignment, on=ICU.entity, how="inner")
    return preprocess_frame(rows, causal=True, fit_rows=F.col("split") == "train").frame


def cleaning_audit_frame(df: DataFrame, sparse_limit: float = 0.99, panel: Panel = ICU) -> DataFrame:
    """Missing cells before and after each cleaning step, and rows removed as duplicates."""
    spark = df.sparkSession
    shares = profile.missing_shares(df)
    dropped = profile.columns_to_drop(df, sparse_limit, candidates=MEASURES, shares=shares)
    df = df.drop(*dropped)
    kept = list(df.columns)
    measures = [c for c in MEASURES if c in kept]
    demos = [c for c in kept if c not in measures]
    both = ordered.fill_forward(df, measures, panel)
    both = both.select(*kept, *[F.col(c).alias(f"_ff_{c}") for c in measures])
    lead = ordered.fill_forward_backward(df, measures, panel).select(
        *panel.id_cols, *[F.col(c).alias(f"_fb_{c}") for c in measures])
    n = lambda cs: sum((F.count(F.lit(1)) - F.count(F.col(c)) for c in cs), F.lit(0))
    raw = df.agg(F.count(F.lit(1)).alias("rows"), n(kept).alias("raw"),
                 n(demos).alias("demo")).first()
    ff = both.agg(n([f"_ff_{c}" for c in measures])).first()[0]
    fb = lead.agg(n([f"_fb_{c}" for c in measures])).first()[0]
    # after the global median every measure is filled; demographics remain
    cleaned = preprocess_frame(df, sparse_limit=2.0, flags=False, panel=panel)
    dedup_rows_after = cleaned.stages["dedup"].count()
    rows = raw["rows"]
    m_raw, m_demo = raw["raw"], raw["demo"]
    m_ff = m_demo + ff
    m_fb = m_demo + fb
    steps = [("forward_fill", m_raw, m_ff, rows, rows),
             ("backward_fill", m_ff, m_fb, rows, rows),
             ("entity_median", m_fb, m_fb, rows, rows),
             ("global_median", m_fb, m_demo, rows, rows),
             ("demographics", m_demo, 0, rows, rows),
             ("dedup", 0, 0, rows, dedup_rows_after)]
    return spark.createDataFrame(
        steps, "step string, missing_before long, missing_after long, rows_before long, rows_after long")


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_audit_frame(observations(spark, folder))


def featured_rows(df: DataFrame) -> DataFrame:
    """Clean the rows and add every feature family.

    The missingness features tell what was measured, so they are taken from
    the rows as they came, before sparse columns go and gaps are filled.
    """
    cleaned = preprocess_frame(features.add_missingness_features(df)).frame
    return features.engineer_features(cleaned, missingness=False)


def data_pipeline(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Data preparation end to end: ingest the export into the raw store, read it
    back, validate, clean, derive features, then replace the clean store and
    its CSV copy.  Returns the clean store's content.

    With the setting ``wardwatch.cleanStore`` the clean rows become the newest
    version in that folder, where the split job finds them."""
    from wardwatch.plans import quality
    from wardwatch.sources import stores
    from wardwatch.sources.tables import measure_catalog, table_path

    work = work_dir or stores.job_folder(spark, "data_pipeline")
    shared = spark.conf.get("wardwatch.cleanStore", None)
    raw_store, clean_store = f"{work}/raw", stores.new_version(shared) if shared else f"{work}/clean"
    stores.append_raw(spark.read.parquet(table_path(folder, "icu_hours")), raw_store)
    raw = stores.read_store(spark, raw_store)
    valid = quality.validate_frame(raw, measure_catalog(spark, folder), limit=0.40)
    table = ordered.panel_sort(featured_rows(valid))
    stores.overwrite_clean(table, clean_store)
    out = stores.read_store(spark, clean_store)
    stores.write_csv(out, f"{work}/clean_csv")
    return out

