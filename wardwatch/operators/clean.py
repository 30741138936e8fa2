"""Cleaning and imputation operators.

Statistics learned from data (medians, modes, percentile caps, means and
standard deviations) are *fitted* with one aggregation that returns a few
numbers per column, then *applied* as literals in a projection, so the
apply step is a narrow map with no join.  Fitting on one split and applying
to another is therefore free.

Exact percentiles use ``percentile`` (memory grows with the number of
distinct values of a column, which suits rounded bedside readings);
``approx=True`` switches to ``percentile_approx`` for very large,
high-cardinality tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.functions.missing import q
from wardwatch.operators import ordered
from wardwatch.spec import ICU, MEASURES, WATCHED, Panel

MAX_DOUBLE = 1.7976931348623157e308


def present_in(columns: list[str], cols: list[str]) -> list[str]:
    """The names of ``cols`` found in ``columns``, in the order of ``cols``."""
    have = set(columns)
    return [c for c in cols if c in have]


def present(df: DataFrame, cols: list[str]) -> list[str]:
    """The listed columns the frame has, in list order."""
    return present_in(df.columns, cols)


def missing_flags(df: DataFrame, cols: list[str] = WATCHED) -> DataFrame:
    """Add ``{c}_was_missing`` (1 missing, 0 present) for each watched column present."""
    return df.withColumns({f"{c}_was_missing": q(c).isNull().cast("int") for c in present(df, cols)})


def forward_fill(df: DataFrame, cols: list[str] = MEASURES, panel: Panel = ICU) -> DataFrame:
    return ordered.fill_forward(df, present(df, cols), panel)


def backward_fill(df: DataFrame, cols: list[str] = MEASURES, panel: Panel = ICU) -> DataFrame:
    return ordered.fill_backward(df, present(df, cols), panel)


def forward_backward_fill(df: DataFrame, cols: list[str] = MEASURES, panel: Panel = ICU) -> DataFrame:
    """Forward fill within the entity, then its leading gaps from the first later value."""
    return ordered.fill_forward_backward(df, present(df, cols), panel)


def entity_median_fill(df: DataFrame, cols: list[str] = MEASURES, panel: Panel = ICU) -> DataFrame:
    """Fill gaps with the entity's own median of that column.

    Ordinary entities get their medians from one aggregation (partial
    aggregates per task).  An exact median keeps a count per distinct value,
    so for the hot entities of ``ordered.hot_entities`` (a bounded list)
    the values are first counted per (entity, column, value) -- a shuffle
    spread over many tasks -- and the medians are taken from those counts
    per (entity, column).  The medians are joined back on the entity key;
    adaptive execution splits the hot key's partition of the join.
    """
    cols = present(df, cols)
    params = ordered.hot_entities(df, panel)
    e = panel.entity
    normal = df
    if params is not None:
        ids = F.broadcast(params.select(e))
        normal = df.join(ids, on=e, how="left_anti")
    meds = normal.groupBy(e).agg(*[F.percentile(q(c), 0.5).alias(f"_med_{c}") for c in cols])
    if params is not None and cols:
        hot = df.join(ids, on=e, how="left_semi")
        cells = F.explode(F.array(*[F.struct(F.lit(i).alias("k"), q(c).cast("double").alias("v"))
                                    for i, c in enumerate(cols)]))
        long = hot.select(e, cells.alias("_c")).select(e, "_c.k", "_c.v").where(F.col("v").isNotNull())
        counts = long.groupBy(e, "k", "v").agg(F.count(F.lit(1)).alias("n"))
        per = counts.groupBy(e, "k").agg(F.percentile("v", F.lit(0.5), F.col("n")).alias("m"))
        wide = per.groupBy(e).agg(*[F.max(F.when(F.col("k") == i, F.col("m"))).cast(df.schema[c].dataType)
                                    .alias(f"_med_{c}") for i, c in enumerate(cols)])
        meds = meds.unionByName(wide)
    out = df.join(meds, on=e, how="left")
    return out.withColumns({c: F.coalesce(q(c), F.col(f"_med_{c}")) for c in cols}).drop(
        *[f"_med_{c}" for c in cols])


def exact_percentiles(df: DataFrame, cols: list[str], percentages: list[float],
                      weight: str | None = None) -> dict[str, list[float] | None]:
    """Exact, linearly interpolated percentiles of each column over its present values.

    The values are first counted per (column, value), a shuffle spread over
    many tasks; each column's percentiles then come from its own value
    counts, so no single task merges the distinct values of every column.
    ``weight`` names an integer column giving how many rows each row stands
    for.  A column with no present value gets None.
    """
    if not cols:
        return {}
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("k"), q(c).cast("double").alias("v"))
                                for i, c in enumerate(cols)]))
    w = F.col(weight) if weight else F.lit(1)
    long = df.select(cells.alias("_c"), w.alias("_w")).select("_c.k", "_c.v", "_w").where(F.col("v").isNotNull())
    counts = long.groupBy("k", "v").agg(F.sum("_w").cast("long").alias("n"))
    pct = F.array(*[F.lit(float(p)) for p in percentages])
    got = {r["k"]: r["p"] for r in counts.groupBy("k").agg(F.percentile("v", pct, F.col("n")).alias("p")).collect()}
    return {c: ([float(x) for x in got[i]] if got.get(i) is not None else None) for i, c in enumerate(cols)}


def fit_medians(df: DataFrame, cols: list[str], approx: bool = False,
                weight: str | None = None) -> dict[str, float | None]:
    """Median of each column over present values of all rows.

    ``weight`` names an integer column giving how many rows each row stands
    for (exact medians only), so a table with its copies collapsed into counts
    gives the same medians as the table itself.
    """
    if not cols:
        return {}
    if approx:
        row = df.agg(*[F.percentile_approx(q(c), 0.5, 10000).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
        return {c: (None if row[f"_m{i}"] is None else float(row[f"_m{i}"])) for i, c in enumerate(cols)}
    return {c: (None if v is None else v[0]) for c, v in exact_percentiles(df, cols, [0.5], weight).items()}


def apply_fill(df: DataFrame, values: dict[str, float | None], default: float | None = 0.0) -> DataFrame:
    """Fill each column's gaps with its value, else ``default``."""
    exprs = {}
    for c, v in values.items():
        fill = v if v is not None else default
        if fill is not None:
            exprs[c] = F.coalesce(q(c), F.lit(fill).cast(df.schema[c].dataType))
    return df.withColumns(exprs) if exprs else df


def global_median_fill(df: DataFrame, cols: list[str] = MEASURES) -> DataFrame:
    """Fill gaps with the column median over all rows; an all-missing column gets 0."""
    return apply_fill(df, fit_medians(df, present(df, cols)), 0.0)


def fit_demographics(df: DataFrame) -> dict[str, float]:
    """Age: median over rows; Gender: most frequent value (smallest on a tie)."""
    return fit_medians_and_demographics(df, [])[1]


def demographic_aggs(df: DataFrame) -> list[Column]:
    aggs = []
    if "Age" in df.columns:
        aggs.append(F.percentile(q("Age"), 0.5).alias("Age"))
    if "Gender" in df.columns:
        aggs.append(F.mode(q("Gender"), True).alias("Gender"))
    return aggs


def fit_medians_and_demographics(df: DataFrame, cols: list[str]) -> tuple[dict, dict[str, float]]:
    """Column medians of ``cols`` and the demographic fill values."""
    aggs = demographic_aggs(df)
    row = df.agg(*aggs).first().asDict() if aggs else {}
    return fit_medians(df, cols), demographic_values(row, df.columns)


def demographic_values(fitted: dict, columns: list[str]) -> dict[str, float]:
    """Fill values from fitted Age and Gender (0 when unknown); the unit flags and
    admission offset are filled with 0."""
    demo = {k: (float(fitted[k]) if fitted[k] is not None else 0.0) for k in ("Age", "Gender") if k in fitted}
    for c in ["Unit1", "Unit2", "HospAdmTime"]:
        if c in columns:
            demo[c] = 0.0
    return demo


def demographic_fill(df: DataFrame) -> DataFrame:
    return apply_fill(df, fit_demographics(df), 0.0)


def zero_fill(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Missing numeric cells become 0; +/-infinity become the extreme finite doubles."""
    exprs = {}
    for f in df.schema.fields:
        if cols is not None and f.name not in cols:
            continue
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            x = q(f.name)
            exprs[f.name] = (F.when(x.isNull() | F.isnan(x), F.lit(0.0))
                             .when(x == float("inf"), F.lit(MAX_DOUBLE))
                             .when(x == float("-inf"), F.lit(-MAX_DOUBLE))
                             .otherwise(x)).cast(f.dataType)
        elif isinstance(f.dataType, T.NumericType):
            exprs[f.name] = F.coalesce(q(f.name), F.lit(0).cast(f.dataType))
    return df.withColumns(exprs)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct (NULL equals NULL); map-side dedup before the shuffle."""
    return df.dropDuplicates()


def fit_caps(df: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99,
             approx: bool = False, accuracy: int = 10000) -> dict[str, tuple]:
    """(lower, upper) percentile caps per column, linearly interpolated unless approximate."""
    if not cols:
        return {}
    if not approx:
        return {c: ((None, None) if v is None else (v[0], v[1]))
                for c, v in exact_percentiles(df, cols, [lo, hi]).items()}
    row = df.agg(*[F.percentile_approx(q(c), [lo, hi], accuracy).alias(f"_q{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        v = row[f"_q{i}"]
        out[c] = (None, None) if v is None else (float(v[0]), float(v[1]))
    return out


def clip_expr(x: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; missing stays missing (no greatest/least, which skip NULL)."""
    if lo is None or hi is None:
        return x
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def apply_caps(df: DataFrame, caps: dict[str, tuple]) -> DataFrame:
    return df.withColumns({c: clip_expr(q(c), lo, hi) for c, (lo, hi) in caps.items()})


def winsorize(df: DataFrame, cols: list[str] = MEASURES, approx: bool = False) -> DataFrame:
    """Clip each column to its 1st and 99th percentile over all rows."""
    return apply_caps(df, fit_caps(df, present(df, cols), approx=approx))


def outlier_counts(df: DataFrame, cols: list[str] = MEASURES) -> DataFrame:
    """Per column: the two caps and the count of present values strictly outside them."""
    cols = present(df, cols)
    caps = fit_caps(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        lo, hi = caps[c]
        aggs.append(F.count_if(q(c) < lo).alias(f"_b{i}") if lo is not None else F.lit(0).cast("long").alias(f"_b{i}"))
        aggs.append(F.count_if(q(c) > hi).alias(f"_a{i}") if hi is not None else F.lit(0).cast("long").alias(f"_a{i}"))
    row = df.agg(*aggs).first()
    rows = [(c, caps[c][0], caps[c][1], int(row[f"_b{i}"]), int(row[f"_a{i}"])) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "column string, lower double, upper double, below long, above long")


def fit_scaler(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    """(mean, population std) per column over present values."""
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(q(c)).alias(f"_m{i}"), F.stddev_pop(q(c)).alias(f"_s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"_m{i}"], row[f"_s{i}"]) for i, c in enumerate(cols)}


def apply_scaler(df: DataFrame, stats: dict[str, tuple]) -> DataFrame:
    """(x - mean) / std; a constant column is divided by 1; all-missing stays NULL."""
    exprs = {}
    for c, (m, s) in stats.items():
        if m is None:
            exprs[c] = q(c)
            continue
        scale = s if (s is not None and s != 0.0) else 1.0
        exprs[c] = (q(c) - F.lit(m)) / F.lit(scale)
    return df.withColumns(exprs)


def standard_scale(df: DataFrame, cols: list[str] = MEASURES) -> DataFrame:
    return apply_scaler(df, fit_scaler(df, present(df, cols)))
