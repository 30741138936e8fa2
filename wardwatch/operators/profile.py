"""Profiling and validation of the observation table.

Each profile is a single aggregation over the table (partial aggregates
per task, one tiny final row), unpivoted into one row per column.  Schema
checks only read metadata and the fixed measure catalogue.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.functions.missing import is_numeric_type, q
from wardwatch.spec import ENTITY_FALLBACKS, ICU, Panel

log = logging.getLogger(__name__)

MEASURE_GROUPS = ["vital", "key_lab", "lab", "demographic"]

# Limits on the missing share used by the cleaning variants, strictest last.
SPARSE_LIMITS = [0.99, 0.95, 0.90, 0.40]


class ValidationError(ValueError):
    """The table does not meet the schema the jobs need."""


def _unpivot(row_df: DataFrame, names: list[str], value_cols: dict[str, str],
             name_col: str = "column") -> DataFrame:
    """Turn one wide row with ``{prefix}{i}`` fields into one row per name."""
    parts = []
    for i, n in enumerate(names):
        parts.append(F.struct(F.lit(n).alias(name_col),
                              *[F.col(f"{p}{i}").alias(k) for k, p in value_cols.items()]))
    return row_df.select(F.explode(F.array(*parts)).alias("_u")).select("_u.*")


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: missing cells and their percentage of all rows.

    Input must be NULL-normalised (NaN already NULL).
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [(F.count(F.lit(1)) - F.count(q(c))).alias(f"_m{i}") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    wide = wide.select("_rows", *[F.col(f"_m{i}") for i in range(len(names))],
                       *[(F.when(F.col("_rows") > 0, 100.0 * F.col(f"_m{i}") / F.col("_rows")))
                         .alias(f"_p{i}") for i in range(len(names))])
    return _unpivot(wide, names, {"missing": "_m", "missing_pct": "_p"})


def missing_shares(df: DataFrame) -> dict[str, float]:
    """Missing share per column (fit step; one aggregation, a few numbers back)."""
    rows = missing_profile(df).collect()
    return {r["column"]: (r["missing_pct"] or 0.0) / 100.0 for r in rows}


def missing_shares_with(df: DataFrame, extra: list[Column]) -> tuple[dict[str, float], dict]:
    """Missing share per column plus the values of ``extra`` aggregations, in one pass."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [(F.count(F.lit(1)) - F.count(q(c))).alias(f"_m{i}") for i, c in enumerate(names)]
    row = df.agg(*aggs, *extra).first().asDict()
    rows = row.pop("_rows")
    shares = {c: (100.0 * row.pop(f"_m{i}") / rows / 100.0 if rows else 0.0) for i, c in enumerate(names)}
    return shares, row


def dataset_summary(df: DataFrame, panel: Panel = ICU) -> DataFrame:
    """Rows, columns, exact distinct entities and positive-row rate."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.count_distinct(panel.entity).alias("patients"),
        F.avg(F.col(panel.label).cast("double")).alias("positive_rate"),
    )


def dataset_summary_approx(df: DataFrame, panel: Panel = ICU, rsd: float = 0.01) -> DataFrame:
    """As dataset_summary, with a HyperLogLog estimate of distinct entities."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(panel.entity, rsd).alias("patients"),
        F.avg(F.col(panel.label).cast("double")).alias("positive_rate"),
    )


def label_distribution(df: DataFrame, panel: Panel = ICU) -> DataFrame:
    return df.groupBy(panel.label).agg(F.count(F.lit(1)).alias("rows"))


def all_null_columns(df: DataFrame) -> DataFrame:
    """Columns in which every cell is missing (all columns on an empty table)."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(q(c)).alias(f"_c{i}") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    rows = _unpivot(wide.select("_rows", *[(F.col(f"_c{i}") == 0).alias(f"_e{i}") for i in range(len(names))]),
                    names, {"empty": "_e"})
    return rows.where("empty").select("column")


def catalog_lists(catalog: DataFrame) -> tuple[list[str], list[str]]:
    """(required columns, measure columns) from the fixed measure catalogue."""
    rows = catalog.select("measure", "measure_group", "required").collect()
    required = [r["measure"] for r in rows if r["required"]]
    measures = [r["measure"] for r in rows if r["measure_group"] in MEASURE_GROUPS]
    return required, measures


def schema_check(df: DataFrame, catalog: DataFrame, strict: bool = False) -> DataFrame:
    """One row per required or present column: 'missing', 'present' or 'extra'."""
    required, _ = catalog_lists(catalog)
    present = list(df.columns)
    rows = [(c, "present" if c in present else "missing") for c in required]
    rows += [(c, "extra") for c in present if c not in required]
    missing = [c for c, s in rows if s == "missing"]
    extra = [c for c, s in rows if s == "extra"]
    if extra:
        log.warning("extra columns: %s", extra)
    if missing:
        log.error("missing required columns: %s", missing)
        if strict:
            raise ValidationError(f"missing required columns: {missing}")
    schema = T.StructType([T.StructField("column", T.StringType()), T.StructField("status", T.StringType())])
    return df.sparkSession.createDataFrame(rows, schema)


def _type_info(df: DataFrame, catalog: DataFrame, fail: bool) -> list[tuple[str, str, bool]]:
    """(column, type, numeric) for each measure column the table has."""
    _, measures = catalog_lists(catalog)
    info = []
    for c in [c for c in measures if c in df.columns]:
        dt = df.schema[c].dataType
        numeric = is_numeric_type(dt)
        if not numeric and fail:
            raise ValidationError(f"column {c} has non-numeric type {dt.simpleString()}")
        info.append((c, dt.simpleString(), numeric))
    return info


def _bad_cells(df: DataFrame, c: str, numeric: bool) -> Column:
    """Count of cells that hold something other than a finite number."""
    x = q(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        bad = x.isNotNull() & ~F.isnan(x) & ((x == float("inf")) | (x == float("-inf")))
    elif numeric:
        bad = F.lit(False)
    else:
        v = F.expr(f"try_cast(trim(cast(`{c}` as string)) as double)")
        finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
        bad = x.isNotNull() & ~finite & ~F.coalesce(F.isnan(v), F.lit(False))
    return F.count_if(bad)


def dtype_check(df: DataFrame, catalog: DataFrame, fail: bool = True) -> DataFrame:
    """Type, numeric flag and count of present-but-not-finite cells per measure column."""
    info = _type_info(df, catalog, fail)
    if not info:
        schema = "column string, type string, numeric boolean, bad_cells long"
        return df.sparkSession.createDataFrame([], schema)
    wide = df.agg(*[_bad_cells(df, c, numeric).alias(f"_b{i}") for i, (c, _, numeric) in enumerate(info)])
    names = [c for c, _, _ in info]
    out = _unpivot(wide, names, {"bad_cells": "_b"})
    meta = df.sparkSession.createDataFrame(
        info, "column string, type string, numeric boolean")
    return meta.join(F.broadcast(out), "column").select("column", "type", "numeric", "bad_cells")


def validation_counts(df: DataFrame, catalog: DataFrame) -> tuple[dict[str, int], dict[str, float]]:
    """Bad cells per measure column and missing share per column, in one pass.

    Raises ``ValidationError`` for a non-numeric measure column before
    reading any row.
    """
    info = _type_info(df, catalog, fail=True)
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [(F.count(F.lit(1)) - F.count(q(c))).alias(f"_m{i}") for i, c in enumerate(names)]
    aggs += [_bad_cells(df, c, numeric).alias(f"_b{i}") for i, (c, _, numeric) in enumerate(info)]
    row = df.agg(*aggs).first()
    rows = row["_rows"]
    shares = {c: (row[f"_m{i}"] / rows if rows else 0.0) for i, c in enumerate(names)}
    bad = {c: int(row[f"_b{i}"]) for i, (c, _, _) in enumerate(info)}
    return bad, shares


def sparse_decisions(df: DataFrame, limits: list[float] = SPARSE_LIMITS,
                     protected: dict[float, list[str]] | None = None,
                     panel: Panel = ICU) -> DataFrame:
    """Per (limit, column): missing share and whether the column is dropped.

    A column is dropped when its share is strictly above the limit and it is
    not protected under that limit.  By default the keys and label are
    protected under every limit except 0.40.
    """
    keys = [panel.entity, panel.time, panel.hour, panel.label]
    if protected is None:
        protected = {lim: (keys if lim > 0.5 else []) for lim in limits}
    prof = missing_profile(df).select("column", (F.col("missing_pct") / 100.0).alias("missing_share"))
    per_limit = F.array(*[F.struct(F.lit(float(lim)).alias("limit"),
                                   F.col("column").isin(protected.get(lim, [])).alias("prot"))
                          for lim in limits])
    out = prof.select("column", "missing_share", F.explode(per_limit).alias("_l"))
    share = F.coalesce("missing_share", F.lit(0.0))
    return out.select(F.col("_l.limit").alias("limit"), "column", share.alias("missing_share"),
                      ((share > F.col("_l.limit")) & ~F.col("_l.prot")).alias("dropped"))


def columns_to_drop(df: DataFrame, limit: float, candidates: list[str] | None = None,
                    protected: list[str] | None = None,
                    shares: dict[str, float] | None = None) -> list[str]:
    """Fit step: names whose missing share is strictly above ``limit``."""
    shares = shares if shares is not None else missing_shares(df)
    cand = candidates if candidates is not None else df.columns
    prot = set(protected or [])
    return [c for c in cand if c in shares and c not in prot and shares[c] > limit]


def resolve_keys(columns: list[str], entity: str = "Patient_ID") -> tuple[str, str]:
    """(entity column, time column) by the configured name and the fallbacks."""
    ent = next((c for c in [entity] + ENTITY_FALLBACKS if c in columns), None)
    if ent is None:
        raise ValidationError(f"no entity column among {[entity] + ENTITY_FALLBACKS}")
    tim = next((c for c in ["ICULOS", "Hour"] if c in columns), None)
    if tim is None:
        raise ValidationError("no time column (ICULOS or Hour)")
    return ent, tim


def resolve_keys_frame(df: DataFrame, entity: str = "Patient_ID") -> DataFrame:
    ent, tim = resolve_keys(df.columns, entity)
    return df.sparkSession.createDataFrame([(ent, tim)], "entity_column string, time_column string")


def numeric_inputs(df: DataFrame, exclude: list[str] | None = None, panel: Panel = ICU) -> list[str]:
    """Numeric columns in table order, without label, entity, index and times."""
    skip = set(exclude if exclude is not None else panel.non_features)
    return [f.name for f in df.schema.fields
            if is_numeric_type(f.dataType) and f.name not in skip]


def select_numeric(df: DataFrame, panel: Panel = ICU) -> DataFrame:
    cols = numeric_inputs(df, panel=panel)
    return df.sparkSession.createDataFrame(list(enumerate(cols)), "position int, column string")
