"""Missing-value expressions.

One export writes NaN where the other writes NULL; both mean "not
measured".  Tables are normalised to NULL once, at the source, so every
later comparison, count and fill sees a single missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, BooleanType


def null_if_nan(c: Column) -> Column:
    """NULL for NaN, the value otherwise."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column; other columns untouched."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            exprs.append(null_if_nan(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name))
        else:
            exprs.append(F.col(f"`{f.name}`"))
    return df.select(*exprs)


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is NULL, or NaN for a floating-point column."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 otherwise -- including when it is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def present_count(cols: list[str]) -> Column:
    """Number of the given columns that hold a value in the row (NULL-normalised input)."""
    if not cols:
        return F.lit(0)
    total = None
    for c in cols:
        term = F.col(f"`{c}`").isNotNull().cast("int")
        total = term if total is None else total + term
    return total


def is_numeric_type(dt) -> bool:
    return isinstance(dt, (NumericType, BooleanType))


def q(name: str) -> Column:
    """Column by exact name, safe for names with spaces or dots."""
    return F.col(f"`{name}`")
