import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["icu_hours", "model_scores", "score_requests", "measure_catalog", "bedside_feed", "icu_stays"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.ma.MaskedArray):
        return tuple(None if m else norm(x) for x, m in zip(v.data.tolist(), np.ma.getmaskarray(v).tolist()))
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return float(v)
        return round(float(v), 6)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    return v


def rows_of(pdf, cols):
    out = [tuple(norm(v) for v in r) for r in pdf[cols].astype(object).values.tolist()]
    return sorted(out, key=repr)


def same_rows(spark_df, ref_pdf):
    cols = list(spark_df.columns)
    assert all(c in ref_pdf.columns for c in cols), set(cols) - set(ref_pdf.columns)
    return rows_of(spark_df.toPandas(), cols) == rows_of(ref_pdf, cols)
