"""Causal cleaning against a brute-force pandas version of the same steps."""

import os

import numpy as np
import pandas as pd
import pytest

from helpers import rows_of
from wardwatch.operators import split
from wardwatch.plans import cleaning
from wardwatch.sources.tables import observations
from wardwatch.spec import MEASURES, WATCHED

KEYS = ["Patient_ID", "ICULOS", "csv_index"]


def brute_force(raw: pd.DataFrame, assignment: pd.DataFrame) -> pd.DataFrame:
    df = raw.merge(assignment, on="Patient_ID")
    train = df["split"] == "train"
    shares = df.loc[train].isna().mean()
    meas = [c for c in MEASURES if not shares[c] > 0.99]
    df = df.drop(columns=[c for c in MEASURES if c not in meas])
    for c in WATCHED:
        if c in df.columns:
            df[f"{c}_was_missing"] = df[c].isna().astype(int)
    df = df.sort_values(KEYS, kind="stable")
    df[meas] = df.groupby("Patient_ID")[meas].ffill()
    fit = df[df["split"] == "train"]
    df[meas] = df[meas].fillna(fit[meas].median()).fillna(0.0)
    df["Age"] = df["Age"].fillna(fit["Age"].median() if fit["Age"].notna().any() else 0.0)
    modes = fit["Gender"].mode()
    df["Gender"] = df["Gender"].fillna(modes.min() if len(modes) else 0.0)
    for c in ["Unit1", "Unit2", "HospAdmTime"]:
        df[c] = df[c].fillna(0.0)
    df = df.drop_duplicates()
    fit = df[df["split"] == "train"]
    for c in meas:
        lo, hi = fit[c].quantile(0.01), fit[c].quantile(0.99)
        if not (np.isnan(lo) or np.isnan(hi)):
            df[c] = df[c].where(~(df[c] < lo), lo).where(~(df[c] > hi), hi)
    return df


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_causal_cleaning_matches_pandas(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    out = cleaning.preprocess_causal(spark, folder)
    assignment = split.three_way_split(observations(spark, folder)).select("Patient_ID", "split").toPandas()
    ref = brute_force(pd.read_parquet(os.path.join(folder, "icu_hours.parquet")), assignment)
    cols = list(out.columns)
    assert sorted(cols) == sorted(ref.columns)
    assert rows_of(out.toPandas(), cols) == rows_of(ref, cols)


def test_causal_rows_ignore_later_readings(spark, data_root):
    """Removing every patient's later hours leaves the forward-filled earlier rows unchanged."""
    folder = os.path.join(data_root, "sf0.001")
    df = observations(spark, folder)
    out = cleaning.preprocess_frame(df, sparse_limit=2.0, causal=True, flags=False).stages["filled"]
    early = cleaning.preprocess_frame(df.where("ICULOS <= 10"), sparse_limit=2.0, causal=True,
                                   flags=False).stages["filled"]
    cols = [c for c in early.columns if c in MEASURES] + KEYS
    a = rows_of(out.where("ICULOS <= 10").select(*cols).toPandas(), cols)
    b = rows_of(early.select(*cols).toPandas(), cols)
    assert a == b


@pytest.mark.parametrize("name", ["preprocess", "preprocess_causal"])
def test_cleaning_unchanged_when_patients_are_split_into_chunks(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    job = getattr(cleaning, name)
    plain = job(spark, folder).toPandas()
    spark.conf.set("wardwatch.hotEntityRows", "20")
    spark.conf.set("wardwatch.chunkRows", "7")
    try:
        chunked = job(spark, folder).toPandas()
    finally:
        spark.conf.unset("wardwatch.hotEntityRows")
        spark.conf.unset("wardwatch.chunkRows")
    cols = list(plain.columns)
    assert len(plain) > 0
    assert rows_of(chunked, cols) == rows_of(plain, cols)
