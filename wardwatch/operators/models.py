"""Class-weighted models of a job: fit, score, tune, explain, save and load.

The tree members are boosted trees (``operators.boosting``) with a weight
column for class imbalance.  The sequence member is a recurrent network with
attention over 12-step histories (``operators.recurrent``).  Data stays in
Spark: only fitted models and summary rows reach the driver.
"""

from __future__ import annotations

import json
import math
import os
import random
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import boosting
from wardwatch.operators.boosting import TreeModel, TreePreset

# The three ensemble members: 300 trees of depth 8 at rate 0.05 on 0.8 of the
# rows.  The first two also see 0.8 of the features, the first has 64 leaves a tree.
PRESETS = {
    "gbm_a": TreePreset(subsample=0.8, feature_subset="0.8", seed=42, leaves=64),
    "gbm_b": TreePreset(subsample=0.8, feature_subset="0.8", seed=43),
    "gbm_c": TreePreset(subsample=0.8, feature_subset="all", seed=44),
}

# Search space of the tuning job: trees, depth, leaves, rate, row and column sample, min rows.
SEARCH_SPACE = {"trees": (100, 500), "depth": (3, 12), "leaves": (20, 150), "rate": (0.01, 0.2), "subsample": (0.6, 1.0),
                "feature_fraction": (0.6, 1.0), "min_rows": (5, 100)}


def quick(preset: TreePreset, trees: int = 30, depth: int = 5) -> TreePreset:
    """A smaller copy of a preset for smoke runs and tests."""
    return replace(preset, trees=trees, depth=depth)


def training_rows(df: DataFrame, label: str, positive_weight: float) -> DataFrame:
    """Label as double and a weight column: positives weigh ``positive_weight``, negatives 1."""
    return df.withColumns({"label": F.col(label).cast("double"),
                           "weight": F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))})


def fit_trees(train: DataFrame, features: list[str], preset: TreePreset) -> TreeModel:
    """One boosted-tree model; ``train`` has label and weight columns."""
    return fit_members(train, features, {"only": preset})["only"]


def fit_members(train: DataFrame, features: list[str], presets: dict[str, TreePreset],
                finished_dir: str | None = None) -> dict[str, TreeModel]:
    """Fit several members in the same passes over the training rows.

    With ``finished_dir``, members are fitted in groups of as many as there are
    cores, and each group is saved there when it is done.  A later call with
    the same folder and settings takes up what it finds and fits the rest.
    """
    if finished_dir is None:
        return boosting.fit_boosted(train, features, presets)
    spark, fitted = train.sparkSession, {}
    at_once = spark.sparkContext.defaultParallelism
    names = list(presets)
    for i in range(0, len(names), at_once):
        group = {m: presets[m] for m in names[i:i + at_once]}
        settings = json.dumps([features, {m: str(p) for m, p in group.items()}])
        path = os.path.join(finished_dir, f"members-{i:04d}")
        try:
            found, manifest = load_bundle(spark, path)
        except Exception as missing:  # Spark's readers report a missing folder in several ways
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            manifest = {}
        if manifest.get("settings") != settings:
            found = boosting.fit_boosted(train, features, group)
            save_bundle(path, found, {"settings": settings})
        fitted |= found
    return fitted


def positive_probability(model: TreeModel, df: DataFrame, name: str = "score") -> DataFrame:
    """Add the positive-class probability."""
    return boosting.add_scores({name: model}, df)


def member_scores(models: dict[str, TreeModel], df: DataFrame, keep: list) -> DataFrame:
    """The columns ``keep`` with one row per member: ``model_name`` and ``score``; all members score in one pass."""
    scored = boosting.add_scores({f"_m{i}": m for i, m in enumerate(models.values())}, df)
    pairs = F.array(*[F.struct(F.lit(n).alias("model_name"), F.col(f"_m{i}").alias("score")) for i, n in enumerate(models)])
    return scored.select(*keep, F.explode(pairs).alias("_s")).select("*", "_s.*").drop("_s")


def feature_importances(model: TreeModel, names: list[str], k: int = 10) -> DataFrame:
    """The k features with the largest share of the model's gains, most important first."""
    share = dict(zip(model.features, model.importances().tolist()))
    rows = sorted(((n, share[n]) for n in names), key=lambda r: (-r[1], names.index(r[0])))[:k]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def sample_presets(n: int, seed: int = 42, base: TreePreset = TreePreset(),
                   space: dict | None = None) -> list[TreePreset]:
    """n seeded random settings from the search space."""
    space = space or SEARCH_SPACE
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        frac = rnd.uniform(*space["feature_fraction"])
        out.append(TreePreset(
            trees=rnd.randint(*space["trees"]), depth=rnd.randint(*space["depth"]), leaves=rnd.randint(*space["leaves"]),
            rate=10 ** rnd.uniform(*[math.log10(x) for x in space["rate"]]),
            subsample=rnd.uniform(*space["subsample"]), feature_subset=f"{frac:.3f}",
            min_rows=rnd.randint(*space["min_rows"]), seed=base.seed))
    return out


def save_bundle(path: str, models: dict[str, TreeModel], manifest: dict) -> None:
    """The members' trees as a table under ``path/trees`` and a one-row JSON manifest
    (feature order, threshold, blend weights, scaler, metrics)."""
    spark = SparkSession.getActiveSession()
    rows = [boosting.tree_row(name, i, t) for name, m in models.items() for i, t in enumerate(m.trees)]
    spark.createDataFrame(rows, boosting.TREE).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "trees"))
    body = json.dumps({**manifest, "members": {n: {"features": m.features, "base": m.base} for n, m in models.items()}})
    spark.createDataFrame([(body,)], "manifest string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "manifest"))


def load_bundle(spark: SparkSession, path: str) -> tuple[dict[str, TreeModel], dict]:
    """The saved members and the manifest."""
    manifest = json.loads(spark.read.text(os.path.join(path, "manifest")).first()[0])
    trees: dict[str, list] = {n: [] for n in manifest["members"]}
    for row in spark.read.parquet(os.path.join(path, "trees")).orderBy("tree").collect():
        trees[row["member"]].append(boosting.tree_of(row))
    return {n: TreeModel(m["features"], m["base"], trees[n]) for n, m in manifest["members"].items()}, manifest
