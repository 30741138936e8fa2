"""Training, tuning, scoring and evaluation jobs for the early-warning models.

Jobs split patients (never rows) into train / validation / test, build the
feature matrix (numeric inputs, zero-filled), weight the positive class by
negatives / positives of the training rows, fit the members, blend them,
choose the threshold on validation only and report on test.  Metrics are
computed with the same grouped operators as the stored-score evaluation.
"""

from __future__ import annotations

import logging
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import clean, features, metrics, models, profile, recurrent, split
from wardwatch.plans import cleaning, featuring, splitting
from wardwatch.session import cut_lineage
from wardwatch.sources import stores
from wardwatch.sources.tables import observations
from wardwatch.spec import DEMO_FEATURES, ICU

log = logging.getLogger(__name__)

FIT_PATIENTS = 5000
"""Patients whose histories the sequence model is fitted on."""

# Blend of the sequence script: sequence model, tuned trees, fixed trees.
SEQUENCE_BLEND = {"seq_model": 0.40, "tuned_trees": 0.35, "fixed_trees": 0.25}


def model_inputs(df: DataFrame) -> list[str]:
    return profile.numeric_inputs(df)


def prepared(df: DataFrame, feats: list[str], positive_weight: float) -> DataFrame:
    """Zero-filled inputs, label as double and the class weight."""
    return models.training_rows(clean.zero_fill(df, feats), ICU.label, positive_weight)


def positive_weight_of(train: DataFrame) -> float:
    r = split.class_weights(train).first()
    return float(r["positive_weight"])


def evaluate_scores(scored: DataFrame, groups: list[str], threshold=None) -> DataFrame:
    """Ranking metrics plus threshold metrics at a fixed or per-group threshold."""
    cur = metrics.curve_metrics(scored, groups).select(*groups, "auroc", "average_precision")
    if threshold is None:
        th = metrics.best_threshold(scored, groups).select(*groups, "threshold")
    elif isinstance(threshold, DataFrame):
        th = threshold
    else:
        th = scored.select(*groups).distinct().withColumn("threshold", F.lit(float(threshold)))
    cm = metrics.confusion_at(scored, th, groups)
    th = th.select(*[g for g in groups if g in th.columns], "threshold")
    r = metrics.rates(*[F.col(x) for x in ("tn", "fp", "fn", "tp")])
    tn, fp = F.col("tn"), F.col("fp")
    out = cm.select(*groups, "tn", "fp", "fn", "tp", *[v.alias(k) for k, v in r.items()],
                    F.when(tn + fp == 0, 0.0).otherwise(tn / (tn + fp)).alias("specificity"))
    return cur.join(th, [g for g in groups if g in th.columns]).join(out, groups)


def _split_frames(df: DataFrame, assignment: DataFrame):
    rows = df.join(assignment.select(ICU.entity, "split"), on=ICU.entity, how="inner")
    return {s: rows.where(F.col("split") == s).drop("split") for s in split.SPLITS}


def _score_members(fitted: dict, frames: dict, feats: list[str]) -> DataFrame:
    """Scores of every member on every split, as (ids, label, split, model_name, score)."""
    rows = None
    for s, d in frames.items():
        part = d.select(*ICU.id_cols, F.col(ICU.label).alias("label"), F.lit(s).alias("split"), *[F.col(c).alias(f"_{c}") for c in feats])
        rows = part if rows is None else rows.unionByName(part)
    renamed = {n: replace(m, features=[f"_{c}" for c in m.features]) for n, m in fitted.items()}
    return models.member_scores(renamed, rows, [*ICU.id_cols, "label", "split"])


def blend(scores: DataFrame, weights: dict[str, float], name: str = "ensemble") -> DataFrame:
    """Weighted mean of the members' scores per row and split."""
    w = F.lit(None).cast("double")
    for m, v in weights.items():
        w = F.when(F.col("model_name") == m, F.lit(float(v))).otherwise(w)
    s = scores.withColumn("_w", w).where(F.col("_w").isNotNull())
    keys = ["split", *ICU.id_cols, "label"]
    return s.groupBy(*keys).agg((F.sum(F.col("_w") * F.col("score")) / F.sum("_w")).alias("score")).withColumn(
        "model_name", F.lit(name))


def train_ensemble_frame(rows: DataFrame, bundle_dir: str,
                         presets: dict = models.PRESETS,
                         weights: dict[str, float] = metrics.ENSEMBLE_WEIGHTS) -> DataFrame:
    """Fit the members on train, blend, choose the F1 threshold on validation,
    report validation and test metrics, save the bundle and record the run.

    ``rows`` has the column ``split``; members see inputs scaled by the
    training rows' mean and deviation.  The run goes by the name of the
    bundle's folder in the table of records that all runs share.
    """
    feats = model_inputs(rows)
    frames = {s: rows.where(F.col("split") == s).drop("split") for s in split.SPLITS}
    pw = positive_weight_of(frames["train"])
    frames = {s: prepared(d, feats, pw) for s, d in frames.items()}
    scaler = clean.fit_scaler(frames["train"], feats)
    frames = {s: clean.apply_scaler(d, scaler) for s, d in frames.items()}
    train = frames["train"].cache()
    fitted = models.fit_members(train, feats, presets)
    scores = _score_members(fitted, {s: frames[s] for s in ("validation", "test")}, feats).cache()
    ens = blend(scores, {k: v for k, v in weights.items() if k in fitted})
    both = scores.unionByName(ens.select(*scores.columns))
    val = both.where(F.col("split") == "validation")
    th = metrics.best_threshold(val, ["model_name"]).select("model_name", "threshold")
    report = evaluate_scores(both, ["model_name", "split"], th)
    thr = {r["model_name"]: r["threshold"] for r in th.collect()}
    rep_rows = [r.asDict() for r in report.collect()]
    models.save_bundle(bundle_dir, fitted, {
        "features": feats, "threshold": thr.get("ensemble", 0.5), "weights": weights,
        "positive_weight": pw, "scaler": scaler, "metrics": rep_rows})
    spark = rows.sparkSession
    out = spark.createDataFrame(rep_rows, report.schema)
    named = out.unpivot(["model_name", "split"], ["auroc", "average_precision", "threshold", "precision", "recall", "f1",
                                                  "specificity"], "metric", "value")
    record = named.select(F.concat_ws("_", "model_name", "split", "metric").alias("metric"), "value")
    sizes = [("features", float(len(feats))), ("train_size", float(train.count())), ("class_imbalance", pw)]
    run_id = os.path.basename(os.path.dirname(bundle_dir.rstrip("/")))
    stores.record_run(record.unionByName(spark.createDataFrame(sizes, record.schema)).withColumn("run_id", F.lit(run_id)),
                      stores.run_records(spark))
    train.unpersist()
    scores.unpersist()
    return out


def _splits_for(spark: SparkSession, df: DataFrame, work: str) -> DataFrame:
    """Assign patients 70/15/15 and write all rows by split (the split job)."""
    return splitting.patient_split_job(spark, df, os.path.join(work, "splits"))


def train_ensemble(spark: SparkSession, folder: str, presets: dict = models.PRESETS) -> DataFrame:
    """Read the splits, fit three weighted tree models, blend, tune on validation, test, save."""
    work = stores.job_folder(spark, "train_ensemble")
    raw = observations(spark, folder)
    _splits_for(spark, raw, work)
    rows = spark.read.parquet(os.path.join(work, "splits"))
    return train_ensemble_frame(rows, os.path.join(work, "bundle"), presets)


def full_training_run(spark: SparkSession, folder: str, presets: dict = models.PRESETS) -> DataFrame:
    """Raw observations -> clean -> features -> patient split -> ensemble training."""
    work = stores.job_folder(spark, "full_training_run")
    raw = observations(spark, folder)
    stores.append_raw(raw, os.path.join(work, "raw"))
    feats = cleaning.featured_rows(stores.read_store(spark, os.path.join(work, "raw")))
    stores.overwrite_clean(feats, os.path.join(work, "clean"))
    table = stores.read_store(spark, os.path.join(work, "clean"))
    _splits_for(spark, table, work)
    rows = spark.read.parquet(os.path.join(work, "splits"))
    return train_ensemble_frame(rows, os.path.join(work, "bundle"), presets)


def train_boosted_trees(spark: SparkSession, folder: str, presets: dict = models.PRESETS) -> DataFrame:
    """Fit one weighted boosted-tree model per preset on the training patients;
    report each member's settings and validation metrics."""
    raw = observations(spark, folder)
    assignment = split.three_way_split(raw)
    feats = model_inputs(raw)
    frames = _split_frames(raw, assignment)
    pw = positive_weight_of(frames["train"])
    fitted = models.fit_members(prepared(frames["train"], feats, pw), feats, presets)
    scores = _score_members(fitted, {"validation": prepared(frames["validation"], feats, pw)}, feats)
    rep = evaluate_scores(scores, ["model_name"], 0.5).select("model_name", "auroc", "average_precision")
    info = spark.createDataFrame(
        [(n, p.trees, p.depth, p.rate, p.subsample, pw) for n, p in presets.items()],
        "model_name string, trees int, depth int, rate double, subsample double, positive_weight double")
    return info.join(rep, "model_name")


def tune_hyperparameters(spark: SparkSession, folder: str, trials: int = 15, space: dict = models.SEARCH_SPACE,
                         work_dir: str | None = None) -> DataFrame:
    """Seeded random search maximising validation average precision; the best
    setting's model (fitted on train) is saved.  One row per trial.

    Finished trials are kept in the job's folder: a search that broke off goes
    on from there when it is started again with the same ``work_dir``.
    """
    work = work_dir or stores.job_folder(spark, "tune_hyperparameters")
    raw = observations(spark, folder)
    feats = model_inputs(raw)
    frames = _split_frames(raw, split.three_way_split(raw))
    pw = positive_weight_of(frames["train"])
    cands = {f"trial_{i:02d}": p for i, p in enumerate(models.sample_presets(trials, space=space))}
    fitted = models.fit_members(prepared(frames["train"], feats, pw), feats, cands, finished_dir=os.path.join(work, "trials"))
    scores = _score_members(fitted, {"validation": prepared(frames["validation"], feats, pw)}, feats)
    found = metrics.curve_metrics(scores, ["model_name"]).select("model_name", "auroc", "average_precision").collect()
    best = min(found, key=lambda r: (-r["average_precision"], r["model_name"]))["model_name"]
    models.save_bundle(os.path.join(work, "best"), {best: fitted[best]}, {"features": feats, "positive_weight": pw})
    rows = []
    for r in found:
        p = cands[r["model_name"]]
        rows.append((r["model_name"], p.trees, p.depth, p.leaves, p.rate, p.subsample, p.feature_subset, p.min_rows,
                     r["auroc"], r["average_precision"], r["model_name"] == best))
    return spark.createDataFrame(
        rows, "trial string, trees int, depth int, leaves int, rate double, subsample double, feature_subset string, "
        "min_rows int, auroc double, average_precision double, best boolean")


def _sequence_frames(seqs: DataFrame):
    """Histories of at most ``FIT_PATIENTS`` patients by split, and the weight of the positive ones.

    The short list of patients goes to the histories, which are long rows and stay where they are.
    """
    assignment = split.tail_split(seqs.select(ICU.entity, F.col("label").alias(ICU.label)))
    rows = seqs.join(F.broadcast(assignment.select(ICU.entity, "split")), ICU.entity)
    frames = {s: rows.where(F.col("split") == s).drop("split") for s in split.SPLITS}
    pw = positive_weight_of(frames["train"].withColumnRenamed("label", ICU.label))
    frames = {s: d.withColumn("weight", F.when(F.col("label") == 1, F.lit(pw)).otherwise(F.lit(1.0)))
              .withColumn("label", F.col("label").cast("double")) for s, d in frames.items()}
    return frames, pw


def fit_sequence_model(train: DataFrame, valid: DataFrame, epochs: int = 10) -> tuple[recurrent.SequenceModel, list]:
    """Train for some epochs; the model of the epoch with the best validation
    average precision (the earliest on a tie) and the metrics of every epoch."""
    by_epoch = {f"{i:03d}": m for i, m in enumerate(recurrent.train_epochs(train, epochs), 1)}
    scored = recurrent.add_sequence_scores(by_epoch, valid)
    pairs = F.array(*[F.struct(F.lit(e).alias("epoch"), F.col(e).alias("score")) for e in by_epoch])
    scored = scored.select("label", F.explode(pairs).alias("_s")).select("label", "_s.*")
    history = sorted(metrics.curve_metrics(scored, ["epoch"]).collect(), key=lambda r: r["epoch"])
    best = max(history, key=lambda r: r["average_precision"])["epoch"] if history else max(by_epoch)
    return by_epoch[best], [(int(r["epoch"]), r["auroc"], r["average_precision"]) for r in history]


def train_sequence_model(spark: SparkSession, folder: str, epochs: int = 10) -> DataFrame:
    """Weighted recurrent classifier over 12-step histories; validation AUROC and AP per epoch."""
    frames, _ = _sequence_frames(featuring.sequence_dataset_frame(observations(spark, folder), FIT_PATIENTS))
    _, history = fit_sequence_model(frames["train"], frames["validation"], epochs)
    return spark.createDataFrame(history, "epoch int, auroc double, average_precision double")


def sequence_score(spark: SparkSession, folder: str, epochs: int = 10) -> DataFrame:
    """Score every 12-step history of every patient with the sequence model.

    The model is fitted on the ``FIT_PATIENTS`` smallest patients.
    """
    rows, feats = featuring.sequence_rows(observations(spark, folder))
    frames, _ = _sequence_frames(featuring.histories(split.first_n_entities(rows, FIT_PATIENTS), feats))
    model, _ = fit_sequence_model(frames["train"], frames["validation"], epochs)
    return recurrent.add_sequence_scores({"score": model}, featuring.histories(rows, feats)).select(
        "Patient_ID", "ICULOS", "csv_index", F.col("label").cast("int").alias("label"), "score")


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of the feature table with a model fitted on the training patients."""
    raw = observations(spark, folder)
    feats = model_inputs(raw)
    frames = _split_frames(raw, split.three_way_split(raw))
    pw = positive_weight_of(frames["train"])
    model = models.fit_trees(prepared(frames["train"], feats, pw), feats, models.PRESETS["gbm_a"])
    return models.positive_probability(model, clean.zero_fill(raw, feats)).select(*ICU.id_cols, "score")


def top_features(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most important inputs of a tree model fitted on the training patients."""
    raw = observations(spark, folder)
    feats = model_inputs(raw)
    frames = _split_frames(raw, split.three_way_split(raw))
    pw = positive_weight_of(frames["train"])
    model = models.fit_trees(prepared(frames["train"], feats, pw), feats, models.PRESETS["gbm_a"])
    return models.feature_importances(model, feats, k)


def select_and_test(spark: SparkSession, folder: str, presets: dict = models.PRESETS) -> DataFrame:
    """Compact features; each member fitted on train; the best by validation AP
    gets its F1 threshold from validation and is reported on test."""
    table = featuring.compact_features_frame(observations(spark, folder))
    assignment = split.cutpoint_split(table)
    feats = [c for c in table.columns if c not in ICU.non_features]
    frames = _split_frames(table, assignment)
    pw = positive_weight_of(frames["train"])
    frames = {s: prepared(d, feats, pw) for s, d in frames.items()}
    fitted = models.fit_members(frames["train"], feats, presets)
    scores = cut_lineage(_score_members(fitted, {"validation": frames["validation"], "test": frames["test"]}, feats))
    val = scores.where(F.col("split") == "validation")
    best = metrics.best_model(val.withColumn("run_id", F.lit("select")), order=list(presets)).first()["model_name"]
    th = metrics.best_threshold(val.where(F.col("model_name") == best), ["model_name"])
    test = scores.where((F.col("split") == "test") & (F.col("model_name") == best))
    rep = evaluate_scores(test, ["model_name"], th.select("model_name", "threshold"))
    clin = metrics.clinical_metrics(test.withColumn("g", F.lit(1)), ["g"],
                                    th.first()["threshold"]).drop("g", "auroc", "average_precision")
    return rep.crossJoin(F.broadcast(clin.withColumnRenamed("f1", "clinical_f1")
                                     .withColumnRenamed("specificity", "clinical_specificity")))


def sequence_ensemble(spark: SparkSession, folder: str, trials: int = 15) -> DataFrame:
    """Sequence model, tuned trees and fixed trees on the last step of each
    history; blended 0.40 / 0.35 / 0.25; thresholds from validation; per-model
    test comparison with the quality gate (ensemble AUROC >= 0.75)."""
    seqs = cut_lineage(featuring.sequence_dataset_frame(observations(spark, folder), FIT_PATIENTS))
    frames, _ = _sequence_frames(seqs)
    width = seqs.select(F.size(F.element_at("seq", -1))).first()[0]
    names = [f"f{i}" for i in range(width)]
    last = {s: d.withColumns({n: F.element_at(F.element_at("seq", -1), i + 1) for i, n in enumerate(names)}
                             | {ICU.label: F.col("label")}) for s, d in frames.items()}
    cands = {f"trial_{i:02d}": p for i, p in enumerate(models.sample_presets(trials, space=models.SEARCH_SPACE))}
    fitted = models.fit_members(last["train"], names, cands | {"fixed_trees": models.PRESETS["gbm_b"]})
    searched = _score_members({n: fitted[n] for n in cands}, {"validation": last["validation"]}, names)
    best = metrics.curve_metrics(searched, ["model_name"]).orderBy(F.col("average_precision").desc(),
                                                                   "model_name").first()["model_name"]
    seq_model, _ = fit_sequence_model(frames["train"], frames["validation"])
    judged = {s: last[s] for s in ("validation", "test")}
    trees = _score_members({"tuned_trees": fitted[best], "fixed_trees": fitted["fixed_trees"]}, judged, names)
    for s in judged:
        own = recurrent.add_sequence_scores({"score": seq_model}, frames[s]).withColumns(
            {"model_name": F.lit("seq_model"), "split": F.lit(s)})
        trees = trees.unionByName(own.select(*trees.columns))
    scores = cut_lineage(trees.withColumn("label", F.col("label").cast("int")))
    allm = scores.unionByName(blend(scores, SEQUENCE_BLEND).select(*scores.columns))
    th = metrics.best_threshold(allm.where(F.col("split") == "validation"), ["model_name"]).select(
        "model_name", "threshold")
    rep = evaluate_scores(allm.where(F.col("split") == "test"), ["model_name"], th)
    gate = rep.where(F.col("model_name") == "ensemble").select(F.col("auroc").alias("_a"))
    return rep.crossJoin(F.broadcast(gate)).withColumn("passed_gate", F.col("_a") >= 0.75).drop("_a")


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a bundle on the raw observation rows, load it back, align
    the test patients' rows to its feature list and score them, and report
    metrics at the stored threshold.  The stored scaler is applied to the
    aligned rows, as it was before fitting.
    """
    work = stores.job_folder(spark, "evaluate_saved_model")
    raw = observations(spark, folder)
    _splits_for(spark, raw, work)
    rows = spark.read.parquet(os.path.join(work, "splits"))
    train_ensemble_frame(rows, os.path.join(work, "bundle"))
    return saved_model_report(spark, os.path.join(work, "bundle"), os.path.join(work, "splits"))


def saved_model_report(spark: SparkSession, bundle_dir: str, splits_dir: str) -> DataFrame:
    """Metrics of a saved bundle's blended scores on the written test split."""
    fitted, manifest = models.load_bundle(spark, bundle_dir)
    test = stores.read_split(spark, splits_dir, "test")
    aligned = clean.apply_scaler(align(test, manifest["features"]), manifest["scaler"])
    scores = _score_members(fitted, {"test": aligned}, manifest["features"])
    ens = blend(scores, manifest["weights"]).drop("split")
    return evaluate_scores(ens, ["model_name"], manifest["threshold"])


def align(df: DataFrame, feats: list[str]) -> DataFrame:
    """The model's inputs in order: absent features as 0, extras dropped, gaps as 0."""
    return features.align_to(df, feats)


def demo_bundle(spark: SparkSession, folder: str, work: str,
                preset: models.TreePreset = models.PRESETS["gbm_a"]) -> str:
    """Fit the 14-input demo model on the training patients' latest-hour rows and save it."""
    raw = observations(spark, folder)
    frames = _split_frames(raw, split.group_split(raw).withColumn("split", F.when(
        F.col("split") == "test", "validation").otherwise("train")))
    feats = [c for c in DEMO_FEATURES if c in raw.columns]
    pw = positive_weight_of(frames["train"])
    model = models.fit_trees(prepared(frames["train"], feats, pw), feats, preset)
    path = os.path.join(work, "demo_bundle")
    models.save_bundle(path, {"demo": model}, {"features": feats, "threshold": 0.5, "weights": {"demo": 1.0}})
    return path
