"""Models: scores are probabilities, beat chance on held-out patients, and survive a save/load."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wardwatch.operators import clean, metrics, models, profile, split
from wardwatch.plans import splitting, training
from wardwatch.sources.tables import observations


@pytest.fixture(scope="module")
def data(spark, sf001):
    raw = observations(spark, sf001)
    feats = profile.numeric_inputs(raw)
    a = split.three_way_split(raw)
    rows = raw.join(a.select("Patient_ID", "split"), "Patient_ID")
    pw = split.class_weights(rows.where("split = 'train'")).first()["positive_weight"]
    prepared = models.training_rows(clean.zero_fill(rows, feats), "SepsisLabel", pw)
    return prepared, feats


def test_fit_score_save_load(spark, data):
    prepared, feats = data
    train = prepared.where("split = 'train'")
    test = prepared.where("split = 'test'")
    m = models.fit_trees(train, feats, models.quick(models.PRESETS["gbm_a"], trees=10, depth=4))
    scored = models.positive_probability(m, test).select("Patient_ID", "ICULOS", "csv_index", "score",
                                                         F.col("SepsisLabel").alias("label"))
    stats = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    auc = metrics.curve_metrics(scored.withColumn("g", F.lit(1)), ["g"]).first()["auroc"]
    assert auc > 0.5
    path = tempfile.mkdtemp(prefix="bundle-")
    models.save_bundle(path, {"m": m}, {"features": feats, "threshold": 0.4})
    loaded, manifest = models.load_bundle(spark, path)
    assert manifest["features"] == feats and manifest["threshold"] == 0.4
    again = models.positive_probability(loaded["m"], test).select("csv_index", "score")
    a = {r[0]: r[1] for r in scored.select("csv_index", "score").collect()}
    b = {r[0]: r[1] for r in again.collect()}
    assert a == b


def test_top_features(spark, data):
    prepared, feats = data
    m = models.fit_trees(prepared.where("split = 'train'"), feats,
                         models.quick(models.PRESETS["gbm_c"], trees=5, depth=3))
    top = models.feature_importances(m, feats, 10).collect()
    assert len(top) == 10 and [r["rank"] for r in top] == list(range(1, 11))
    imps = [r["importance"] for r in top]
    assert imps == sorted(imps, reverse=True)


def test_saved_bundle_repeats_the_test_metrics_of_its_training(spark, sf001, tmp_path):
    splits, bundle = str(tmp_path / "splits"), str(tmp_path / "bundle")
    splitting.patient_split_job(spark, observations(spark, sf001), splits)
    small = {n: models.quick(p, trees=2, depth=3) for n, p in models.PRESETS.items()}
    report = training.train_ensemble_frame(spark.read.parquet(splits), bundle, small)
    trained = report.where("model_name = 'ensemble' and split = 'test'").first()
    again = training.saved_model_report(spark, bundle, splits).first()
    for name in ("auroc", "average_precision", "recall", "specificity"):
        assert again[name] == pytest.approx(trained[name])


def test_sequence_model_scores_patients_it_was_not_fitted_on(spark, sf001, monkeypatch):
    monkeypatch.setattr(training, "FIT_PATIENTS", 200)
    scored = training.sequence_score(spark, sf001, epochs=1)
    assert scored.count() == observations(spark, sf001).count()


@pytest.mark.parametrize("job, fits", [
    (training.batch_score, 1), (training.top_features, 1), (training.select_and_test, 3),
    (training.train_ensemble, 3), (training.full_training_run, 3), (training.evaluate_saved_model, 3),
    (training.tune_hyperparameters, 15), (training.sequence_ensemble, 15)])
def test_jobs_fit_full_models(spark, data_root, monkeypatch, job, fits):
    class Asked(Exception):
        pass

    def fit_members(train, features, presets, finished_dir=None):
        raise Asked(list(presets.values()))

    monkeypatch.setattr(models, "fit_members", fit_members)
    monkeypatch.setattr(training, "fit_sequence_model", lambda *args, **options: (None, []))
    with pytest.raises(Asked) as asked:
        job(spark, os.path.join(data_root, "sf0.001"))
    presets = asked.value.args[0]
    if job is training.sequence_ensemble:  # the fixed member is fitted in the same passes
        assert presets.pop() == models.PRESETS["gbm_b"]
    assert len(presets) == fits
    if fits == 15:
        assert presets == models.sample_presets(15, space=models.SEARCH_SPACE)
    else:
        assert all(p in models.PRESETS.values() and (p.trees, p.depth) == (300, 8) for p in presets)


def test_histories_are_split_without_being_sorted(spark):
    seqs = spark.range(40).selectExpr("id AS Patient_ID", "1L AS ICULOS", "id AS csv_index", "cast(id % 2 as int) AS label",
                                      "array(array(cast(id as double))) AS seq")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frames, weight = training._sequence_frames(seqs)
        plan = frames["train"]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert weight == 1.0 and sum(f.count() for f in frames.values()) == 40
