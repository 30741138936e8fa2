"""The sequence model: gradients against finite differences, and histories whose order matters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardwatch.operators import recurrent


def test_gradients():
    rng = np.random.default_rng(0)
    x, label, weight = rng.normal(size=(5, 4, 3)), np.array([0, 1, 1, 0, 1.0]), np.array([1, 2, 1, 1, 3.0])
    w = recurrent.start_weights(3)
    g, _ = recurrent.gradients(w, x, label, weight)
    for name, values in w.items():
        for _ in range(5):
            at = tuple(rng.integers(0, s) for s in values.shape)
            losses = []
            for step in (1e-5, -1e-5):
                moved = {k: v.copy() for k, v in w.items()}
                moved[name][at] += step
                losses.append(recurrent.gradients(moved, x, label, weight)[1])
            assert g[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_order_within_a_history_decides(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):  # made-up histories: the label tells whether the peak comes after the dip
        steps = rng.normal(0, 0.1, (6, 2))
        first, second = sorted(rng.choice(6, 2, replace=False))
        label = i % 2
        steps[first, 0], steps[second, 0] = (-2, 2) if label else (2, -2)
        rows.append((steps.tolist(), float(label), 1.0))
    data = spark.createDataFrame(rows, "seq array<array<double>>, label double, weight double").repartition(2)
    model = recurrent.train_epochs(data, 12)[-1]
    scored = recurrent.add_sequence_scores({"score": model, "same": model}, data)
    assert scored.where((F.col("score") >= 0.5) == (F.col("label") == 1)).count() > 540
    turned = recurrent.add_sequence_scores({"score": model}, data.withColumn("seq", F.reverse("seq")))
    assert turned.where((F.col("score") >= 0.5) == (F.col("label") == 1)).count() < 60
    assert scored.where("score = same").count() == 600


def test_every_core_has_rows_of_a_training_step(spark):
    rows = spark.range(4000, numPartitions=1).selectExpr(
        "array(array(cast(id as double), 1D)) AS seq", "id % 2 AS label", "1D AS weight")
    files = recurrent._sliced(rows, "seq").select("slice", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("slice").count().agg(F.min("count")).first()[0] == spark.sparkContext.defaultParallelism
