"""A recurrent network with attention over feature histories, trained over the cluster.

A gated recurrent unit reads the steps of a history from the oldest to the
newest, attention weighs its states, and a logistic output gives the
probability.  Each training step takes one slice of the training rows: every
task sums the gradients of its rows, the sums are added up, and the weights
move on from where they were, from step to step and epoch to epoch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import checkpoint_dir

HIDDEN = 24
ATTENTION = 12
SLICES = 8
"""Training steps per epoch; each takes the rows of one slice."""

RATE = 0.01
PENALTY = 1e-4

Weights = dict[str, np.ndarray]


@dataclass
class SequenceModel:
    """Weights with the mean and deviation that inputs are scaled by."""

    weights: Weights
    mean: np.ndarray
    deviation: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Standardised inputs; padded steps (all 0) stay 0."""
        return np.where(x.any(axis=2, keepdims=True), (x - self.mean) / self.deviation, 0.0)


def start_weights(width: int, seed: int = 42) -> Weights:
    rng = np.random.default_rng(seed)

    def matrix(*shape):
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

    return {"inputs": matrix(width, 3 * HIDDEN), "states": matrix(HIDDEN, 3 * HIDDEN), "bias": np.zeros(3 * HIDDEN),
            "attend": matrix(HIDDEN, ATTENTION), "focus": matrix(ATTENTION), "out": matrix(HIDDEN), "offset": np.zeros(1)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def forward(w: Weights, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Margins of the histories ``x`` (rows, steps, features) and what the gradients need."""
    rows, steps, _ = x.shape
    h, u = np.zeros((rows, HIDDEN)), HIDDEN
    given = x @ w["inputs"] + w["bias"]
    states, gates = [h], []
    for t in range(steps):
        past = h @ w["states"]
        keep, reset = np.split(_sigmoid(given[:, t, :2 * u] + past[:, :2 * u]), 2, axis=1)
        fresh = np.tanh(given[:, t, 2 * u:] + reset * past[:, 2 * u:])
        h = keep * h + (1 - keep) * fresh
        states.append(h)
        gates.append((keep, reset, fresh, past[:, 2 * u:]))
    all_states = np.stack(states[1:], axis=1)
    looked = np.tanh(all_states @ w["attend"])
    score = looked @ w["focus"]
    share = np.exp(score - score.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    pooled = (share[:, :, None] * all_states).sum(axis=1)
    return pooled @ w["out"] + w["offset"], (states, gates, all_states, looked, share, pooled)


def gradients(w: Weights, x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[Weights, float]:
    """Summed gradients of the weighted logistic loss, and the loss."""
    margin, (states, gates, all_states, looked, share, pooled) = forward(w, x)
    loss = float((weight * (np.logaddexp(0, margin) - label * margin)).sum())
    off = weight * (_sigmoid(margin) - label)
    g = {"out": pooled.T @ off, "offset": np.array([off.sum()])}
    d_pooled = off[:, None] * w["out"]
    d_share = (all_states * d_pooled[:, None]).sum(axis=2)
    d_score = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
    g["focus"] = np.einsum("nta,nt->a", looked, d_score)
    d_looked = d_score[:, :, None] * w["focus"] * (1 - looked ** 2)
    g["attend"] = np.einsum("nth,nta->ha", all_states, d_looked)
    d_states = share[:, :, None] * d_pooled[:, None] + d_looked @ w["attend"].T
    d_given = np.zeros((*x.shape[:2], 3 * HIDDEN))
    g["states"] = np.zeros_like(w["states"])
    d_next = np.zeros_like(states[0])
    for t in range(x.shape[1] - 1, -1, -1):
        keep, reset, fresh, past = gates[t]
        d = d_states[:, t] + d_next
        d_fresh = d * (1 - keep) * (1 - fresh ** 2)
        d_gates = np.hstack([d * (states[t] - fresh) * keep * (1 - keep), d_fresh * past * reset * (1 - reset)])
        d_past = np.hstack([d_gates, d_fresh * reset])
        d_given[:, t] = np.hstack([d_gates, d_fresh])
        g["states"] += states[t].T @ d_past
        d_next = d * keep + d_past @ w["states"].T
    g["inputs"] = np.einsum("ntd,ntk->dk", x, d_given)
    g["bias"] = d_given.sum(axis=(0, 1))
    return g, loss


def _histories(column: pd.Series) -> np.ndarray:
    return np.stack([np.stack(steps) for steps in column]) if len(column) else np.zeros((0, 1, 1))


def _sliced(train: DataFrame, seq: str) -> DataFrame:
    """The training rows as arrays of numbers, in a table parted by slice.

    They are dealt out evenly first, so that all cores share the rows of every slice.
    """
    path = f"{checkpoint_dir(train.sparkSession).rstrip('/')}/histories-{uuid.uuid4().hex}"
    flat = train.select(F.flatten(F.transform(seq, lambda v: v.cast("array<float>"))).alias("x"),
                        F.size(seq).alias("steps"), F.col("label").cast("double"), F.col("weight").cast("double"))
    dealt = flat.repartition(train.sparkSession.sparkContext.defaultParallelism)
    dealt.withColumn("slice", F.pmod(F.xxhash64("x", "label"), F.lit(SLICES))).write.partitionBy("slice").parquet(path)
    return train.sparkSession.read.parquet(path)


def _summed(rows: DataFrame, model: SequenceModel) -> tuple[Weights, float]:
    """Gradients of a slice per unit of weight, and its mean loss; each task sends one sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, loss, mass = None, 0.0, 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            x = model.scaled(x.reshape(batch.num_rows, batch["steps"][0].as_py(), -1))
            weight = batch["weight"].to_numpy()
            g, more = gradients(model.weights, x, batch["label"].to_numpy(), weight)
            total = g if total is None else {k: total[k] + v for k, v in g.items()}
            loss, mass = loss + more, mass + float(weight.sum())
        if total is not None:
            flat = np.concatenate([total[k].ravel() for k in model.weights])
            yield pa.RecordBatch.from_pydict({"sums": [flat.tobytes()], "loss": [loss], "mass": [mass]})

    parts = rows.mapInArrow(run, "sums binary, loss double, mass double").collect()
    mass = max(sum(p["mass"] for p in parts), 1e-12)
    flat = sum((np.frombuffer(p["sums"]) for p in parts), np.zeros(sum(v.size for v in model.weights.values()))) / mass
    out, at = {}, 0
    for k, v in model.weights.items():
        out[k] = flat[at:at + v.size].reshape(v.shape)
        at += v.size
    return out, sum(p["loss"] for p in parts) / mass


def train_epochs(train: DataFrame, epochs: int = 10, seq: str = "seq", seed: int = 42) -> list[SequenceModel]:
    """The model after each epoch; ``train`` has the histories, ``label`` and ``weight``."""
    newest = F.element_at(seq, -1)
    width = train.select(F.size(newest)).first()[0]
    stats = train.agg(*[f(F.element_at(newest, i + 1)) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    mean, deviation = np.array(stats[:width], float), np.array(stats[width:], float)
    model = SequenceModel(start_weights(width, seed), mean, np.where(deviation > 0, deviation, 1.0))
    rows = _sliced(train, seq)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    out, step = [], 0
    for _ in range(epochs):
        for part in range(SLICES):
            g, _ = _summed(rows.where(F.col("slice") == part), model)
            step += 1
            moved = {}
            for k, v in model.weights.items():
                grad = g[k] + PENALTY * v
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.99 * second[k] + 0.01 * grad ** 2
                size = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
                moved[k] = v - RATE * first[k] / (1 - 0.9 ** step) / size
            model = SequenceModel(moved, model.mean, model.deviation)
        out.append(model)
    return out


def add_sequence_scores(models: dict[str, SequenceModel], df: DataFrame, seq: str = "seq") -> DataFrame:
    """Add one column per model with the probability of class 1, all in one pass."""
    @F.pandas_udf("array<double>")
    def scored(histories: pd.Series) -> pd.Series:
        x = _histories(histories).astype(np.float64)
        return pd.Series(list(np.column_stack([_sigmoid(forward(m.weights, m.scaled(x))[0]) for m in models.values()])))

    out = df.withColumn("_scores", scored(F.col(seq)))
    return out.withColumns({m: F.col("_scores")[i] for i, m in enumerate(models)}).drop("_scores")
