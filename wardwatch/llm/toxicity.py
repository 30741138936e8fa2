"""Score texts for toxicity with a small recurrent network over overlapping windows.

Every word enters as word and character evidence: how much more often the
word, and its first four and six characters, stand in toxic than in other
training texts.  A gated recurrent network reads each window in both
directions, attention pools its states, and the text's score follows its most
suspicious window.  Windows cover the whole text and overlap by half.  The
network is trained in numpy on a bounded sample; the evidence is counted over
all training rows, in tables of fixed size.

Defined results: a text without words (null, empty) scores 0; without both
toxic and other training texts every text does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.textbytes import (BYTE_CODES, LOWER, blocks, byte_view, mix, prefix_sums, rows_of, span_hash,
                                     table_path, word_spans)

WINDOW = 32
STRIDE = 16
STATES = 8
TABLE_BITS = 17
VIEWS = (0, 4, 6)
"""Characters of a word that are looked at: all, the first four, the first six."""

TRAINING_ROWS = 4000
"""Texts the network is trained on at most, half of them toxic where there are as many."""

LABELLED_ROWS = 100_000
"""Labels that are learned from at most, chosen by a hash of doc_id; their ids take about 2 MB."""

PRIOR_TEXTS = 10.0
"""Texts of average toxicity added to every word's counts."""

LETTERS = BYTE_CODES[LOWER].copy()
LETTERS[[ord(c) for c in ".,;:!?\"'()"]] = 0


def word_views(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of each word, one column per view, and the index of each text's first word."""
    data, off = byte_view(texts)
    starts, ends, first = word_spans(data, off)
    sums = prefix_sums(data, LETTERS)
    slots = []
    for view, size in enumerate(VIEWS):
        stop = np.minimum(ends, starts + size) if size else ends
        # punctuation counts for nothing, so a word and the word with a comma share a slot
        value = span_hash(sums, starts, stop) if size else mix(span_hash(sums, starts, stop - _marks(data, starts, ends)))
        slots.append((mix(value + np.uint64(view)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
    return np.stack(slots, 1), first


def _marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One for words that end in a punctuation mark."""
    return ((LETTERS[data[ends - 1]] == 0) & (ends - starts > 1)).astype(np.int64)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of every window."""
    words = np.diff(first)
    count = np.where(words > 0, np.maximum(1, -(-(words - (WINDOW - STRIDE)) // STRIDE)), 0)
    text = np.repeat(np.arange(len(words)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    begin = first[text] + place * STRIDE
    return text, begin, np.minimum(WINDOW, first[text + 1] - begin)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WindowNetwork:
    """Gated recurrent network in both directions with attention pooling, and its gradients."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        h, f = STATES, len(VIEWS)
        self.p = {}
        for d in "fb":
            self.p |= {f"x{d}": rng.normal(0, 0.3, (f, 3 * h)), f"h{d}": rng.normal(0, 0.2, (h, 3 * h)),
                       f"c{d}": np.zeros(3 * h)}
        self.p |= {"look": rng.normal(0, 0.3, 2 * h), "out": rng.normal(0, 0.3, 2 * h), "bias": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, x: np.ndarray, live: np.ndarray, d: str, trace: list | None) -> np.ndarray:
        """States after each step of one direction; a step beyond the window's end changes nothing."""
        h = STATES
        wx, wh, c = (self.p[k + d] for k in "xhc")
        state = np.zeros((x.shape[1], h), np.float32)
        states = np.empty((len(x), x.shape[1], h), np.float32)
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            given, kept = x[t] @ wx + c, state @ wh
            gates = _sigmoid(given[:, :2 * h] + kept[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            fresh = np.tanh(given[:, 2 * h:] + reset * kept[:, 2 * h:])
            new = np.where(live[t][:, None], fresh + update * (state - fresh), state)
            if trace is not None:
                trace.append((t, state, update, reset, fresh, kept[:, 2 * h:]))
            states[t] = state = new
        return states

    def _pool(self, x, live, traces=(None, None)):
        both = np.concatenate([self._read(x, live, d, t) for d, t in zip("fb", traces)], axis=2)
        weight = np.where(live, both @ self.p["look"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, both)
        return both, weight, pooled, pooled @ self.p["out"] + self.p["bias"]

    def logits(self, x: np.ndarray, live: np.ndarray) -> np.ndarray:
        """Logit of every window; ``x`` is (steps, windows, views)."""
        return self._pool(x, live)[3]

    def gradients(self, x: np.ndarray, live: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        traces: tuple[list, list] = ([], [])
        both, weight, pooled, logit = self._pool(x, live, traces)
        pull = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        grad = {"out": pooled.T @ pull, "bias": pull.sum(keepdims=True)}
        d_pooled = pull[:, None] * self.p["out"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, both)
        d_look = weight * (d_weight - (weight * d_weight).sum(0))
        grad["look"] = np.einsum("tn,tnh->h", d_look, both)
        d_both = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        h = STATES
        for i, d in enumerate("fb"):
            wh = self.p["h" + d]
            gx, gh, gc = (np.zeros_like(self.p[k + d]) for k in "xhc")
            back = np.zeros((x.shape[1], h), np.float32)
            for t, state, update, reset, fresh, kept in reversed(traces[i]):
                back = back + d_both[t, :, i * h:(i + 1) * h]
                here = np.where(live[t][:, None], back, 0)
                d_fresh = here * (1 - update) * (1 - fresh * fresh)
                d_gates = np.concatenate([here * (state - fresh) * update * (1 - update),
                                          d_fresh * kept * reset * (1 - reset)], axis=1)
                d_kept = np.concatenate([d_gates, d_fresh * reset], axis=1)
                d_given = np.concatenate([d_gates, d_fresh], axis=1)
                gx += x[t].T @ d_given
                gh += state.T @ d_kept
                gc += d_given.sum(0)
                back = back - here + here * update + d_kept @ wh.T
            grad |= {"x" + d: gx, "h" + d: gh, "c" + d: gc}
        return grad

    def train(self, x: np.ndarray, live: np.ndarray, label: np.ndarray, steps: int = 250, batch: int = 512) -> None:
        """Adam over seeded batches of windows."""
        rng = np.random.default_rng(11)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            at = rng.integers(0, len(label), min(batch, len(label)))
            for k, g in self.gradients(x[:, at], live[:, at], label[at]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.p[k] -= 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)


@dataclass
class ToxicityModel:
    """Evidence tables (one per view), the network, and the text-level calibration."""

    evidence: np.ndarray
    network: WindowNetwork
    scale: float = 1.0
    shift: float = 0.0

    def inputs(self, slots: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = np.stack([self.evidence[v][slots[:, v]] for v in range(len(VIEWS))], 1)
        step = np.arange(WINDOW)[:, None]
        live = step < size
        return words[np.minimum(begin + step, len(words) - 1)], live

    def text_logits(self, texts: pa.Array) -> np.ndarray:
        """Logit of each text's most suspicious window; minus infinity without words."""
        slots, first = word_views(texts)
        text, begin, size = _windows(first)
        top = np.full(len(texts), -np.inf)
        for i in range(0, len(text), 8192):
            part = slice(i, i + 8192)
            np.maximum.at(top, text[part], self.network.logits(*self.inputs(slots, begin[part], size[part])))
        return top

    def scores(self, texts: pa.Array) -> np.ndarray:
        logit = self.text_logits(texts)
        return np.where(np.isneginf(logit), 0, _sigmoid(self.scale * np.maximum(logit, -1e3) + self.shift))


def _text_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per table slot of the texts that contain it, by label, summed within the task."""
    seen = np.zeros((2, len(VIEWS) << TABLE_BITS), np.int64)
    for batch in batches:
        for part in blocks(batch):
            slots, first = word_views(part["text"])
            row, toxic = rows_of(first), part["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            for v in range(len(VIEWS)):
                key = np.unique((row << TABLE_BITS) + slots[:, v])
                np.add.at(seen, (toxic[key >> TABLE_BITS], (v << TABLE_BITS) + (key & ((1 << TABLE_BITS) - 1))), 1)
    full = np.flatnonzero(seen.any(0))
    yield pa.RecordBatch.from_pydict({"slot": pa.array(full), "clean": pa.array(seen[0][full]),
                                      "toxic": pa.array(seen[1][full])})


def fit_toxicity(rows: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """Fit on ``doc_id, text, toxic`` (0 or 1; rows with a null are not used)."""
    rows = rows.where("text is not null and toxic is not null").selectExpr("doc_id", "text", "cast(toxic as int) as toxic")
    totals = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return None
    table = rows.select("text", "toxic").mapInArrow(_text_slots, "slot long, clean long, toxic long").groupBy("slot").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    share = totals[1] / (totals[0] + totals[1])
    clean, toxic = np.zeros((2, len(VIEWS) << TABLE_BITS))
    clean[table["slot"].to_numpy()], toxic[table["slot"].to_numpy()] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    odds = np.log((toxic + PRIOR_TEXTS * share) / (clean + PRIOR_TEXTS * (1 - share))) - np.log(share / (1 - share))
    model = ToxicityModel(odds.reshape(len(VIEWS), -1).astype(np.float32) / 3, WindowNetwork())

    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = pa.concat_tables([rows.where(F.col("toxic") == k).select("doc_id", F.expr("text"), "toxic").orderBy(*order)
                               .limit(training_rows // 2).toArrow() for k in (0, 1)]).combine_chunks()
    texts, label = sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    slots, first = word_views(texts)
    text, begin, size = _windows(first)
    x, live = model.inputs(slots, begin, size)
    # only a toxic text's most telling window is known to be toxic; all windows of the others are clean
    telling = np.where(live, x[:, :, :2].max(2), -9).max(0)
    ranked = np.lexsort((-telling, text))
    lead = ranked[np.flatnonzero(np.r_[True, text[ranked][1:] != text[ranked][:-1]])]
    clean_windows = np.flatnonzero(label[text] == 0)
    more = np.random.default_rng(5).choice(clean_windows, min(len(clean_windows), len(lead)), replace=False)
    chosen = np.concatenate([lead, more])
    model.network.train(x[:, chosen], live[:, chosen], label[text[chosen]].astype(np.float32))
    del x, live
    logit = np.maximum(model.text_logits(texts), -30)
    for _ in range(300):  # logistic calibration of the highest window logit
        error = _sigmoid(model.scale * logit + model.shift) - label
        model.scale -= 0.05 * float((error * logit).mean())
        model.shift -= 0.3 * float(error.mean())
    return model


def score_texts(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                score = model.scores(part["text"]) if model else np.zeros(len(part))
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": pa.array(score.astype(np.float64)),
                                                  "predicted": pa.array((score >= 0.5).astype(np.int32))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, predicted int")


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, told apart by a checksum of the id, is never learned from."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out & F.col("toxic").isNotNull()).select(
        "doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    model = fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
