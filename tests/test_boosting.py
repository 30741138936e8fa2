"""Boosted trees against exhaustive searches, and the two layouts against each other."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardwatch.operators import boosting, models
from wardwatch.operators.boosting import Bins, Growth, TreePreset


def sample(n=300, width=4, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.integers(-2, 5, (n, width)) * (rng.random((n, width)) < 0.6)
    label = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(0, 1, n) > 1).astype(float)
    return x.astype(float), label, rng.integers(1, 4, n).astype(float)


def bins_of(x):
    return Bins(tuple(np.unique([*np.unique(c), np.nextafter(0.0, -1.0), 0.0]) for c in x.T))


def exhaustive(x, g, h, min_rows):
    """Gain, feature and threshold of the best split, by trying every value of every feature."""
    best = (-np.inf, None, None)
    for f in range(x.shape[1]):
        for t in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= t
            if min(left.sum(), (~left).sum()) < min_rows:
                continue
            parts = [g[s].sum() ** 2 / (h[s].sum() + boosting.L2) for s in (left, ~left, slice(None))]
            best = max(best, (parts[0] + parts[1] - parts[2], -f, -t))
    return best[0]


@pytest.mark.parametrize("min_rows", [1, 40])
def test_best_split_equals_an_exhaustive_search(min_rows):
    x, label, weight = sample()
    bins = bins_of(x)
    coded = np.column_stack([np.searchsorted(e, c) for e, c in zip(bins.edges, x.T)]).astype(np.uint8)
    g, h = boosting.derivatives(np.zeros(len(x)), label, weight)
    slot = np.arange(len(x)) % 3 - 1  # two nodes, and rows that belong to none
    sums = boosting.histograms(boosting.uncommon(coded, bins), slot, g, h, 2, bins)
    found = boosting.best_splits(sums, bins, np.ones(4, bool), min_rows)
    for node in (0, 1):
        rows = slot == node
        gain, feature, cut, gl, hl, nl, gt, ht, n = found[node]
        assert gain == pytest.approx(exhaustive(x[rows], g[rows], h[rows], min_rows))
        left = x[rows][:, int(feature)] <= bins.edges[int(feature)][int(cut)]
        assert (nl, n) == (left.sum(), rows.sum())
        assert (gl, hl, gt, ht) == pytest.approx((g[rows][left].sum(), h[rows][left].sum(), g[rows].sum(), h[rows].sum()))


def test_leaf_limit_keeps_the_splits_of_a_leaf_by_leaf_search():
    x, label, weight = sample(800, 5, 2)
    bins = bins_of(x)
    coded = np.column_stack([np.searchsorted(e, c) for e, c in zip(bins.edges, x.T)]).astype(np.uint8)
    g, h = boosting.derivatives(np.zeros(len(x)), label, weight)
    cells = boosting.uncommon(coded, bins)

    def split_of(rows):
        sums = boosting.histograms(cells, np.where(rows, 0, -1), g, h, 1, bins)
        return boosting.best_splits(sums, bins, np.ones(5, bool), 5)[0]

    for leaves in (2, 5, 9, 14):
        preset = TreePreset(trees=1, depth=6, subsample=1.0, min_rows=5, leaves=leaves, rate=1.0)
        tree = next(boosting.grow_here(preset, bins, 0.0, coded, label, weight, np.arange(len(x))))
        parts = [(np.ones(len(x), bool), 0)]  # always split the leaf of the largest gain
        while len(parts) < leaves:
            gains = [split_of(r)[0] if d < 6 and r.sum() >= 10 else -np.inf for r, d in parts]
            rows, depth = parts.pop(int(np.argmax(gains)))
            _, f, b, *_ = split_of(rows)
            left = coded[:, int(f)] <= b
            parts += [(rows & left, depth + 1), (rows & ~left, depth + 1)]
        got = tree.leaves_of(x)
        assert {tuple(np.flatnonzero(r)) for r, _ in parts} == {tuple(np.flatnonzero(got == v)) for v in np.unique(got)}


def test_growth_in_one_task_reads_only_the_smaller_children(monkeypatch):
    x, label, weight = sample(900, 5, 3)
    x[:, 4] *= np.arange(900) % 9 == 0  # mostly 0
    bins = bins_of(x)
    coded = np.column_stack([np.searchsorted(e, c) for e, c in zip(bins.edges, x.T)]).astype(np.uint8)
    read, per_level = [], boosting.histograms

    def noted(cells, slot, *rest):
        read.append((slot >= 0).sum())
        return per_level(cells, slot, *rest)

    monkeypatch.setattr(boosting, "histograms", noted)
    preset = TreePreset(trees=4, depth=3, subsample=1.0)
    at_once = list(boosting.grow_here(preset, bins, 0.0, coded, label, weight, np.arange(900)))
    read.clear()
    monkeypatch.setattr(boosting, "FEW_ROWS", 0)  # as in large tables
    by_node = list(boosting.grow_here(preset, bins, 0.0, coded, label, weight, np.arange(900)))
    assert max(read) == 900 and sum(r > 450 for r in read) == 4  # all rows are read for the roots only
    for a, b in zip(at_once, by_node, strict=True):
        assert a.feature.tolist() == b.feature.tolist() and a.threshold.tolist() == b.threshold.tolist()
        assert a.value == pytest.approx(b.value) and a.cover.tolist() == b.cover.tolist()


def test_filled_gaps_of_scaled_inputs_have_a_bin_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(boosting, "FEW_ROWS", 1000)
    rng = np.random.default_rng(1)
    known = rng.random(6000) < 0.1
    x = (np.where(known, rng.normal(5, 1, 6000), 0.0) - 0.5) / 1.5  # a gap is -1/3 after scaling
    df = spark.createDataFrame([(float(v), float(i % 2)) for i, v in enumerate(x)], "a double, b double").repartition(3)
    bins = boosting.fit_bins(df, ["a", "b"])
    sizes = np.bincount(np.searchsorted(bins.edges[0], x))
    assert sizes[bins.usual[0]] == (~known).sum() and bins.common[0] == x[~known][0]
    assert len(sizes) > 55 and np.delete(sizes, bins.usual[0]).max() <= 12  # the others are dealt evenly
    assert {float(np.searchsorted(bins.edges[1], v)) for v in (0.0, 1.0)} == {1.0, 2.0}


def test_tally_beyond_its_limit_keeps_frequent_values(monkeypatch):
    monkeypatch.setattr(boosting, "TALLIED", 50)
    values = np.r_[np.arange(1000.0), np.full(400, 333.0)]
    found, counts = boosting.tally(values, np.ones(len(values), np.int64))
    assert len(found) <= 50 and counts.sum() == 1400
    assert found[counts.argmax()] == 333.0 and 401 <= counts.max() <= 430


def test_empty_growth_is_one_leaf():
    tree, place = Growth(TreePreset(), 0, bins_of(np.zeros((3, 2)))).finish()
    assert len(tree.value) == 1 and place.tolist() == [0]


@pytest.fixture(scope="module")
def train(spark):
    x, label, weight = sample(600, 4, 5)
    rows = [(*map(float, r), float(y), float(w)) for r, y, w in zip(x, label, weight)]
    return spark.createDataFrame(rows, "a double, b double, c double, d double, label double, weight double").repartition(3)


def test_training_rows_are_computed_once(spark, train):
    seen = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    models.fit_trees(train.mapInArrow(noted, train.schema), ["a", "b"], TreePreset(trees=2, depth=2))
    assert seen.value == 600


def test_both_layouts_grow_the_same_trees(train, monkeypatch):
    monkeypatch.setattr(boosting, "SETTLED_TREES", 2)
    presets = {"one": TreePreset(trees=3, depth=3, leaves=5), "two": TreePreset(trees=2, depth=2, feature_subset="0.5")}
    apart = boosting.fit_boosted(train, ["a", "b", "c", "d"], presets)
    together = boosting.fit_boosted(train, ["a", "b", "c", "d"], presets, in_memory_rows=0)
    for name, model in apart.items():
        assert len(model.trees) == len(together[name].trees) == presets[name].trees
        for a, b in zip(model.trees, together[name].trees):
            assert a.feature.tolist() == b.feature.tolist() and a.threshold.tolist() == b.threshold.tolist()
            assert a.value == pytest.approx(b.value)


def test_a_level_over_the_cluster_sums_only_the_smaller_children(train, monkeypatch, tmp_path):
    summed = []
    plan = boosting.to_measure

    def noted(growth, known):
        measured, others = plan(growth, known)
        summed.append((sum(growth.sums[n][2] for n in measured), sum(growth.sums[n][2] for n in growth.open)))
        return measured, others

    monkeypatch.setattr(boosting, "to_measure", noted)
    monkeypatch.setattr(boosting, "GATHERED_SUMS", 0)
    monkeypatch.setattr(boosting, "SETTLED_TREES", 2)
    presets = {"one": TreePreset(trees=5, depth=4)}
    together = boosting.fit_boosted(train, ["a", "b", "c", "d"], presets, in_memory_rows=0)["one"]
    apart = boosting.fit_boosted(train, ["a", "b", "c", "d"], presets)["one"]
    assert any(0 < 2 * rows <= whole for rows, whole in summed)
    for a, b in zip(apart.trees, together.trees, strict=True):
        assert a.cover.sum() == b.cover.sum() and a.value == pytest.approx(b.value)


def test_broken_search_goes_on_where_it_stopped(train, tmp_path, monkeypatch):
    presets = {f"t{i}": TreePreset(trees=2, depth=2, seed=i) for i in range(6)}
    first = models.fit_members(train, ["a", "b"], presets, finished_dir=str(tmp_path))
    monkeypatch.setattr(boosting, "fit_boosted", None)  # a second fit would fail
    again = models.fit_members(train, ["a", "b"], presets, finished_dir=str(tmp_path))
    scores = [dict(models.member_scores(m, train, ["label"]).groupBy("model_name").agg(F.sum("score")).collect())
              for m in (first, again)]
    assert scores[0] == pytest.approx(scores[1]) and len(again) == 6


def test_no_rows_and_one_class(spark, train):
    none = models.fit_trees(train.limit(0), ["a"], TreePreset(trees=2))
    one = models.fit_trees(train.withColumn("label", F.lit(0.0)), ["a"], TreePreset(trees=2))
    scored = models.positive_probability(one, models.positive_probability(none, train, "none"), "one")
    assert scored.agg(F.max("none"), F.max("one")).first()[0] == 0.5 and scored.agg(F.max("one")).first()[0] < 0.01
