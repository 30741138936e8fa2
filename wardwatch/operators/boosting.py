"""Class-weighted gradient-boosted trees, grown from histograms of binned features.

Every feature is cut into at most 64 bins once, and the training rows are kept
as compact blocks of bin numbers.  A tree grows level by level: one pass over
the blocks sums gradients per open node, feature and bin, and the best split
of each node follows from the sums.  The leaf limit keeps the splits that a
leaf-by-leaf search, always taking the largest gain, would have made.

Two layouts run the same steps.  Up to ``IN_MEMORY_CELLS`` rows times
features, each member is grown in a task of its own, all members side by side.  Beyond that,
each pass is a Spark job over all blocks that serves all members at once:
tasks send sums per node, never rows, and only chosen splits reach the driver.

Missing features should be filled with one value before: most cells then lie in
the bin of that common value, and the passes touch only the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.session import checkpoint_dir

MAX_BINS = 64
IN_MEMORY_CELLS = 1 << 26
"""Training rows times features up to which one task grows a whole member (about 600 MB)."""

FEW_ROWS = 1 << 17
"""Rows up to which every node is summed from its own rows, all nodes of a level at once."""

TALLIED = 1 << 12
"""Different values of a feature that are counted one by one when bins are fitted."""

JOINT_BINS = 1 << 12
"""Bins of features that are summed together; their sums stay in a core's cache."""

SETTLED_TREES = 25
"""Trees after which the blocks and their margins are checkpointed when growing over the cluster."""

BLOCK_CELLS = 1 << 22
"""Bin numbers per block when growing over the cluster; the passes take about 40 times as many bytes."""

GATHERED_SUMS = 1 << 21
"""Bins, over all tasks and nodes, up to which the driver adds up a level's sums itself (50 MB)."""

L2 = 1.0
"""Added to the summed second derivatives of every node."""


@dataclass(frozen=True)
class TreePreset:
    """Boosted-tree settings: trees, depth, learning rate, row subsample, features per tree, leaves per tree."""

    trees: int = 300
    depth: int = 8
    rate: float = 0.05
    subsample: float = 0.8
    feature_subset: str = "all"
    min_rows: int = 1
    min_gain: float = 0.0
    seed: int = 42
    leaves: int | None = None


@dataclass(frozen=True)
class Bins:
    """Cut points and common value (0 if not given) per feature, and where each feature's bins stand in a histogram."""

    edges: tuple[np.ndarray, ...]
    common: tuple[float, ...] = ()
    starts: np.ndarray = field(init=False)
    usual: np.ndarray = field(init=False)

    def __post_init__(self):
        sizes = np.array([len(e) + 1 for e in self.edges])
        object.__setattr__(self, "starts", np.r_[0, np.cumsum(sizes)])
        common = self.common or [0.0] * len(self.edges)
        object.__setattr__(self, "usual", np.array([np.searchsorted(e, c) for e, c in zip(self.edges, common)]))

    @property
    def total(self) -> int:
        return int(self.starts[-1])


@dataclass
class Tree:
    """One tree as arrays over its nodes, the root first; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray
    depth: int

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf each row of ``x`` falls into: left where the feature is at most the threshold."""
        node = np.zeros(len(x), np.int32)
        flat, row = x.ravel(), np.arange(len(x)) * x.shape[1]
        for _ in range(self.depth):
            down = flat[row + self.feature[node]] <= self.threshold[node]
            node = np.where(down, self.left[node], self.right[node])
        return node


@dataclass
class TreeModel:
    """A fitted member: feature names in order, starting margin and trees."""

    features: list[str]
    base: float
    trees: list[Tree]

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        for tree in self.trees:
            out += tree.value[tree.leaves_of(x)]
        return out

    def importances(self) -> np.ndarray:
        """Each feature's share of all gains."""
        total = np.zeros(len(self.features))
        for tree in self.trees:
            inner = tree.left != np.arange(len(tree.left))
            np.add.at(total, tree.feature[inner], tree.gain[inner])
        return total / max(total.sum(), 1e-300)


class Growth:
    """A tree being grown: its nodes, their sums and the nodes whose histograms are wanted next."""

    def __init__(self, preset: TreePreset, number: int, bins: Bins):
        self.preset, self.bins = preset, bins
        width = len(bins.edges)
        share = 1.0 if preset.feature_subset == "all" else float(preset.feature_subset)
        rng = np.random.default_rng([preset.seed, number])
        used = rng.permutation(width)[:max(1, round(share * width))]
        self.allowed = np.isin(np.arange(width), used)
        self.salt = np.uint64(rng.integers(0, 2**63))
        self.feature, self.bin, self.left, self.right = [0], [0], [0], [0]
        self.gain, self.path_gain, self.sums, self.level = [0.0], [np.inf], [(0.0, 0.0, 0.0)], [0]
        self.open = [0]

    def sampled(self, keys: np.ndarray) -> np.ndarray:
        """Rows this tree learns from, by a hash of the row's content."""
        x = (keys.view(np.uint64) ^ self.salt) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (x >> np.uint64(11)) < np.uint64(int(self.preset.subsample * 2**53))

    def routing(self, wanted: list[int] | None = None) -> tuple[np.ndarray, ...]:
        """Feature, bin, left and right of every node so far, and the slot of the ``wanted`` or open ones (-1 for others)."""
        wanted = self.open if wanted is None else wanted
        slot = np.full(len(self.left), -1, np.int32)
        slot[wanted] = np.arange(len(wanted))
        return (np.array(self.feature), np.array(self.bin), np.array(self.left, np.int32),
                np.array(self.right, np.int32), slot)

    def split(self, found: np.ndarray) -> None:
        """Take the best splits of the open nodes (one row each, as ``best_splits`` returns) and open their children."""
        p = self.preset
        for node, (gain, f, b, gl, hl, nl, g, h, n) in zip(self.open, found.tolist()):
            self.sums[node] = g, h, n
            if gain > max(p.min_gain, 1e-9):
                self.gain[node], self.feature[node], self.bin[node] = gain, int(f), int(b)
                self.path_gain[node] = min(self.path_gain[node], gain)
                self.sums[node] += ((gl, hl, nl), (g - gl, h - hl, n - nl))
            else:
                self.path_gain[node] = -np.inf
        # the search takes splits in the order of the smallest gain on the way to them
        least = -np.inf
        if p.leaves and len(self.gain) >= p.leaves:
            least = np.sort(self.path_gain)[-(p.leaves - 1)] if p.leaves > 1 else np.inf
        opened = []
        for node in self.open:
            if self.gain[node] > 0 and self.path_gain[node] >= least:
                for side, sums in zip((self.left, self.right), self.sums[node][3:]):
                    side[node] = child = len(self.left)
                    for column, value in ((self.feature, 0), (self.bin, 0), (self.left, child), (self.right, child),
                                          (self.gain, 0.0), (self.sums, sums), (self.level, self.level[node] + 1)):
                        column.append(value)
                    more = self.level[child] < p.depth and sums[2] >= 2 * p.min_rows
                    self.path_gain.append(self.path_gain[node] if more else -np.inf)
                    opened += [child] * more
        self.open = opened

    def finish(self) -> tuple[Tree, np.ndarray]:
        """The tree within its leaf limit, and for every grown node the node of the tree that its rows end in."""
        taken: set[int] = set()
        waiting = [(-self.gain[0], 0)]
        while waiting and (not self.preset.leaves or len(taken) < self.preset.leaves - 1):
            gain, node = heapq.heappop(waiting)
            if gain == 0 or self.left[node] == node:
                continue
            taken.add(node)
            for child in (self.left[node], self.right[node]):
                heapq.heappush(waiting, (-self.gain[child], child))
        order, place = [0], np.zeros(len(self.left), np.int32)
        for node in order:
            if node in taken:
                order += [self.left[node], self.right[node]]
        number = {node: i for i, node in enumerate(order)}
        for node in range(len(self.left)):  # parents stand before their children
            if node in number:
                place[node] = number[node]
            if node not in taken:
                place[self.left[node]] = place[self.right[node]] = place[node]
        n = len(order)
        inner = np.array([node in taken for node in order])
        at = np.array(order)
        feature = np.where(inner, np.array(self.feature)[at], 0)
        cut = np.array(self.bin)[at]
        threshold = np.array([self.bins.edges[f][b] if i else np.inf for f, b, i in zip(feature, cut, inner)])
        own = np.arange(n)
        sums = np.array([self.sums[node][:3] for node in order])
        return Tree(
            feature, threshold,
            np.where(inner, [number.get(self.left[node], 0) for node in order], own).astype(np.int32),
            np.where(inner, [number.get(self.right[node], 0) for node in order], own).astype(np.int32),
            np.where(inner, 0.0, -self.preset.rate * sums[:, 0] / (sums[:, 1] + L2)),
            np.where(inner, np.array(self.gain)[at], 0.0), sums[:, 2],
            max(self.level[node] for node in order)), place


def node_of(routing: tuple[np.ndarray, ...], x: np.ndarray, node: np.ndarray, levels: int = 1) -> np.ndarray:
    """Move rows of bin numbers ``x`` on by some levels of a growing tree."""
    feature, cut, left, right, _ = routing
    flat, row = x.ravel(), np.arange(len(x)) * x.shape[1]
    for _ in range(levels):
        node = np.where(flat[row + feature[node]] <= cut[node], left[node], right[node])
    return node


def uncommon(x: np.ndarray, bins: Bins, without: list[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Row and histogram place of every cell that isn't in its feature's usual bin, ``without`` some features."""
    other = x != bins.usual
    other[:, list(without)] = False
    rows, columns = np.nonzero(other)
    return rows, (bins.starts[columns] + x[rows, columns]).astype(np.int64)


def histograms(cells: tuple[np.ndarray, np.ndarray], slot: np.ndarray, g: np.ndarray, h: np.ndarray, slots: int,
               bins: Bins) -> np.ndarray:
    """Sums of gradient, second derivative and rows per slot and bin; rows with slot -1 don't count."""
    rows, places = cells
    at = slot.take(rows)
    used = np.flatnonzero(at >= 0)
    rows, places = rows.take(used), places.take(used) + at.take(used) * np.int64(bins.total)
    counted = np.flatnonzero(slot >= 0)
    own = slot.take(counted).astype(np.intp)
    out = np.empty((3, slots, bins.total))
    for k, v in enumerate((g, h, None)):
        total = np.bincount(own, None if v is None else v.take(counted), slots)
        sums = np.bincount(places, None if v is None else v.take(rows), slots * bins.total).reshape(slots, bins.total)
        seen = np.add.reduceat(sums, bins.starts[:-1], axis=1)
        out[k] = sums
        out[k][:, bins.starts[:-1] + bins.usual] += total[:, None] - seen
    return out


def add_columns(total: np.ndarray, x: np.ndarray, slot: np.ndarray, g: np.ndarray, h: np.ndarray, bins: Bins) -> None:
    """Add the sums that ``histograms`` returns to ``total``, a column at a time; every row has a slot."""
    slots, slot = total.shape[1], slot.astype(np.int64)
    for column, start, end in zip(np.ascontiguousarray(x.T), bins.starts[:-1], bins.starts[1:]):
        at = slot * (end - start) + column
        for k, v in enumerate((g, h, None)):
            total[k][:, start:end] += np.bincount(at, v, slots * (end - start)).reshape(slots, -1)


def to_measure(growth: Growth, known: dict[int, np.ndarray]) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """Open nodes whose rows must be summed, and for the others their parent and sibling.

    Where both children of a node are open, the sums of the larger one are the
    parent's less those of the smaller one.
    """
    parent = {c: p for p in known for c in (growth.left[p], growth.right[p]) if c != p}
    size = {node: (growth.sums[node][2], node) for node in growth.open}
    others = {}
    for node in growth.open:
        if node in parent:
            sibling = growth.left[parent[node]] + growth.right[parent[node]] - node
            if sibling in size and size[node] > size[sibling]:
                others[node] = parent[node], sibling
    return [node for node in growth.open if node not in others], others


def best_splits(sums: np.ndarray, bins: Bins, allowed: np.ndarray, min_rows: int) -> np.ndarray:
    """Per slot: gain, feature, bin, the left side's three sums and the node's three sums.

    Rows in bins up to the chosen one go left.  The gain is minus infinity
    where no split leaves ``min_rows`` rows on both sides.
    """
    starts = bins.starts[:-1]
    sizes = np.diff(bins.starts)
    left = np.cumsum(sums, axis=2)
    before = np.concatenate([np.zeros((*left.shape[:2], 1)), left[:, :, starts[1:] - 1]], axis=2)
    left -= np.repeat(before, sizes, axis=2)
    whole = sums[:, :, :bins.starts[1]].sum(axis=2)
    right = whole[:, :, None] - left
    score = left[0] ** 2 / (left[1] + L2) + right[0] ** 2 / (right[1] + L2)
    gain = score - (whole[0] ** 2 / (whole[1] + L2))[:, None]
    open_to_all = np.repeat(allowed, sizes)
    open_to_all[bins.starts[1:] - 1] = False
    gain[~(open_to_all & (left[2] >= max(min_rows, 1) - 0.5) & (right[2] >= max(min_rows, 1) - 0.5))] = -np.inf
    at = gain.argmax(axis=1)
    slot = np.arange(len(at))
    feature = np.searchsorted(bins.starts, at, side="right") - 1
    return np.column_stack([gain[slot, at], feature, at - bins.starts[feature], left[:, slot, at].T, whole.T])


def derivatives(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the weighted logistic loss."""
    p = 1.0 / (1.0 + np.exp(-margin))
    return weight * (p - label), weight * p * (1.0 - p)


def tally(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in order with how often they occur, close ones put together beyond ``TALLIED`` values.

    A value that makes up more than one part in ``TALLIED`` always stays.
    """
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    if len(first):
        values, counts = values[first], np.add.reduceat(counts, first)
    if len(values) > TALLIED:
        part = (np.cumsum(counts) - counts) * TALLIED // counts.sum()
        last = np.flatnonzero(np.r_[part[1:] != part[:-1], True])
        values, counts = values[last], np.add.reduceat(counts, np.r_[0, last[:-1] + 1])
    return values, counts


def cut_points(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Cut points at quantiles of the tallied values other than the most common one, and that one, which has its own bin."""
    common = float(values[counts.argmax()]) if len(values) else 0.0
    others = values != common
    values, ranks = values[others], np.cumsum(counts[others])
    wanted = [] if not len(values) else np.ceil(np.arange(1, MAX_BINS - 3) / (MAX_BINS - 3) * ranks[-1])
    return np.unique([*values[np.searchsorted(ranks, wanted)], np.nextafter(common, -np.inf), common]), common


def fit_bins(df: DataFrame, features: list[str]) -> Bins:
    """Bins of about equally many rows, from tallies that tasks make of their rows and that are added up per feature."""
    def tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(np.empty(0), np.empty(0, np.int64))] * len(features)
        waiting, rows = [], 0

        def taken_in() -> list[tuple[np.ndarray, np.ndarray]]:
            out = []
            for i, (values, counts) in enumerate(known):
                new = np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in waiting]) + 0.0  # no -0.0
                new = new[~np.isnan(new)]
                out.append(tally(np.r_[values, new], np.r_[counts, np.ones(len(new), np.int64)]))
            return out

        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= FEW_ROWS:
                known, waiting, rows = taken_in(), [], 0
        if waiting:
            known = taken_in()
        for i, (values, counts) in enumerate(known):
            yield pa.RecordBatch.from_pydict({"feature": pa.array([i], pa.int32()), "values": [values.tobytes()],
                                              "counts": [counts.tobytes()]})

    def cuts(table: pa.Table) -> pa.Table:
        values, counts = (np.frombuffer(b"".join(table[c].to_pylist()), kind)
                          for c, kind in (("values", np.float64), ("counts", np.int64)))
        edges, common = cut_points(*tally(values, counts))
        return pa.table({"feature": table["feature"][:1], "edges": [edges], "common": [common]})

    numbers = df.select(*[F.col(f"`{c}`").cast("double").alias(f"f{i}") for i, c in enumerate(features)])
    found = numbers.mapInArrow(tallies, "feature int, values binary, counts binary").groupBy("feature").applyInArrow(
        cuts, "feature int, edges array<double>, common double").collect()
    of = {r["feature"]: r for r in found}
    return Bins(tuple(np.array(of[i]["edges"]) for i in range(len(features))),
                tuple(of[i]["common"] for i in range(len(features))))


BLOCK = "rows int, x binary, label binary, weight binary, key binary"


def binned(df: DataFrame, features: list[str], bins: Bins) -> DataFrame:
    """Training rows as blocks of bin numbers with labels, weights and a hash of each row's content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                *columns, label, weight, key = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                x = np.column_stack([np.searchsorted(e, c) for e, c in zip(bins.edges, columns)]).astype(np.uint8)
                yield pa.RecordBatch.from_pylist([{
                    "rows": batch.num_rows, "x": x.tobytes(), "label": label.astype(np.float32).tobytes(),
                    "weight": weight.astype(np.float32).tobytes(), "key": key.astype(np.int64).tobytes()}],
                    pa.schema([("rows", pa.int32()), *[(c, pa.binary()) for c in ("x", "label", "weight", "key")]]))

    columns = [F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))).alias(f"f{i}") for i, c in enumerate(features)]
    numbers = [F.col(c).cast("double").alias(c) for c in ("label", "weight")]
    key = F.xxhash64(*[F.col(f"`{c}`") for c in features], "label").alias("key")
    return df.select(*columns, *numbers, key).mapInArrow(run, BLOCK)


def _arrays(rows: list[dict], width: int) -> tuple[np.ndarray, ...]:
    """Bin numbers, labels, weights and keys of some blocks as arrays."""
    def whole(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(r[name] for r in rows), kind)
    return (whole("x", np.uint8).reshape(-1, width), whole("label", np.float32).astype(np.float64),
            whole("weight", np.float32).astype(np.float64), whole("key", np.int64))


def bundled(columns: np.ndarray, features: list[int], bins: Bins) -> list[tuple[list[int], list[int], np.ndarray]]:
    """Features put together, each bundle with its features, their numbers of bins and one joint bin number per row.

    Sums per joint bin give the sums of every feature in the bundle, so rows are read once per bundle.
    """
    sizes, groups = np.diff(bins.starts).tolist(), []
    for f in sorted(features, key=lambda f: (-sizes[f], f)):
        fits = next((g for g in groups if np.prod([sizes[o] for o in g]) * sizes[f] <= JOINT_BINS), None)
        groups.append([f]) if fits is None else fits.append(f)
    out = []
    for group in groups:
        shape = [sizes[f] for f in group]
        out.append((group, shape, np.ravel_multi_index(tuple(columns[group]), shape).astype(np.uint16)))
    return out


def add_listed(total: np.ndarray, bundles: list[tuple[list[int], list[int], np.ndarray]], rows: np.ndarray, g: np.ndarray,
               h: np.ndarray, bins: Bins, space: np.ndarray) -> None:
    """Put one node's sums into ``total`` for the bundled features, from the list of its rows; ``space`` takes their bins."""
    g, h, at = g.take(rows), h.take(rows), space[:len(rows)]
    for group, shape, joint in bundles:
        at[:] = joint.take(rows)
        for k, v in enumerate((g, h, None)):
            sums = np.bincount(at, v, np.prod(shape)).reshape(shape)
            for i, f in enumerate(group):
                others = tuple(j for j in range(len(group)) if j != i)
                total[k, bins.starts[f]:bins.starts[f + 1]] = sums.sum(axis=others)


def grow_here(preset: TreePreset, bins: Bins, base: float, x: np.ndarray, label: np.ndarray, weight: np.ndarray,
              keys: np.ndarray) -> Iterator[Tree]:
    """Grow all trees of one member from rows at hand.

    Every node has the list of its rows, so in large tables a level reads only
    the rows of the smaller child of each split.  Features that mostly have
    one value are summed from their other cells alone.
    """
    columns = np.ascontiguousarray(x.T)
    full = [f for f, c in enumerate(columns) if len(x) > FEW_ROWS and 8 * np.count_nonzero(c != bins.usual[f]) > len(x)]
    bundles = bundled(columns, full, bins)
    cells, space = uncommon(x, bins, full), np.empty(len(x), np.intp)
    margin = np.full(len(x), base)
    for number in range(preset.trees):
        g, h = derivatives(margin, label, weight)
        growth = Growth(preset, number, bins)
        sampled = growth.sampled(keys)
        rows, known = {0: np.flatnonzero(sampled)}, {}
        used = [b for b in bundles if 0 in b[0] or growth.allowed[b[0]].any()]  # the first feature also gives a node's whole sums
        while growth.open:
            measured, others = to_measure(growth, known) if len(x) > FEW_ROWS else (growth.open, {})
            slot = np.full(len(x), -1, np.int32)
            for i, node in enumerate(measured):
                slot[rows[node]] = i
            now = dict(zip(measured, histograms(cells, slot, g, h, len(measured), bins).transpose(1, 0, 2)))
            for node, total in now.items():
                add_listed(total, used, rows[node], g, h, bins, space)
            known = now | {node: known[parent] - now[sibling] for node, (parent, sibling) in others.items()}
            level = growth.open
            growth.split(best_splits(np.stack([known[node] for node in level], axis=1), bins, growth.allowed, preset.min_rows))
            for node in level:
                if growth.left[node] != node:
                    own = rows.pop(node)
                    down = columns[growth.feature[node]].take(own) <= growth.bin[node]
                    rows[growth.left[node]], rows[growth.right[node]] = own[down], own[~down]
        tree, place = growth.finish()
        for node, own in rows.items():
            margin[own] += tree.value[place[node]]
        others = np.flatnonzero(~sampled)
        ends = node_of(growth.routing(), x[others], np.zeros(len(others), np.int32), max(growth.level))
        margin[others] += tree.value[place[ends]]
        yield tree


TREE = ("member string, tree int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
        "value array<double>, gain array<double>, cover array<double>, depth int")
_NODES = ("feature", "threshold", "left", "right", "value", "gain", "cover")


def tree_row(member: str, number: int, tree: Tree) -> dict:
    return {"member": member, "tree": number, "depth": tree.depth} | {c: getattr(tree, c).tolist() for c in _NODES}


def tree_of(row) -> Tree:
    whole = {"feature": np.int32, "left": np.int32, "right": np.int32}
    return Tree(**{c: np.array(row[c], whole.get(c, np.float64)) for c in _NODES}, depth=row["depth"])


def _grow_apart(blocks: DataFrame, presets: dict[str, TreePreset], bins: Bins, base: float) -> dict[str, list[Tree]]:
    """Grow each member in a task of its own."""
    kinds = {"int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32()),
             "array<double>": pa.list_(pa.float64())}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in TREE.split(", ")])

    def run(table: pa.Table) -> pa.Table:
        member = table["member"][0].as_py()
        rows = sorted(table.drop(["member"]).to_pylist(), key=lambda r: (r["rows"], r["key"]))
        trees = grow_here(presets[member], bins, base, *_arrays(rows, len(bins.edges)))
        return pa.Table.from_pylist([tree_row(member, i, t) for i, t in enumerate(trees)], schema)

    members = F.explode(F.array(*[F.lit(m) for m in presets]))
    dealt = blocks.select(members.alias("member"), "*").repartition(16 * len(presets), "member")
    out: dict[str, list[Tree]] = {m: [] for m in presets}
    for row in sorted(dealt.groupBy("member").applyInArrow(run, TREE).collect(), key=lambda r: r["tree"]):
        out[row["member"]].append(tree_of(row))
    return out


def _merged(rows: Iterator, width: int, margins: list[float]) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks joined to about ``BLOCK_CELLS`` cells, each with the starting margins of every member."""
    some, cells = [], 0

    def joined() -> tuple[np.ndarray, ...]:
        x, label, weight, keys = _arrays(some, width)
        return x, label, weight, keys, np.repeat(np.array(margins)[:, None], len(x), axis=1)

    for row in rows:
        some.append(row)
        cells += row["rows"] * width
        if cells >= BLOCK_CELLS:
            yield joined()
            some, cells = [], 0
    if some:
        yield joined()


def _forget(spark: SparkSession, path: str | None) -> None:
    """Remove the files of a checkpoint that this run wrote and has replaced."""
    if path:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def _grow_together(blocks: DataFrame, presets: dict[str, TreePreset], bins: Bins, base: float) -> dict[str, list[Tree]]:
    """Grow all members side by side, each level in one pass over all blocks.

    The blocks stay in the executors' memory with every member's margins, which
    a finished tree moves on once.  Every ``SETTLED_TREES`` trees they are
    checkpointed, so that a lost executor costs only the trees since then.
    """
    names, width = list(presets), len(bins.edges)
    spark = blocks.sparkSession
    checkpoint_dir(spark)
    tasks = spark.sparkContext.defaultParallelism
    out: dict[str, list[Tree]] = {m: [] for m in names}

    def moved(block: tuple[np.ndarray, ...], last: dict) -> tuple[np.ndarray, ...]:
        x, margins = block[0], block[4].copy()
        for i, m in enumerate(names):
            if m in last:
                routing, levels, value = last[m]
                margins[i] += value[node_of(routing, x, np.zeros(len(x), np.int32), levels)]
        return *block[:4], margins

    def level(rows: RDD, growing: dict[str, Growth]) -> None:
        plans = {m: to_measure(g, known[m]) for m, g in growing.items()}
        routes = {m: (g.routing(plans[m][0]), g.level[g.open[0]], len(plans[m][0]), g.sampled) for m, g in growing.items()}

        def sums(part: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
            total = {m: np.zeros((3, route[2], bins.total)) for m, route in routes.items()}
            for x, label, weight, keys, margins in part:
                for m, (routing, depth, slots, sampled) in routes.items():
                    slot = routing[-1][node_of(routing, x, np.zeros(len(x), np.int32), depth)]
                    used = np.flatnonzero((slot >= 0) & sampled(keys))
                    g, h = derivatives(margins[names.index(m)][used], label[used], weight[used])
                    add_columns(total[m], x[used], slot[used], g, h, bins)
            for m, s in total.items():
                for i in range(s.shape[1]):
                    yield (m, i), s[:, i]

        found, whole = rows.mapPartitions(sums), {}
        large = tasks * sum(r[2] for r in routes.values()) * bins.total > GATHERED_SUMS
        summed = found.reduceByKey(np.add, tasks) if large else found
        for key, part in summed.collect():
            whole[key] = whole[key] + part if key in whole else part
        if large:
            summed._jrdd.rdd().cleanShuffleDependencies(False)
        for m, growth in growing.items():
            measured, others = plans[m]
            now = {node: whole[m, i] for i, node in enumerate(measured)}
            now |= {node: known[m][parent] - now[sibling] for node, (parent, sibling) in others.items()}
            known[m] = now
            growth.split(best_splits(np.stack([now[node] for node in growth.open], axis=1), bins, growth.allowed,
                                     presets[m].min_rows))

    start = [base] * len(names)
    rows = blocks.repartition(tasks).rdd.mapPartitions(lambda part: _merged(part, width, start))
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    before = settled = None
    for number in range(max(p.trees for p in presets.values())):
        growing = {m: Growth(p, number, bins) for m, p in presets.items() if number < p.trees}
        known: dict[str, dict[int, np.ndarray]] = {m: {} for m in growing}  # sums of the nodes of the level before
        while still := {m: g for m, g in growing.items() if g.open}:
            level(rows, still)
            if before is not None:  # the first pass has put the new margins in their place
                before.unpersist()
                before = None
                if rows.getCheckpointFile():
                    _forget(spark, settled)
                    settled = rows.getCheckpointFile()
        last = {}
        for m, growth in growing.items():
            tree, place = growth.finish()
            out[m].append(tree)
            last[m] = growth.routing(), max(growth.level), tree.value[place]
        before, rows = rows, rows.map(partial(moved, last=last)).persist(StorageLevel.MEMORY_AND_DISK)
        if (number + 1) % SETTLED_TREES == 0:
            rows.checkpoint()
    before.unpersist()
    _forget(spark, settled)
    return out


def fit_boosted(train: DataFrame, features: list[str], presets: dict[str, TreePreset],
                in_memory_rows: int | None = None) -> dict[str, TreeModel]:
    """Fit the members on ``train``, which has the columns ``label`` (0 or 1) and ``weight``.

    The rows are read several times, so they are kept until the members have grown.
    """
    kept = None if train.is_cached else train.select(*[F.col(f"`{c}`") for c in features], "label", "weight").persist()
    try:
        return _fitted(train if kept is None else kept, features, presets, in_memory_rows)
    finally:
        if kept is not None:
            kept.unpersist()


def _fitted(train: DataFrame, features: list[str], presets: dict[str, TreePreset],
            in_memory_rows: int | None) -> dict[str, TreeModel]:
    n, weight, positive = train.agg(F.count(F.lit(1)), F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    if not n:
        return {m: TreeModel(features, 0.0, []) for m in presets}
    bins = fit_bins(train, features)
    share = min(max(positive / weight, 1e-6), 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    limit = IN_MEMORY_CELLS // max(len(features), 1) if in_memory_rows is None else in_memory_rows
    grow = _grow_apart if n <= limit else _grow_together
    grown = grow(binned(train, features, bins), presets, bins, base)
    return {m: TreeModel(features, base, trees) for m, trees in grown.items()}


def add_scores(models: dict[str, TreeModel], df: DataFrame) -> DataFrame:
    """Add one column per member with the probability of class 1, all in one pass.

    Missing features count as larger than every threshold.
    """
    names = list(dict.fromkeys(c for m in models.values() for c in m.features))
    place = {c: i for i, c in enumerate(names)}
    columns = {m: [place[c] for c in model.features] for m, model in models.items()}

    @F.pandas_udf("array<double>")
    def scored(rows: pd.Series) -> pd.Series:
        x = np.vstack(rows.to_numpy()) if len(rows) else np.zeros((0, len(names)))
        margins = np.column_stack([model.margin(x[:, columns[m]]) for m, model in models.items()])
        return pd.Series(list(1.0 / (1.0 + np.exp(-margins))))

    inputs = F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in names])
    out = df.withColumn("_scores", scored(inputs))
    return out.withColumns({m: F.col("_scores")[i] for i, m in enumerate(models)}).drop("_scores")
