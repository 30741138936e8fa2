"""Remove long passages that occur earlier in the corpus, found by suffix sorting.

A byte goes when a string of ``length`` bytes that covers it also starts
earlier: in a document of smaller id, or further up in the same one.

Sorting every suffix of a corpus would move many times its size, so the work
narrows first, without losing a match.  Each window of ``length`` bytes has
one anchor, the smallest of its hashed byte n-grams; neighbouring windows
mostly share theirs and form a run.  Equal windows have equal anchors, so
anchors that occur once are settled, and so are runs that repeat whole.  What
is left, runs that share an anchor but differ somewhere, is dealt out by
anchor, and every task sorts its suffixes with a difference cover: name the
triples at two of three positions, recurse on the names, merge the remaining
suffixes, and compare the prefixes of neighbours.  Anchors with very many
different runs are split over tasks, whose first occurrences meet in a second
step.

Defined results: texts are judged as UTF-8 bytes, null as empty; a text
shorter than ``length`` loses nothing; matches never cross documents.  Rows of
equal id and text are one document and lose the same; different texts under one
id are documents of their own, in the order of ``version``, a hash of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.idfilter import IdFilter
from wardwatch.llm.steps import stored
from wardwatch.llm.textbytes import blocks, byte_view, mix, prefix_sums, span_hash, table_path

ANCHOR_BYTES = 32
SORTED_BYTES = 1 << 20
"""Text whose suffixes are sorted together; positions and names then fit 21 bits."""

RUNS_PER_TASK = 2000
"""Different runs of one anchor that a single sort takes; more are split."""

PLACE = ["doc_id", "version", "start"]
"""Where a string starts, in the order in which strings count as earlier."""


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.hash(text).alias("version"), text.alias("text"))


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank of every suffix of a sequence of non-negative integers (difference cover modulo 3)."""
    n = len(symbols)
    if n == 1:
        return np.zeros(1, np.int64)
    size = n + (n % 3 == 1)  # then an empty suffix ends the first half of the sample
    text = np.zeros(size + 3, np.int64)
    text[:n] = symbols + 1
    base = int(text.max()) + 1
    one, two, rest = (np.arange(1, size, 3), np.arange(2, n, 3), np.arange(0, n, 3))
    sample = np.concatenate([one, two])
    triple = (text[sample] * base + text[sample + 1]) * base + text[sample + 2]
    order = np.argsort(triple)
    new = np.ones(len(order), np.int64)
    new[1:] = triple[order][1:] != triple[order][:-1]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new) - 1
    if names.max() + 1 < len(names):
        names = suffix_ranks(names)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = names + 1
    top = size + 2

    def by_next(at):
        return text[at] * top + rank[at + 1]

    def by_second(at):
        return (text[at] * base + text[at + 1]) * top + rank[at + 2]

    rest = rest[np.argsort(by_next(rest))]
    one, two = one[np.argsort(rank[one])], two[np.argsort(rank[two])]
    place = (np.arange(len(rest)) + np.searchsorted(by_next(one), by_next(rest))
             + np.searchsorted(by_second(two), by_second(rest)))
    final = np.empty(size, np.int64)
    final[rest] = place
    free = np.ones(size, bool)
    free[place] = False
    final[sample[np.argsort(names)]] = np.flatnonzero(free)
    return final[:n] - (size - n)  # the empty suffix sorts first


def _runs(length: int):
    """Map documents to runs of windows with one anchor; repeats within a block are marked at once."""
    width = length - ANCHOR_BYTES + 1
    low = np.uint64((1 << 28) - 1)

    def anchored(part: pa.RecordBatch) -> pa.RecordBatch | None:
        data, off = byte_view(part["text"])
        if len(data) < length:
            return None
        sums = prefix_sums(data)
        at = np.arange(len(data) - ANCHOR_BYTES + 1)
        grams = span_hash(sums, at, at + ANCHOR_BYTES)
        least = (grams & ~low) | at.astype(np.uint64)  # the position breaks ties: the leftmost wins
        step = 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if width > step:
            least = np.minimum(least[:step - width], least[width - step:])
        anchor = (least & low).astype(np.int64)
        size = np.diff(off)
        row = np.repeat(np.arange(len(size)), size)[:len(anchor)]
        whole = np.arange(len(anchor)) + length <= off[row + 1]
        new = np.ones(len(anchor) + 1, bool)
        new[1:-1] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        begin = np.flatnonzero(new[:-1] & whole)
        end = np.flatnonzero((new[1:] | ~np.append(whole[1:], False)) & whole) + 1
        row, key = row[begin], grams[anchor[begin]]
        content = mix(span_hash(sums, begin, end + length - 1) * np.uint64(3) + (anchor[begin] - begin).astype(np.uint64))
        doc = part["doc_id"].to_numpy(zero_copy_only=False)[row]
        version = part["version"].to_numpy()[row]
        start = begin - off[row]
        order = np.lexsort((start, version, doc, content, key))

        def as_before(*columns: np.ndarray) -> np.ndarray:
            return np.logical_and.reduce([c[order][1:] == c[order][:-1] for c in columns])

        again, kept = np.zeros(len(order), bool), np.ones(len(order), bool)
        again[order[1:]] = as_before(content, key)
        kept[order[1:]] = ~(again[order[1:]] & as_before(doc, version, start))  # else from a repeated row
        # a settled run travels under a key of its own
        key = np.where(again, mix(doc.astype(np.uint64) * np.uint64(1 << 24) + start.astype(np.uint64)), key)
        return pa.RecordBatch.from_pydict({
            "anchor": pa.array(key.view(np.int64)), "content": pa.array(content.view(np.int64)),
            "doc_id": pa.array(doc), "version": pa.array(version), "start": pa.array(start.astype(np.int32)),
            "windows": pa.array(np.where(again, begin - end, end - begin).astype(np.int32))}).filter(pa.array(kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                if (found := anchored(part)) is not None:
                    yield found

    return run


def _cut_runs(length: int):
    """Attach to every open run its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                data, off = byte_view(part["text"])
                runs = part["runs"]
                row = np.repeat(np.arange(len(part)), np.asarray(runs.value_lengths()))
                runs = runs.flatten()
                start, windows = (runs.field(k).to_numpy() for k in ("start", "windows"))
                size = windows + length - 1
                begin = off[row] + start
                ends = np.concatenate([[0], np.cumsum(size)])
                taken = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
                yield pa.RecordBatch.from_pydict({
                    "anchor": runs.field("anchor"), "part": runs.field("part"),
                    "doc_id": part["doc_id"].take(pa.array(row)), "version": part["version"].take(pa.array(row)),
                    "start": runs.field("start"),
                    "bytes": pa.Array.from_buffers(pa.binary(), len(row), [
                        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[taken])])})

    return run


def repeated_windows(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of several byte strings, given in order: string, offset, hash, and whether an earlier one is equal."""
    size = np.array([len(t) for t in texts])
    data = np.concatenate(texts)
    # every string ends in a symbol of its own, so no match runs on into the next one
    symbols = np.insert(data.astype(np.int64) + len(texts), np.cumsum(size), np.arange(len(texts)))
    rank = suffix_ranks(symbols)
    count = size - length + 1
    which = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = (np.cumsum(size) - size)[which] + offset
    order = np.argsort(rank[at + which])
    hashes = span_hash(prefix_sums(data), at, at + length)
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    groups = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, np.flatnonzero(new)) if len(order) else order
    again = np.ones(len(order), bool)
    again[first] = False
    assert len(first) == (groups[-1] + 1 if len(order) else 0)
    return which, offset, hashes, again


def _sort_runs(length: int):
    """Sort the suffixes of runs that share anchors and report repeated windows.

    Rows with a hash are first occurrences of a split anchor, to be compared
    with those of its other parts.
    """
    def settled(rows: pa.Table) -> pa.RecordBatch:
        doc, version, start, part = (rows[k].to_numpy() for k in (*PLACE, "part"))
        order = np.lexsort((start, version, doc))
        place = np.stack([doc, version, start])[:, order]
        order = order[np.append(True, (place[:, 1:] != place[:, :-1]).any(0))]  # a repeated row brings its runs again
        doc, version, start, part = doc[order], version[order], start[order], part[order]
        column = rows["bytes"].combine_chunks().take(pa.array(order))
        which, offset, hashes, again = repeated_windows([np.frombuffer(b.as_buffer(), np.uint8) for b in column], length)
        edge = np.ones(len(which) + 1, bool)
        edge[1:-1] = (which[1:] != which[:-1]) | (again[1:] != again[:-1])
        first, last = np.flatnonzero(edge[:-1] & again), np.flatnonzero(edge[1:] & again)
        open_ = np.flatnonzero(~again & (part[which] >= 0))
        at = np.concatenate([first, open_])
        begin = start[which[at]] + offset[at]
        end = np.concatenate([start[which[last]] + offset[last], begin[len(first):]]) + length
        hashed = pa.array(hashes[at].view(np.int64), mask=np.arange(len(at)) < len(first))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc[which[at]]), "version": pa.array(version[which[at]]),
            "start": pa.array(begin.astype(np.int32)),
            "stop": pa.array(end.astype(np.int32)), "window": hashed})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for piece in blocks(batch, "bytes", SORTED_BYTES // 4):
                key = np.stack([piece["anchor"].to_numpy(), piece["part"].to_numpy()])
                if size > SORTED_BYTES // 2:
                    # cut where a new anchor begins
                    last = np.array([[held[-1]["anchor"][-1].as_py()], [held[-1]["part"][-1].as_py()]])
                    new = np.flatnonzero((key != np.concatenate([last, key[:, :-1]], axis=1)).any(0))
                    if len(new):
                        yield settled(pa.Table.from_batches([*held, piece.slice(0, new[0])]))
                        held, size, piece = [], 0, piece.slice(new[0])
                held.append(piece)
                size += piece["bytes"].nbytes
        if held:
            yield settled(pa.Table.from_batches(held))

    return run


def repeated_spans(docs: DataFrame, length: int = 100, runs_per_task: int = RUNS_PER_TASK) -> DataFrame:
    """Return ``doc_id, version, start, stop``: byte spans covered by strings that also start earlier (they may overlap)."""
    texts = _texts(docs)
    order = ", ".join(PLACE)
    runs = texts.mapInArrow(_runs(length), "anchor long, content long, doc_id long, version int, start int, windows int")
    # rank and row number differ on what a repeated row brings again
    runs = runs.selectExpr(
        "*", f"rank() over (partition by anchor, content order by {order}) as copy",
        f"row_number() over (partition by anchor, content order by {order}) as nth",
        "min(content) over (partition by anchor) as low", "max(content) over (partition by anchor) as high",
        "count(*) over (partition by anchor) as runs")
    runs = stored(runs.where("copy = nth and (windows < 0 or copy > 1 or low != high)").selectExpr(
        "if(windows < 0 or copy > 1, null, anchor) as anchor", *PLACE, "abs(windows) as windows",
        f"if(runs > {runs_per_task}, pmod(content, cast(ceil(runs / {runs_per_task}) as long)), -1) as part"))
    whole = runs.where("anchor is null").selectExpr(*PLACE, f"start + windows + {length - 1} as stop")

    by_doc = runs.where("anchor is not null").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("anchor", "part", "start", "windows")).alias("runs"))
    pieces = IdFilter(by_doc.select("doc_id")).keep(texts).join(by_doc, ["doc_id", "version"]).mapInArrow(
        _cut_runs(length), "anchor long, part long, doc_id long, version int, start int, bytes binary")
    found = stored(pieces.repartition(F.col("anchor"), F.col("part")).sortWithinPartitions("anchor", "part")
                        .mapInArrow(_sort_runs(length), "doc_id long, version int, start int, stop int, window long"))
    split = found.where("window is not null").selectExpr(
        "*", f"rank() over (partition by window order by {order}) as copy").where("copy > 1")
    return whole.union(found.where("window is null").drop("window")).union(split.select(*PLACE, "stop"))


SPANS = "spans_to_remove"


def _without_spans(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Kept bytes and their row offsets, removed bytes and removed runs per row."""
    data, off = byte_view(part["text"])
    spans = part[SPANS]
    row = np.repeat(np.arange(len(part)), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    spans = spans.flatten()
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, off[row] + spans.field("start").to_numpy(), 1)
    np.add.at(depth, off[row] + spans.field("stop").to_numpy(), -1)
    gone = np.cumsum(depth)[:-1] > 0
    first = gone.copy()
    first[1:] &= ~gone[:-1]
    starts = off[:-1][off[:-1] < len(data)]
    first[starts] = gone[starts]
    removed, begun = (np.concatenate([[0], np.cumsum(x)])[off] for x in (gone, first))
    return data[~gone], off - removed, np.diff(removed), np.diff(begun)


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Give every document its spans; texts that lose nothing stay where they are."""
    named = stored(spans.groupBy(F.col("doc_id").alias("span_doc"), F.col("version").alias("span_version")).agg(
        F.collect_list(F.struct("start", "stop")).alias(SPANS)))
    some = IdFilter(named.select(F.col("span_doc").alias("doc_id")))
    cut = some.keep(docs)
    same = (cut["doc_id"] == named["span_doc"]) & (F.hash(cut["text"].cast("string")) == named["span_version"])
    cut = cut.join(named, same, "left").select(*[cut[c] for c in docs.columns], named[SPANS])
    return cut.union(some.keep(docs, among=False).select("*", F.lit(None).cast(named.schema[SPANS].dataType)))


def removal_report(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                kept, off, removed, begun = _without_spans(part)
                kept = memoryview(np.ascontiguousarray(kept))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_bytes": pa.array(np.diff(off) + removed),
                    "n_removed": pa.array(removed), "n_spans": pa.array(begun),
                    "kept_sha256": pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(off, off[1:])],
                                            pa.string())})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _with_spans(texts, repeated_spans(docs, length)).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The rows of ``docs`` without repeated passages; a character cut in half goes, texts may become empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                kept, off, removed, _ = _without_spans(part)
                kept = kept.tobytes()
                new = pa.array([kept[a:b].decode(errors="ignore") for a, b in zip(off, off[1:])], pa.string())
                text = pc.if_else(pa.array(removed > 0), new, part["text"])
                yield part.set_column(part.schema.get_field_index("text"), "text", text).select(columns)

    columns = docs.columns
    return _with_spans(docs, repeated_spans(docs, length)).mapInArrow(run, docs.schema)


def deduplicated_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages of 100 bytes take from every document of the corpus."""
    return removal_report(spark.read.parquet(table_path(folder, "documents")))
