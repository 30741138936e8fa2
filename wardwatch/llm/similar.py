"""Link documents whose sets of five-word shingles are alike (Jaccard join).

The join is exact.  Each document's shingles are put in one global order, the
rarest first, and only a prefix is joined: two sets that are alike enough
share a shingle within their prefixes.  Length, position and range-count
filters drop hopeless pairs, and each remaining pair is verified once on the
whole texts.

Large groups of copies never become all their pairs.  Documents with equal
sets are one node; then every prefix shingle offers its documents only to one
hub document, and after those links are known, only pairs that still lie in
different components are tried.

Defined results: words are runs of bytes other than space and tab to carriage
return, with A-Z lower-cased; a text of one to four words is a single shingle;
a null or empty text has none and links with nothing.  Every row gets a row,
also when it is repeated or when other texts have its id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import components
from wardwatch.llm.idfilter import IdFilter
from wardwatch.llm.steps import stored
from wardwatch.llm.textbytes import (BYTE_CODES, LOWER, blocks, byte_view, mix, prefix_sums, rows_of, span_hash,
                                     table_path, word_spans)

SHINGLE_WORDS = 5
FOLDED_CODES = BYTE_CODES[LOWER]
RARITY_BITS = 18
"""Shingles are counted in this many bits of hash buckets: a table of fixed size.
Shared buckets only change the order, never the result."""

PARITY_BITS = 1024
"""Size of the set summary that bounds the difference of two sets before their texts are read."""

HOT_PARTS = 64
"""A shingle whose bucket is far above the average is looked up in this many parts."""



def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text: row, hash (ascending within the row), and set sizes."""
    data, off = byte_view(texts)
    starts, ends, first = word_spans(data, off)
    words = span_hash(prefix_sums(data, FOLDED_CODES), starts, ends)
    row, count = rows_of(first), np.diff(first)
    k = SHINGLE_WORDS
    rolled = np.zeros(max(0, len(words) - k + 1), np.uint64)
    for i in range(k):
        rolled = mix(rolled * np.uint64(3) + words[i:len(words) - k + 1 + i]) if len(rolled) else rolled
    whole = row[:len(rolled)] == row[k - 1:] if len(rolled) else np.zeros(0, bool)
    rows, hashes = [row[:len(rolled)][whole]], [rolled[whole]]
    for n in range(1, k):  # short texts: the whole sequence is the only shingle
        at = np.flatnonzero(count == n)
        value = np.full(len(at), n, np.uint64)
        for i in range(n):
            value = mix(value * np.uint64(5) + words[first[at] + i])
        rows.append(at)
        hashes.append(value)
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return rows, hashes, np.bincount(rows, minlength=len(texts))


def _node_ids(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One id per set of shingles: equal sets have equal ids."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(77)), out=sums[1:])
    cuts = np.searchsorted(rows, np.arange(len(sizes) + 1))
    return mix(sums[cuts[1:]] - sums[cuts[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def _parities(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """For every set, whether each of ``PARITY_BITS`` hash buckets holds an odd number of its shingles."""
    bucket = rows * PARITY_BITS + (hashes >> np.uint64(40)).astype(np.int64) % PARITY_BITS
    odd = np.bincount(bucket, minlength=count * PARITY_BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document (size and node id), then the task's shingle counts by bucket."""
    seen = np.zeros(1 << RARITY_BITS, np.int64)
    for batch in batches:
        for part in blocks(batch):
            rows, hashes, sizes = shingle_sets(part["text"])
            seen += np.bincount((hashes & np.uint64(len(seen) - 1)).astype(np.int64), minlength=len(seen))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "content": part["content"], "n_shingles": pa.array(sizes, pa.int32()),
                "node": pa.array(_node_ids(rows, hashes, sizes)), "seen": pa.nulls(len(part), pa.int64()),
                "odd": pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * (PARITY_BITS // 64),
                                                _parities(rows, hashes, len(part)))})
    full = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict({
        "doc_id": pa.nulls(len(full), pa.int64()), "content": pa.nulls(len(full), pa.int64()), "n_shingles": pa.array(full, pa.int32()),
        "node": pa.nulls(len(full), pa.int64()), "seen": pa.array(seen[full]),
        "odd": pa.nulls(len(full), pa.list_(pa.int64()))})


def _prefixes(counts: np.ndarray, percent: int):
    """Map texts to the shingles of their prefixes, the rarest bucket first."""
    hot = 4 * counts.mean() + 1000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                rows, hashes, sizes = shingle_sets(part["text"])
                nodes = _node_ids(rows, hashes, sizes)
                often = counts[(hashes & np.uint64(len(counts) - 1)).astype(np.int64)]
                order = np.lexsort((hashes, often, rows))
                place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                row = rows[order]
                prefix = sizes - (percent * sizes + 99) // 100 + 1
                keep = place < prefix[row]
                row, order, place = row[keep], order[keep], place[keep]
                part_of = np.where(often[order] > hot, nodes[row] % HOT_PARTS + 1, 0)
                yield pa.RecordBatch.from_pydict({
                    "shingle": pa.array(hashes[order].view(np.int64)), "part": pa.array(part_of, pa.int32()),
                    "node": pa.array(nodes[row]), "n_shingles": pa.array(sizes[row], pa.int32()),
                    "place": pa.array(place, pa.int32())})

    return run


def _verified(percent: int):
    """Keep the pairs of texts whose sets are alike enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text_a"):
                ra, ha, na = shingle_sets(part["text_a"])
                rb, hb, nb = shingle_sets(part["text_b"])
                # range counts bound the overlap before the sets are compared
                top = np.uint64(60)
                bound = np.minimum(np.bincount(ra * 16 + (ha >> top).astype(np.int64), minlength=16 * len(part)),
                                   np.bincount(rb * 16 + (hb >> top).astype(np.int64), minlength=16 * len(part)))
                open_ = 100 * bound.reshape(-1, 16).sum(1) * 2 >= percent * (na + nb)
                ka, kb = open_[ra], open_[rb]
                rows, hashes = np.concatenate([ra[ka], rb[kb]]), np.concatenate([ha[ka], hb[kb]])
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                both = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
                common = np.bincount(rows[1:][both], minlength=len(part))
                alike = (common > 0) & (100 * common >= percent * (na + nb - common))
                yield part.select(["a", "b"]).filter(pa.array(alike))

    return run


def _could_match(percent: int, first: bool) -> str:
    """Length and position filters for rows ``x`` and ``y`` that share a shingle.

    With ``first`` the shingle is taken for the rarest that both sets have, so
    that nothing before it counts.  Every pair that is alike enough passes at
    that shingle; members of a family that are merely related do not, because
    the shingles of their own fill the places up to there.
    """
    before = 0 if first else "least(x.place, y.place)"
    return f"""100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)
        and {100 + percent} * ({before} + least(x.n_shingles - x.place, y.n_shingles - y.place))
            >= {percent} * (x.n_shingles + y.n_shingles)"""


def shingle_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their Jaccard similarity is ``percent`` / 100 or
    more; ``component_id`` is the smallest doc_id reachable by links.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("content", F.xxhash64("text"))
    facts = stored(texts.mapInArrow(
        _digests, "doc_id long, content long, n_shingles int, node long, seen long, odd array<long>"))
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    table = facts.where("seen is not null").groupBy("n_shingles").agg(F.sum("seen").alias("seen")).toArrow()
    counts[table["n_shingles"].to_numpy()] = table["seen"].to_numpy()
    documents = facts.where("seen is null").select("doc_id", "content", "n_shingles", "node", "odd")
    digests = documents.drop("odd")

    # prefix shingles that more than one node has
    rows = texts.mapInArrow(_prefixes(counts, percent), "shingle long, part int, node long, n_shingles int, place int")
    rows = rows.selectExpr("*", "min(node) over (partition by shingle, part) as first",
                           "max(node) over (partition by shingle, part) as last")
    shared = stored(rows.where("part > 0 or first != last").drop("part", "first", "last").distinct())

    # the hub of a shingle is the node that shares most of its prefix: the likely original of edited copies
    central = shared.groupBy("node").agg((-F.count("*") / F.first("n_shingles")).alias("apart"))
    ranked = shared.join(central, "node").selectExpr("shingle", "struct(apart, node, n_shingles, place) as x")
    hubs = ranked.groupBy("shingle").agg(F.min("x").alias("y"))
    summary = documents.groupBy("node").agg(F.min("n_shingles").alias("n"), F.min("odd").alias("odd"))

    def close(pairs: DataFrame) -> DataFrame:
        """Pairs whose sets may still be alike: differing bucket parities bound the difference from below."""
        differing = " + ".join(f"bit_count(x.odd[{i}] ^ y.odd[{i}])" for i in range(PARITY_BITS // 64))
        return (pairs.join(summary.alias("x"), F.expr("a = x.node")).join(summary.alias("y"), F.expr("b = y.node"))
                .where(f"{100 + percent} * ({differing}) <= {100 - percent} * (x.n + y.n)").select("a", "b"))

    tried = stored(close(ranked.join(hubs, "shingle").where("x.node != y.node")
                         .where(_could_match(percent, first=False))
                         .selectExpr("x.node as a", "y.node as b").distinct()))

    # one text stands for each node; an id may have several texts, and a row may be repeated
    first = digests.groupBy("node").agg(F.min(F.struct("doc_id", "content")).alias("of")).select("node", "of.*")
    involved = stored(first.join(shared.select("node").distinct(), "node", "left_semi"))
    known = IdFilter(involved).keep(texts).alias("t").join(
        involved.alias("i"), F.expr("t.doc_id <=> i.doc_id and t.content = i.content")).select("node", "text")
    repeated = digests.groupBy("doc_id", "content").count().where("count > 1")
    known = stored(known if repeated.isEmpty() else known.dropDuplicates(["node"]))

    def verify(pairs: DataFrame) -> DataFrame:
        with_a = pairs.join(known.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        with_both = with_a.join(known.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        return stored(with_both.select("a", "b", "text_a", "text_b").mapInArrow(_verified(percent), "a long, b long"))

    links = verify(tried)
    roots = components(links)

    # pairs that share a prefix shingle but lie in different components so far
    placed = shared.join(roots, "node", "left").selectExpr(
        "shingle", "node", "n_shingles", "place", "coalesce(root, node) as root")
    open_ = placed.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("nodes"),
        F.bit_xor(F.xxhash64("node")).alias("who"), F.min(F.struct("node", "place")).alias("at")).where("low != high")
    # of shingles with the same nodes only the rarest can be the first that two of them share
    open_ = open_.groupBy("nodes", "who").agg(F.min(F.struct("at", "shingle")).getField("shingle").alias("shingle"))
    # a folded summary travels along, so that unlike texts with a common passage never become pairs
    folded = summary.selectExpr("node", *[f"odd[{i}] ^ odd[{i + 4}] ^ odd[{i + 8}] ^ odd[{i + 12}] as odd{i}" for i in range(4)])
    placed = stored(placed.join(open_.select("shingle"), "shingle", "left_semi").join(folded, "node"))
    differing = " + ".join(f"bit_count(x.odd{i} ^ y.odd{i})" for i in range(4))
    unlike = f"{100 + percent} * ({differing}) > {100 - percent} * (x.n_shingles + y.n_shingles)"
    pairs = (placed.alias("x").join(placed.alias("y"), F.expr(
        f"x.shingle = y.shingle and x.root < y.root and not {unlike}"))
        .where(_could_match(percent, first=True)).selectExpr("x.node as a", "y.node as b").distinct())
    done = tried.union(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
    more = verify(close(pairs).join(done, ["a", "b"], "left_anti"))
    roots = components(links.union(more))

    named = digests.join(roots, "node", "left").selectExpr("doc_id", "n_shingles", "coalesce(root, node) as root")
    # without shingles a document stands alone
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "root", "left").selectExpr(
        "doc_id", "cast(n_shingles as long) as n_shingles",
        "if(n_shingles > 0, component_id, doc_id) as component_id")


def similar_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity class of every document of the corpus."""
    return shingle_components(spark.read.parquet(table_path(folder, "documents")))
