"""Group spelling variants: words one edit apart, each led back to its commonest form.

Comparing every word with every other is out of the question, and so is
writing down all strings one edit away from a word.  Letters are therefore
first hashed to a few symbols.  Words one edit apart have reduced words that
are equal or one edit apart, and over a few symbols the full neighbourhood of
a reduced word is small.  The neighbourhoods are joined with the reduced
vocabulary, and the words behind each match are verified letter by letter.

Neighbourhoods are compared as 64-bit hashes; a chance match is dropped by the
verification, so the result is exact.  The number of symbols follows the size
of the vocabulary, which keeps the words behind one reduced word few.

All joined tables grow with the vocabulary.  Their files are so small for their
number of rows that Spark would send whole tables to every executor, which runs
out of memory; the joins therefore ask for sorting and merging.

A word is a longest run of letters (A to Z and U+00C0 to U+00FF) with only A
to Z lower-cased.  Null and empty texts have no words; repeated rows count
each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.steps import stored
from wardwatch.llm.textbytes import blocks, mix

SHORTEST = 5
"""Letters a word needs to take part."""

LEAST_USES = 3
"""Occurrences a word needs to take part."""

LEAD = 2
"""How many times as common as a word its form must be."""

COUNTED_WORDS = 400_000
"""Distinct words a task counts before it hands them on (about 60 MB)."""

WORDS_TOGETHER = 50
"""Words that may share one reduced word of the shortest length, were all of that length."""

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))

_CODES = np.random.default_rng(7).integers(0, 2**62, 128, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 2**64))

NEIGHBOUR_BYTES = 1 << 24
"""Size of the arrays in which neighbourhoods are built."""


def word_counts(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word, n``: occurrences of every word of at least ``shortest`` letters in column ``text``."""
    run = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()),
                                              "n": pa.array(list(seen.values()), pa.int64())})
            seen.clear()
            return out

        for batch in batches:
            for part in blocks(batch):
                text = "\n".join([t for t in part["text"].to_pylist() if t])
                seen.update(run.findall(text.encode().lower().decode()))  # lower-casing bytes changes A to Z alone
                if len(seen) > COUNTED_WORDS:
                    yield handed_on()
        yield handed_on()

    partial = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def symbols_for(words: int) -> int:
    """Symbols needed so that few of ``words`` words share one reduced word of the shortest length."""
    return min(len(_CODES) - 1, max(4, round((words / WORDS_TOGETHER) ** (1 / SHORTEST))))


def reduced(word: str | F.Column, symbols: int) -> F.Column:
    """The word with every letter replaced by one of ``symbols`` symbols, the characters from "0" on."""
    return F.translate(word, LETTERS, "".join(chr(48 + mixed % symbols) for mixed in
                                              mix(np.arange(1, len(LETTERS) + 1, dtype=np.uint64)).tolist()))


def neighbourhood(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Hashes of every reduced word at most one edit from each row of ``codes``; the row's own comes first.

    ``codes`` holds words of one length, a symbol number per letter.  A word
    hashes to the sum of its symbols' codes times a power per place, so each
    edit changes the sum in one place and shifts what follows.
    """
    n, length = codes.shape
    power = np.cumprod(np.r_[np.uint64(1), np.full(length, _STEP, np.uint64)])
    before = np.zeros((n, length + 1), np.uint64)
    np.cumsum(_CODES[codes] * power[:length], axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    kinds = _CODES[:symbols]
    deleted = before[:, :-1] + (whole - before[:, 1:]) * _BACK
    replaced = whole[:, :, None] + (kinds - _CODES[codes][:, :, None]) * power[:length, None]
    inserted = (before + (whole - before) * np.uint64(_STEP))[:, :, None] + kinds * power[:, None]
    return mix(np.concatenate([whole, deleted, replaced.reshape(n, -1), inserted.reshape(n, -1)], axis=1))


def _neighbour_rows(symbols: int):
    """Map reduced words to rows ``own, near``: the word's hash with each distinct hash around it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["reduced"].to_pylist()
            by_length: dict[int, list[str]] = {}
            for w in words:
                by_length.setdefault(len(w), []).append(w)
            for length, same in by_length.items():
                at_once = max(1, NEIGHBOUR_BYTES // (16 * symbols * (length + 1)))
                for i in range(0, len(same), at_once):
                    part = same[i:i + at_once]
                    codes = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(-1, length) - 48
                    around = neighbourhood(codes, symbols)
                    own = around[:, 0].copy()
                    around.sort(axis=1)
                    fresh = np.ones(around.shape, bool)
                    fresh[:, 1:] = around[:, 1:] != around[:, :-1]
                    yield pa.RecordBatch.from_pydict({
                        "own": np.repeat(own, fresh.sum(axis=1)).view(np.int64), "near": around[fresh].view(np.int64)})
    return run


def _own_keys(symbols: int):
    """Map vocabulary rows to the same rows with the hash of their reduced word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["reduced"].to_pylist()
            key = np.zeros(len(words), np.uint64)
            length = np.fromiter(map(len, words), np.int64, len(words))
            for size in np.unique(length):
                rows = np.flatnonzero(length == size)
                codes = np.frombuffer("".join([words[i] for i in rows]).encode("utf-32-le"), np.uint32) - 48
                power = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _STEP, np.uint64)])
                key[rows] = mix((_CODES[codes].reshape(-1, size) * power).sum(axis=1, dtype=np.uint64))
            yield pa.RecordBatch.from_pydict({"word": batch["word"], "n": batch["n"], "key": key.view(np.int64)})
    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two words of the vocabulary that are one edit apart, both ways."""
    symbols = symbols_for(vocabulary.count())
    spelled = vocabulary.withColumn("reduced", reduced("word", symbols))
    keyed = spelled.mapInArrow(_own_keys(symbols), "word string, n long, key long")
    around = spelled.select("reduced").distinct().mapInArrow(_neighbour_rows(symbols), "own long, near long")
    matches = around.join(keyed.select(F.col("key").alias("near"), F.col("word").alias("other"),
                                       F.col("n").alias("other_n")).hint("merge"), "near")
    pairs = matches.join(keyed.hint("merge"), F.col("own") == F.col("key"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    return pairs.where((F.abs(F.length("word") - F.length("other")) <= 1) & one_edit).select(
        "word", "n", "other", "other_n")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead from each word of ``forms`` (``word, form``).

    Every form is more common than its word, so there are no circles, and each
    step doubles the distance that is followed.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(links.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = followed.drop("moved")
        if followed.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least_uses: int = LEAST_USES) -> DataFrame:
    """One row per word used at least ``least_uses`` times: ``word, form, root, n, n_near, form_n``.

    ``n`` counts the word, ``n_near`` the words one edit away.  ``form`` is the
    commonest of these (the first in code-point order on a tie) where it is at
    least ``LEAD`` times as common as the word, with its count ``form_n``;
    else both are null.  ``root`` is where the forms lead in the end, the word
    itself where it has none.
    """
    vocabulary = stored(word_counts(docs, shortest).where(F.col("n") >= least_uses))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = stored(near_words(vocabulary).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best))
    leads = -F.col("best.less") >= LEAD * F.col("n")
    near = near.select("word", "n_near", F.when(leads, F.col("best.other")).alias("form"),
                       F.when(leads, -F.col("best.less")).alias("form_n"))
    led = roots(near.where("form is not null"))
    return vocabulary.join(near.hint("merge"), "word", "left").join(led.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n")
