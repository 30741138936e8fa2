"""Vectorised views of text columns: bytes, word spans and 64-bit span hashes.

The corpus operators that run in Arrow batches share this module.  A text
column is seen as one byte array with row offsets, so words, n-grams and
windows of thousands of documents are found with a handful of numpy calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
"""Text handled at once: bounds the arrays of a task whatever the batch size."""

_SEED = np.random.default_rng(20240229)
BYTE_CODES = _SEED.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
"""One odd 64-bit code per byte value."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
"""Maps the ASCII capitals to small letters and keeps every other byte."""

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
"""The bytes that separate words."""

_STEP = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can be used."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        step = _STEP if kind == "up" else pow(_STEP, -1, 2**64)
        run = np.full(max(n, BLOCK_BYTES + 2), step, np.uint64)
        run[0] = 1
        _powers[kind] = np.cumprod(run)
    return _powers[kind][:n]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the column's UTF-8 bytes and its row offsets; a null row is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    off = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[off[0]:off[-1]], off - off[0]


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row slices of at most ``limit`` text bytes (a longer row stands alone)."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size.astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_spans(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (plus the total)."""
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[off] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, off)


def prefix_sums(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running sums from which ``span_hash`` gets the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power("up", len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes have equal hashes wherever they stand."""
    down = _power("down", len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def rows_of(first: np.ndarray) -> np.ndarray:
    """Row index of every word, from the first-word indexes of ``word_spans``."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"
