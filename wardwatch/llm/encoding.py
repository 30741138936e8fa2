"""Encode texts with a merge-type SentencePiece vocabulary and decode them again.

Pieces are merged as the vocabulary's scores say: an agenda holds every pair
of adjacent symbols that forms a piece, and the best-scored pair (the leftmost
on a tie) is merged until none is left.  No piece of such a vocabulary has a
space mark after another character, so a text falls into segments that never
interact, and each distinct segment is encoded once per worker.  The segments
met in a batch are checked against the ``sentencepiece`` library.

A null or empty text encodes to its begin and end ids and decodes to "".
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.textbytes import blocks, table_path

SPACE = "▁"
CACHED_SEGMENTS = 600_000
"""Segments a worker remembers before it starts afresh (about 150 MB)."""

WORD_SYMBOLS = 40
"""Longest segment merged with a plain list; longer ones use a heap."""

NEVER = float("inf")

_loaded: dict[str, "PieceCodec"] = {}


class PieceCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        ids = range(lib.get_piece_size())
        special = {i for i in ids if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        self.piece = {lib.id_to_piece(i): i for i in ids if i not in special and not lib.is_unused(i)}
        self.cost = {p: -lib.get_score(i) for p, i in self.piece.items()}
        self.byte = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte)}
        self.text_of = {i: p.replace(SPACE, " ") for p, i in self.piece.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.piece):
            raise ValueError("the vocabulary has pieces that span a word boundary")
        # where no piece joins Latin letters to other characters, the two are segments of their own
        latin = "A-Za-zÀ-ÖØ-öø-ɏ"
        mixed = re.compile(f"[{latin}][^{latin}{SPACE}]|[^{latin}{SPACE}][{latin}]")
        apart = not any(mixed.search(p) for p in self.piece)
        self.segment = re.compile(
            f"{SPACE}*[{latin}]+|{SPACE}*[^{latin}{SPACE}]+|{SPACE}+" if apart else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def merge(self, segment: str) -> list[str]:
        """Symbols of a segment after all merges, best-scored pair first."""
        return self._merge_word(segment) if len(segment) <= WORD_SYMBOLS else self._merge_long(segment)

    def _merge_word(self, segment: str) -> list[str]:
        """The agenda as a plain list of costs, one per adjacent pair: quickest for words."""
        symbols = list(segment)
        cost = self.cost.get
        agenda = [cost(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(symbols[i] + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + symbols[i], NEVER)
        return symbols

    def _merge_long(self, segment: str) -> list[str]:
        """The agenda as a heap over linked symbols, for segments of any length."""
        symbols: list[str | None] = list(segment)
        n = len(symbols)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        cost = self.cost
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in cost:
                agenda.append((cost[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = right[i] if symbols[i] is not None else n
            if j >= n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = pair, None
            right[i] = k = right[j]
            if k < n:
                left[k] = i
                if (after := pair + symbols[k]) in cost:
                    heapq.heappush(agenda, (cost[after], i, after))
            if (h := left[i]) >= 0 and (before := symbols[h] + pair) in cost:
                heapq.heappush(agenda, (cost[before], h, before))
        return [s for s in symbols if s is not None]

    def segment_ids(self, segment: str) -> list[int]:
        out: list[int] = []
        for symbol in self.merge(segment):
            if symbol in self.piece:
                out.append(self.piece[symbol])
            else:
                out.extend(self.byte[b] for b in symbol.encode())
        return out

    def ids_text(self, ids: list[int]) -> str:
        """Text of ids; runs of byte ids are read as UTF-8."""
        parts, pending = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                pending.append(self.byte_of[i])
                continue
            if pending:
                parts.append(pending.decode(errors="replace"))
                pending.clear()
            parts.append(self.text_of[i])
        return "".join(parts) + pending.decode(errors="replace")

    def _learn(self, new: list[str]) -> None:
        """Encode and decode new segments and compare their ids with the library's."""
        mark = "\n"  # a lone byte symbol before the segment keeps the library's leading space apart
        head = self.library.encode(mark)
        theirs = self.library.encode([mark + s.replace(SPACE, " ") for s in new], num_threads=1)
        for segment, other in zip(new, theirs):
            ids = self.segment_ids(segment)
            if head + ids != other:
                raise ValueError(f"ids differ from the library's for {segment!r}")
            self.ids[segment] = array("I", ids).tobytes()
            self.texts[segment] = self.ids_text(ids)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Little-endian 32-bit ids of a text with begin and end ids, and the decoded text."""
        begin, end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        if not text:
            return begin + end, ""
        segments = self.segment.findall(SPACE + text.replace(" ", SPACE))
        if new := [s for s in set(segments) if s not in self.ids]:
            if len(self.ids) + len(new) > CACHED_SEGMENTS:
                self.ids.clear()
                self.texts.clear()
                new = list(set(segments))
            self._learn(new)
        decoded = "".join(map(self.texts.__getitem__, segments))
        return begin + b"".join(map(self.ids.__getitem__, segments)) + end, decoded[1:]


def codec(model_file: str) -> PieceCodec:
    """The worker's codec for a vocabulary file sent with ``SparkContext.addFile``."""
    if model_file not in _loaded:
        with open(SparkFiles.get(model_file), "rb") as f:
            _loaded[model_file] = PieceCodec(f.read())
    return _loaded[model_file]


def ship_model(spark: SparkSession, model_path: str) -> str:
    """Send a vocabulary file to every executor and return the name it has there."""
    spark.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def encode_documents(docs: DataFrame, model_path: str, with_ids: bool = False, with_text: bool = False) -> DataFrame:
    """Encode every text: token count, digests of ids and decoded text, and on request both themselves.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, when asked
    for, ``ids`` (array of int) and ``decoded``.
    """
    name = ship_model(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(name)
        for batch in batches:
            for part in blocks(batch):
                out = [pieces.encode(t or "") for t in part["text"].to_pylist()]
                columns = {
                    "doc_id": part["doc_id"],
                    "n_tokens": pa.array([len(i) // 4 for i, _ in out], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i, _ in out], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for _, t in out], pa.string()),
                }
                if with_ids:
                    columns["ids"] = pa.array([array("I", i).tolist() for i, _ in out], pa.list_(pa.int32()))
                if with_text:
                    columns["decoded"] = pa.array([t for _, t in out], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>" * with_ids + ", decoded string" * with_text
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, with the piece vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
