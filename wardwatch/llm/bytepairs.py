"""Encode texts with a byte-pair vocabulary that marks word ends, and decode them again.

Two bytes that stand next to each other in no vocabulary entry can never end
up in one token, so a cut between them is certain before any merge is tried.
Words are split at all such cuts, the fragments are encoded independently and
their tokens are put together again.  Fragments stay short even where a text
has no spaces, and each distinct word is encoded once per worker.

The vocabulary is a ``tokenizers`` file whose text is composed, lower-cased
and split into letters, single digits and other signs before merging.  The
names of its special tokens are found in the raw text, as the library does.

A null or empty text, or one of white space alone, has no ids and decodes to
"".  Repeated rows each get a row of their own.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.encoding import ship_model
from wardwatch.llm.textbytes import blocks, table_path

CACHED_WORDS = 400_000
"""Words a worker remembers before it starts afresh (about 150 MB)."""

CACHED_LENGTH = 100
"""Longest word, in characters, that is remembered."""

SHORT_FRAGMENT = 40
"""Longest fragment merged with a plain list; longer ones use a heap."""

NEVER = 1 << 60

# The words the library splits off in composed, lower-cased text, with Unicode white space spelled out.
PRETOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\p{L}\p{N}]+")

# Latin letters and general punctuation: composed and lower-cased alike in every Unicode version.
LATIN = re.compile("[\x00-\u024f\u2010-\u205e\u20ac]*")

_loaded: dict[str, "PairCodec"] = {}


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class PairCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        self.normalize, self.pretokenize = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.id_of: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_of = {i: t for t, i in (self.id_of | self.special).items()}
        self.special_name = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letter = {i: c for i, c in enumerate(byte_letters())}
        entries = [token.removesuffix(self.end) for token in self.id_of]
        self.inner_pairs = {pair for entry in entries for pair in zip(entry, entry[1:])}
        self.start_afresh()

    def start_afresh(self) -> None:
        """Forget all words.  A special token is known by its name, which no word equals."""
        self.ids = {name: str(i) for name, i in self.special.items()}
        self.texts = {name: name for name in self.special}

    def cut(self, word: str) -> list[str]:
        """Fragments of a word (in byte letters) between its certain cuts."""
        inner = self.inner_pairs
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in inner]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge the pair of lowest rank, the leftmost on a tie, until no pair has one."""
        if len(symbols) > SHORT_FRAGMENT:
            return self._merge_long(symbols)
        rank = self.rank.get
        waiting = [rank(p, NEVER) for p in zip(symbols, symbols[1:])]
        while waiting and (best := min(waiting)) < NEVER:
            i = waiting.index(best)
            symbols[i] += symbols.pop(i + 1)
            del waiting[i]
            if i < len(waiting):
                waiting[i] = rank((symbols[i], symbols[i + 1]), NEVER)
            if i:
                waiting[i - 1] = rank((symbols[i - 1], symbols[i]), NEVER)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same with a heap over linked symbols, for fragments of any length."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, str, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n and (r := self.rank.get((symbols[i], symbols[j]))) is not None:
                heapq.heappush(heap, (r, i, symbols[i], symbols[j]))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s in symbols if s]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word: its fragments are merged apart; only the last one ends the word."""
        out: list[int] = []
        fragments = self.cut(word.encode().decode("latin-1").translate(self.letter))
        for k, fragment in enumerate(fragments, 1):
            symbols = list(fragment)
            if k == len(fragments):
                symbols[-1] += self.end
            out += [self.id_of[s] for s in self.merge(symbols)]
        return out

    def words(self, text: str) -> list[str]:
        """Words of a text without special tokens, composed and lower-cased."""
        if text.isascii():
            return PRETOKENS.findall(text.lower())
        if LATIN.fullmatch(text):
            return PRETOKENS.findall(unicodedata.normalize("NFC", text).lower())
        text = self.normalize(text)
        return [text[a:b] for _, (a, b) in self.pretokenize(text)]

    def decode(self, ids: list[int]) -> str:
        """Tokens of the ids, parted by one space: the vocabulary has no decoder of its own."""
        return " ".join([self.token_of[i] for i in ids])

    def encode(self, text: str) -> tuple[str, str]:
        """Decimal ids of a text, parted by one space, and the decoded text."""
        parts = self.special_name.split(text) if self.special_name and "<" in text else [text]
        words: list[str] = []
        for k, part in enumerate(parts):
            words += [part] if k % 2 else self.words(part)  # every other part is a special token
        if new := set(words).difference(self.ids):
            if len(self.ids) + len(new) > CACHED_WORDS:
                self.start_afresh()
                new = set(words).difference(self.ids)
            for word in new:
                ids = self.word_ids(word)
                self.ids[word] = " ".join(map(str, ids))
                self.texts[word] = self.decode(ids)
        out = " ".join(map(self.ids.__getitem__, words)), " ".join(map(self.texts.__getitem__, words))
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.ids[word], self.texts[word]
        return out


def codec(model_file: str) -> PairCodec:
    """The worker's codec for a vocabulary file sent with ``SparkContext.addFile``."""
    if model_file not in _loaded:
        _loaded[model_file] = PairCodec(SparkFiles.get(model_file))
    return _loaded[model_file]


def encode_documents(docs: DataFrame, model_path: str, with_ids: bool = False, with_text: bool = False) -> DataFrame:
    """Encode every text: token count, digests of ids and decoded text, and on request both themselves.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, when asked
    for, ``ids`` (array of int) and ``decoded``.  The first digest is taken
    over the decimal ids, parted by one space.
    """
    name = ship_model(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = codec(name)
        for batch in batches:
            for part in blocks(batch):
                out = [pairs.encode(t or "") for t in part["text"].to_pylist()]
                columns = {
                    "doc_id": part["doc_id"],
                    "n_tokens": pa.array([i.count(" ") + 1 if i else 0 for i, _ in out], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(i.encode()).hexdigest() for i, _ in out], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for _, t in out], pa.string()),
                }
                if with_ids:
                    columns["ids"] = pa.array([list(map(int, i.split())) for i, _ in out], pa.list_(pa.int32()))
                if with_text:
                    columns["decoded"] = pa.array([t for _, t in out], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>" * with_ids + ", decoded string" * with_text
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, with the word vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
