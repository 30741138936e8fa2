"""Byte-pair encoding against the tokenizers library."""

import hashlib
import os
import random

import pytest

from wardwatch.llm import bytepairs

PIECES = ["a", "e", "the", "ing", "'s", "'LL", "é", "É", "é", "日", "본", "😀", " ", "\n", "\x1c", "\x85", "　", "İ", "Σ",
          "1", "²", "_", "-", "<|endoftext|>", "<|STARTOFTEXT|>", "<|", "\x00", "ﬁ", "각", "ǅ", "—"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def test_ids_and_text_equal_the_library(path, library):
    codec, rng = bytepairs.PairCodec(path), random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += ["ha" * 3000 + "日本" * 500, "".join(rng.choices("etaoinshrdlu", k=5000))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_cuts_are_certain(path):
    codec = bytepairs.PairCodec(path)
    inside = "\n".join(token.removesuffix(codec.end) for token in codec.id_of)
    word = "qzxjvkitchenwqrsrtlessness"
    fragments = codec.cut(word)
    assert "".join(fragments) == word and len(fragments) > 1
    assert all(a[-1] + b[0] not in inside for a, b in zip(fragments, fragments[1:]))


def test_documents(table, odd_texts, path, library):
    rows = bytepairs.encode_documents(table(odd_texts), path, with_ids=True, with_text=True).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        ids = library.encode(odd_texts[r.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert (r.ids, r.decoded, r.n_tokens) == (ids, text, len(ids))
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bytepairs.encode_documents(table(odd_texts).limit(0), path).collect() == []
