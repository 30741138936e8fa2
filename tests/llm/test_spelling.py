"""Spelling groups against a comparison of every word with every other."""

import random
import re
from collections import Counter

import pytest

from wardwatch.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def groups(texts):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[w]:
            form[w] = best
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return out


@pytest.mark.parametrize("symbols", [2, 9])
def test_groups(table, odd_texts, monkeypatch, symbols):
    monkeypatch.setattr(spelling, "symbols_for", lambda words: symbols)
    rng = random.Random(5)
    # made-up misspellings of a few words, and a chain of forms
    made = [w for stem in ("garden", "Straße", "ÉTUDES", "window", "x" * 300) for _ in range(40)
            for w in (stem, stem[:rng.randint(0, 3)] + rng.choice(["", "q", "é"]) + stem[3:])]
    chain = ["lantern"] * 60 + ["lanterm"] * 30 + ["lantermo"] * 12 + ["lantrmo"] * 6 + ["lntrmo"] * 3
    texts = odd_texts | {100: " ".join(made), 101: "-".join(chain), 102: "GARDEN garden gardens gardens gardens"}
    rows = spelling.spelling_variants(table(texts)).collect()
    assert {tuple(r) for r in rows} == groups(texts.values()) and len(rows) == len({r.word for r in rows})
    assert {r.word: r.root for r in rows}["lntrmo"] == "lantern"


def test_no_words(table):
    assert spelling.spelling_variants(table({1: None, 2: "", 3: "a b c"})).collect() == []


def test_no_join_sends_a_whole_table_to_every_executor(table):
    docs = table({1: "garden garden garden gardens gardens gardens"})
    near = spelling.near_words(spelling.word_counts(docs))
    for joined in (near, spelling.spelling_variants(docs)):
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
