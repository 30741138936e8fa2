"""Operators that learn or estimate: held-out accuracy, gradients and estimation error on made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardwatch.llm import fingerprints, grading, language, selection, toxicity


def test_network_gradients():
    network = toxicity.WindowNetwork()
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    rng = np.random.default_rng(0)
    x, live = rng.normal(size=(5, 4, len(toxicity.VIEWS))), np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    label = np.array([1.0, 0, 1, 0])

    def loss():
        z = network.logits(x, live)
        return float(np.mean(np.log1p(np.exp(z)) - label * z))

    for name, grad in network.gradients(x, live, label).items():
        value = network.p[name]
        at = tuple(0 for _ in value.shape)
        old = value[at]
        value[at] = old + 1e-2
        up = loss()
        value[at] = old - 1e-2
        down = loss()
        value[at] = old
        assert (up - down) / 2e-2 == pytest.approx(grad[at], abs=1e-3), name


def test_toxicity_on_unseen_texts(spark, prose):
    rng = random.Random(4)
    rows = []
    for i in range(500):
        words, toxic = prose(i, rng.randint(5, 120)), i % 4 == 0
        if toxic:  # made-up insults, often with an ending of their own
            words.insert(rng.randrange(len(words)), "zzgrob" + rng.choice(["", "ler", "nis"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"))
    odd = spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_texts(docs.select("doc_id", "text").union(odd), model).collect()}
    assert got[900].score == got[901].score == 0 and len(got) == 502
    assert np.mean([got[i].predicted == t for i, _, t in rows[400:]]) >= 0.95


def test_grades_and_selection_drop_junk(spark, prose):
    def text(i):
        words = prose(i, 60)
        return " ".join(w + "%%%" for w in words) if i % 5 == 0 else " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(900, None), (901, " ")], "doc_id long, text string")
    ratings = spark.range(300).select(F.col("id").alias("doc_id"), F.expr("if(id % 5 = 0, 0, 1 + id % 2)").alias("grade"))
    rows = grading.grade_documents(docs, grading.fit_grades(docs, ratings)).collect()
    assert all(r.kept == (r.doc_id < 900 and r.doc_id % 5 != 0) for r in rows)
    assert all(0 <= r.expected_grade <= 2 for r in rows)
    assert grading.keep_graded(docs, None).count() == 400  # without ratings only texts without words go
    chosen = selection.select_documents(docs, ratings.where("grade > 0")).collect()
    assert all(r.kept == (r.doc_id < 900 and r.doc_id % 5 != 0) for r in chosen)


def test_languages_on_unseen_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "ta", "mo", "ri"], "bb": ["sch", "ung", "ier", "lich"], "cc": ["ção", "lh", "eiro", "nh"]}
    rows = []
    for i in range(300):
        lang = "abc"[i % 3] * 2
        rows.append((i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang))
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 200"))
    got = {r.doc_id: r.lang_pred for r in language.label_languages(docs, model).collect()}
    assert got[900] == got[901] == "und"
    assert np.mean([got[i] == lang for i, _, lang in rows[200:]]) >= 0.98


def test_fingerprints_estimate_jaccard(table, odd_texts):
    texts = odd_texts | {20 + i: odd_texts[11][:900 * i] for i in range(1, 8)}
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(table(texts), 64).collect()}
    order = sorted(texts, reverse=True)
    errors = []
    for a, b in zip(order, order[1:] + order[:1]):
        text, third = texts[a] or "", len(texts[a] or "") // 3
        edited = text[:len(text) - third] + (texts[b] or "")[:third]
        x, y = Counter(text.split()), Counter(edited.split())
        assert rows[a].n_chars == len(text)
        if x and y:
            errors.append(rows[a].near_edited - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.06 and max(map(abs, errors)) < 0.3
    assert rows[0].fingerprint == rows[8].fingerprint != rows[9].fingerprint
    assert rows[1].fingerprint == rows[2].fingerprint


@pytest.mark.parametrize("range_rows", [1000, 1])
def test_fingerprints_across_ranges_and_of_repeated_rows(table, odd_texts, monkeypatch, range_rows):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", range_rows)
    docs = table(odd_texts).union(table({4: "one", 8: "another text"}))
    rows = fingerprints.edited_fingerprints(docs, 16).collect()
    order = sorted([*odd_texts.items(), (4, "one"), (8, "another text")], key=lambda r: (-r[0], r[1] or ""))
    want = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == sorted(want)
    of = {(i, sha): t or "" for (i, _, sha), (_, t) in zip(want, order)}
    own = {of[r.doc_id, r.edited_sha256]: r.fingerprint for r in rows}
    for (i, _, sha), (_, after) in zip(want, order[1:] + order[:1]):
        mine, other = ([own[t][k:k + 8] for k in range(0, 128, 8)] for t in (of[i, sha], after or ""))
        near = [r.near_next for r in rows if (r.doc_id, r.edited_sha256) == (i, sha)]
        assert np.mean([a == b for a, b in zip(mine, other)]) == near[0]
