"""Operators whose results can be recomputed by brute force on small rows."""

import hashlib
import os
import re
from array import array
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from wardwatch.llm import encoding, ledger, mixing, selection, similar, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_suffix_ranks():
    for seed in range(80):
        x = np.random.default_rng(seed).integers(0, 3, seed % 37 + 1)
        order = sorted(range(len(x)), key=lambda i: list(x[i:]))
        assert np.argsort(suffixes.suffix_ranks(x)).tolist() == order


@pytest.mark.parametrize("runs_per_task", [2000, 1])
def test_repeated_passages(table, odd_texts, runs_per_task):
    seen, want = set(), {}
    for i, text in sorted(odd_texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        want[i] = gone
    docs = table(odd_texts)
    found = {i: np.zeros(len(g), bool) for i, g in want.items()}
    for r in suffixes.repeated_spans(docs, 100, runs_per_task).collect():
        found[r.doc_id][r.start:r.stop] = True
    assert all((found[i] == g).all() for i, g in want.items())
    report = by_id(suffixes.removal_report(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    for i, gone in want.items():
        kept = np.frombuffer((odd_texts[i] or "").encode(), np.uint8)[~gone].tobytes()
        runs = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0
        assert report[i] == (len(gone), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    cut = suffixes.remove_repeats(docs)
    assert cut.columns == docs.columns and by_id(cut, "text")[8][0] == "" and by_id(cut, "text")[1][0] is None


@pytest.mark.parametrize("parts, runs_per_task", [(1, 2000), (5, 1)])
def test_repeated_rows_are_one_document(table, odd_texts, parts, runs_per_task):
    def removed(rows):
        return {(r.doc_id, i) for r in suffixes.repeated_spans(rows, 100, runs_per_task).collect()
                for i in range(r.start, r.stop)}

    docs = table(odd_texts)
    twice = docs.union(docs).repartition(parts)
    assert removed(twice) == removed(docs)
    want = by_id(suffixes.remove_repeats(docs), "text")
    rows = suffixes.remove_repeats(twice).collect()
    assert len(rows) == 2 * len(want) and all((r.text,) == want[r.doc_id] for r in rows)


def test_texts_under_one_id_lose_only_their_own_passages(table, prose):
    shared, own, other = (" ".join(prose(seed, 80)) for seed in (21, 22, 23))
    docs = table({1: shared}).union(table({2: shared})).union(table({2: own + other}))
    assert sorted(r.text for r in suffixes.remove_repeats(docs).collect()) == sorted([shared, "", own + other])


def test_near_copies_keep_a_repeated_row_once(spark, table, odd_texts):
    docs = table(odd_texts)
    want = sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert len(set(want)) == len(want)
    kept = corpus_pipeline.drop_near_copies(spark, docs.union(docs), "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == want


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_of(rows):
    """Size and class of every (id, text), by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = [i for i, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return sorted((i, len(s), r) for (i, _), s, r in zip(rows, sets, root))


def found_components(docs):
    return sorted(map(tuple, similar.shingle_components(docs).collect()))


def test_shingle_components(table, odd_texts, prose):
    texts = dict(odd_texts)
    core = prose(9, 60)
    for i in range(40):  # a family of edited copies around one original
        words = list(core)
        words[i % 60], words[(7 * i) % 60] = f"edit{i}", f"more{i}"
        texts[100 + i] = " ".join(words)
    texts[99] = " ".join(core)
    assert found_components(table(texts)) == components_of(list(texts.items()))


def test_relatives_link_only_when_alike_enough(table, prose):
    core, texts = prose(31, 200), {}
    for i in range(120):  # related texts, from clearly alike to clearly not, some of them near copies of each other
        words, group = list(core), i % 30
        for k in range(2 + group % 9):
            words[(37 * k + 11 * group) % 200] = f"own{group}x{k}"
        if i >= 30:
            words[(i * 13) % 200] = f"late{i}"
        texts[i] = " ".join(words)
    want = components_of(list(texts.items()))
    assert 5 < len({root for _, _, root in want}) < 60
    assert found_components(table(texts)) == want


def test_repeated_rows_and_ids_link_by_their_own_text(table, prose):
    one, two = prose(41, 90), prose(42, 90)
    rows = [(1, " ".join(one)), (1, " ".join(one)), (3, " ".join(one[:85])), (4, " ".join(two)), (5, " ".join(two[3:])),
            (5, " ".join(two[3:])), (6, " ".join(prose(43, 90)))]
    docs = table(dict(rows[:1]))
    for row in rows[1:]:
        docs = docs.union(table(dict([row])))
    assert found_components(docs) == components_of(rows)
    mixed = table({7: " ".join(one)}).union(table({7: " ".join(prose(44, 90))})).union(table({8: " ".join(one[2:])}))
    sizes = {n: root for _, n, root in found_components(mixed)}
    assert sizes == {86: 7, 84: 7}


def test_rule_counts(table, odd_texts):
    found = by_id(selection.rule_counts(table(odd_texts)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in odd_texts.items():
        words = WORD.findall(text or "")
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(grams)
        covered = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert found[i] == (len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")),
                            len(lines) - len(set(lines)), len(covered)), i


def test_encoding_matches_the_library(table, odd_texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = __import__("sentencepiece").SentencePieceProcessor(model_file=model)
    texts = odd_texts | {50: "a▁b", 51: "<s> <0x41>", 52: "z" * 3000, 53: "x=='y';//1234"}
    found = encoding.encode_documents(table(texts), model, with_ids=True, with_text=True)
    for r in found.collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids == ids and r.n_tokens == len(ids) and r.decoded == library.decode(ids)
        assert r.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()


def test_mix_meets_targets(spark, prose):
    rows = [(i, " ".join(prose(i, 5 + i * 7 % 90)), None if i % 10 == 9 else f"s{i % 10 // 3}") for i in range(600)]
    rows += [(1000, None, "s0"), (1001, "", "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    rows = mixed.join(docs, "doc_id").collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert target["void"] == 0 and all(abs(taken[s] - t) <= 0.02 * t + 1 for s, t in target.items())
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(3)).collect())


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by weight, where a source at its cap leaves the rest to the others."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, open_to = {}, set(sizes)
    while open_to:
        level = (sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in open_to)
        full = {s for s in open_to if weight[s] * level > most * sizes[s]}
        target |= {s: most * sizes[s] if full else weight[s] * level for s in full or open_to}
        open_to -= full or open_to
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 50, "b": 20, "c": 10}, {"a": 30, "b": 30, "c": 30, "d": 30}, {"a": 1, "b": 1, "c": 90, None: 5},
    {"a": 4, "b": 400, "c": 0, "d": 4, "e": 60, None: 60}, {"a": 7}])
def test_source_targets(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    assert {r.source: r.target for r in mixing.source_targets(rows).collect()} == pytest.approx(shared_out(sizes))


def test_repeated_rows_share_their_copies(table, prose):
    texts = {i: " ".join(prose(i, 20 + i)) for i in range(12)}
    docs = table(texts, source={i: "ab"[i % 2] for i in texts})
    twice = docs.union(docs).withColumn("spans", docs["doc_id"] * 2)
    want = Counter()
    for r in mixing.mix_sources(twice).collect():
        want[r.doc_id] += r.copies
    mixed = mixing.repeat_documents(suffixes.remove_repeats(twice))
    assert mixed.columns == twice.columns and Counter(r.doc_id for r in mixed.collect()) == +want


def test_ledger_counts_a_batch_once(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, change string, tokens long, prior_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None),
                                   (None, None, "v1", "insert", 3, None)], schema)
    second = spark.createDataFrame([("a", "en", "v1", "revise", 12, 10), (None, None, "v1", "delete", None, 3)], schema)
    path = str(tmp_path)
    assert ledger.commit_batch(first, path, "1") and not ledger.commit_batch(first, path, "1")
    assert ledger.commit_batch(second, path, "2") and not ledger.commit_batch(second, path, "2")
    assert [tuple(r) for r in ledger.totals(spark, path).collect()] == [("a", "en", "v1", 2, 17)]


def test_empty_tables(table):
    empty = table({1: "x"}).where("doc_id < 0")
    for result in (suffixes.removal_report(empty), similar.shingle_components(empty), mixing.mix_sources(empty),
                   selection.select_documents(empty, empty)):
        assert result.count() == 0
