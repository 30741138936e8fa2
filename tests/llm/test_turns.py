"""Conversation repair against an exhaustive search over edits."""

import hashlib
import heapq
import random
import re

import pytest

from wardwatch.llm import turns

BEGUN = re.compile("s?(ua)*u?")
SOUND = re.compile("(s?(ua)+)?")


def cheapest(codes):
    """Uniform-cost search over whole role strings: cost, edits and roles of the best repair."""
    faults, roles = codes[::2], codes[1::2]
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, out = heapq.heappop(heap)
        if i == len(faults) and SOUND.fullmatch(out):
            return cost, edits, out
        if (i, out[-1:]) in done:
            continue
        done.add((i, out[-1:]))
        steps = [(3, "I", i, r) for r in "ua"]
        if i < len(faults):
            steps.append((4, "D", i + 1, ""))
            if faults[i] not in "bd":
                more = 3 * (faults[i] == "t")
                steps += [(more, "K", i + 1, roles[i])] * (roles[i] in "sua")
                steps += [(more + 3, "R", i + 1, r) for r in "ua"]
        for more, edit, j, role in steps:
            if not role or BEGUN.fullmatch(out + role):
                heapq.heappush(heap, (cost + more, edits + edit, j, out + role))


def test_repairs_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(2000):
        codes = "".join(rng.choice("---btd") + rng.choice("suuaa x") for _ in range(rng.randint(0, 8)))
        cost, edits, roles, _ = turns.repair_whole(codes)
        assert (cost, edits, roles.replace("-", "")) == cheapest(codes)


# conversations made up for the test
TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (3, "assistant", "cut of")],
    3: [(None, None, "odd."), (None, "user", None), (5, "user", " \t\n")],
    4: [(0, "assistant", "First.\n "), (1, "user", "Second?"), (2, "system", "Late.")],
    5: [(i, ("user", "assistant", "user")[i % 3], f"Turn {i}" + "." * (i % 5 > 0)) for i in range(150)],
}


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, codes, counts = set(), "", dict.fromkeys("bdt", 0)
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "-"
        seen.add((role, text))
        codes += fault + (role[:1] or " ")
        if fault != "-":
            counts[fault] += 1
    initials = codes[1::2]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, edits, out = cheapest(codes)
    source, roles, kept = iter(rows), iter(out), []
    for edit in edits:
        _, role, text = next(source) if edit != "I" else (None, "", "")
        if edit != "D":
            new = {"u": "user", "a": "assistant", "s": "system"}[next(roles)]
            kept.append((role if edit == "K" else new, text))
    sha = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return (gaps, *counts.values(), illegal, cost, edits, sha), kept


@pytest.fixture()
def talks(spark):
    return spark.createDataFrame([(c, *r, "x") for c, rows in TALKS.items() for r in rows],
                                 "conv_id long, turn int, role string, text string, fault string")


def test_report_and_repaired_turns(talks):
    report = {r.conv_id: r for r in turns.repair_report(talks).collect()}
    repaired = {}
    for r in sorted(turns.repaired_turns(talks).collect()):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert report.keys() == TALKS.keys()
    for conv, rows in TALKS.items():
        want, kept = expected(rows)
        r = report[conv]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) == want
        assert repaired.get(conv, []) == kept


def test_no_turns(talks):
    assert turns.repair_report(talks.limit(0)).collect() == []
