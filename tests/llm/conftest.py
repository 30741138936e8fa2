import random

import pytest

# made-up prose for the tests
SYLLABLES = ["ba", "den", "ko", "lu", "mer", "ni", "pos", "ra", "sti", "tum", "ve", "xo"]


@pytest.fixture()
def prose():
    """Seeded made-up words, so that texts differ but repeat in every run."""
    def words(seed: int, n: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return words


@pytest.fixture()
def table(spark):
    """A document table with columns whose names the operators use themselves."""
    def make(texts: dict, **columns):
        rows = [(i, t, columns.get("lang", {}).get(i, "en"), columns.get("source", {}).get(i, "s"), len(t or ""), 7, "x")
                for i, t in texts.items()]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, score int, node string")
    return make


@pytest.fixture()
def odd_texts(prose):
    base = prose(1, 120)
    edited = base[:60] + ["changed"] + base[61:]
    return {
        0: " ".join(base), 1: None, 2: "", 3: " \n\t ", 4: "one", 5: "ONE", 6: "a b c d", 7: " ".join(edited),
        8: " ".join(base), 9: " ".join(prose(2, 80)), 10: "ha " * 400, 11: " ".join(prose(3, 9000)),
        12: "é ü 日本 😀 ﬁ\x00 end\r\n  x ", 13: "\n".join(["same line here"] * 3), 14: " ".join(prose(2, 80) + base[:40]),
    }
