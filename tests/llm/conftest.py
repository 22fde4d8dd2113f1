import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, start string, digest string, n int, kept string"

#: A made-up vocabulary, so that texts share words but no passages by chance.
WORDS = [a + b + c for a in ("ba", "de", "fi", "ko", "mu") for b in ("lan", "rit", "sop", "ven") for c in ("", "da", "er", "os")]


def prose(seed: int, n_words: int) -> str:
    """Made-up sentences, four to a line."""
    rng = random.Random(seed)
    out, left, n = [], n_words, 0
    while left > 0:
        size = min(left, rng.randint(6, 14))
        out.append(" ".join(rng.choice(WORDS) for _ in range(size)).capitalize() + ".")
        left, n = left - size, n + 1
        out.append("\n" if n % 4 == 0 else " ")
    return "".join(out).strip()


@pytest.fixture(scope="session")
def table(spark):
    """A documents table of (doc_id, text) pairs, with further columns whose
    names the operators use themselves."""

    def make(rows):
        full = [(i, t, "en", None, None if t is None else len(t), "x", "x", "x", 1, "x") for i, t in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null ID, null and blank texts, a repeated row, one ID with two texts, equal
    texts, text without words, characters outside the usual plane, a very long
    line and a very long word."""
    same = prose(1, 120)
    return [
        (None, prose(2, 80)), (1, None), (2, ""), (3, " \n\t\n "), (4, same), (4, same), (5, same), (6, prose(3, 60)), (6, prose(4, 60)),
        (7, "!!! ... ---"), (8, "\U0001f600 é ß \U0001f600\n" * 3), (9, prose(5, 20_000).replace("\n", " ")), (10, "x" * 100_000), (-5, "one two"), (0, "\n\n\n"),
    ]
