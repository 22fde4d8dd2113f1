import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import fill_in_middle, lexical_search, toxicity
from tests.llm.conftest import WORDS, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("text", ["", "plain", "é", "aé€\U0001f600b", "\U0001f600" * 3 + "xyz" + "ß" * 2])
def test_multibyte_index_agrees_with_slicing(text):
    raw = text.encode()
    index = fill_in_middle.MultibyteIndex(raw)
    assert index.n_chars == len(text)
    assert [index.bytes_before(n) for n in range(len(text) + 1)] == [len(text[:n].encode()) for n in range(len(text) + 1)]
    assert [index.chars_before(n) for n in range(len(raw) + 1)] == [len(raw[:n].decode(errors="ignore")) for n in range(len(raw) + 1)]


def rearranged(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return "plain", None, None, text
    i, j = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if d % 100 < 20:
        return "spm", i, j - i, f"<S>{text[j:]}<P>{text[:i]}<M>{text[i:j]}"
    return "psm", i, j - i, f"<P>{text[:i]}<S>{text[j:]}<M>{text[i:j]}"


def test_fill_in_middle_is_exact_and_can_be_undone(table, odd_rows):
    texts = ["holds <S> itself", "<P", "<", "S>", "<S<S", "é<" * 9, "\U0001f600", ">a<P", "line\r\nend"]
    rows = [*odd_rows, *((100 + i, texts[i % len(texts)]) for i in range(180))]
    made = fill_in_middle.fill_in_middle(table(rows))
    got = made.withColumn("restored", fill_in_middle.original_text(F.col("output"), F.col("form"))).collect()
    assert [(r.form, r.prefix_chars, r.middle_chars, r.output) for r in got] == [rearranged(i, t) for i, t in rows]
    assert [(r.doc_id, r.n, r.restored) for r in got] == [(i, len(t or ""), t or "") for i, t in rows]
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(table([])).count() == 0


def test_fill_in_middle_cut_by_bytes(table):
    rows = [(i, "é\U0001f600x" * 5) for i in range(60)]
    made = fill_in_middle.fill_in_middle(table(rows), plain_percent=0, unit="bytes")
    got = made.withColumn("restored", fill_in_middle.original_text(F.col("output"), F.col("form"))).collect()
    assert all(r.restored == rows[0][1] and r.form != "plain" for r in got)
    assert len({r.prefix_chars for r in got}) > 8
    with pytest.raises(ValueError, match="unit"):
        fill_in_middle.fill_in_middle(table(rows), unit="words")


def ranked_one_by_one(docs, items, top):
    terms = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in TERM.findall(t or "")]
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(terms(text))
    out = []
    for item_id, words in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words if c[w])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item_id, k + 1, doc_id, -score) for k, (score, _, _, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("tiles", [(256, 1024, 4096, 500_000), (2, 3, 5, 40)])
def test_search_matches_scoring_one_by_one(spark, table, odd_rows, monkeypatch, tiles):
    for name, size in zip(("TILE_ITEMS", "TILE_DOCS", "TILE_TERMS", "PASS_TERMS"), tiles, strict=True):
        monkeypatch.setattr(lexical_search, name, size)
    # Many equal texts, so that ties reach past the last rank.
    docs = [*odd_rows, *((300 - i, prose(i // 8, 30)) for i in range(120)), (400, "ÉCOLE École école 42")]
    items = [(k, prose(k, 25)) for k in range(9)] + [(9, "école École"), (9, WORDS[0]), (10, "nowhere"), (11, None), (None, prose(3, 9)), (0, prose(0, 25)), (12, "")]
    wanted = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, score int")
    got = lexical_search.rank_documents(table(docs), wanted, top=5).collect()
    assert sorted(map(tuple, got), key=str) == ranked_one_by_one(docs, items, 5)


def test_search_of_empty_tables(spark, table, odd_rows):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(table(odd_rows), none).count() == 0
    assert lexical_search.rank_documents(table([]), one).count() == 0
    assert lexical_search.rank_documents(table([(1, "?"), (2, None)]), one).columns == ["item_id", "rank", "doc_id", "score"]


def passages_by_halving(scores):
    """The best passage, the shortest of equals, then those left and right of it."""

    def search(lo, hi):
        sums = [(sum(scores[i:j]), i - j, -i, i, j) for i in range(lo, hi) for j in range(i + 1, hi + 1)]
        best = max(sums, default=(0,))
        return search(lo, best[3]) + [(best[3], best[4] - 1, best[0])] + search(best[4], hi) if best[0] > 0 else []

    return search(0, len(scores))


@pytest.mark.parametrize("seed", range(40))
def test_maximal_passages_match_repeated_search(seed):
    rng = random.Random(seed)
    scores = [rng.choice([-1.5, -1.5, -1.5, 0.7, 1.9, 4.3]) for _ in range(30)]
    places = [i for i, s in enumerate(scores) if s > 0]
    # Gains differ a little, so that no two passages are equal.
    gains = [scores[i] + i / 997 for i in places]
    for i, gain in zip(places, gains, strict=True):
        scores[i] = gain
    got = toxicity.maximal_passages(places, gains, 1.5)
    want = passages_by_halving(scores)
    assert [p[:2] for p in got] == [p[:2] for p in want]
    assert np.allclose([p[2] for p in got], [p[2] for p in want])


#: Made-up words that stand for insults.
INSULTS = ["grobnik", "SNURF", "plotzkopf"]


def labelled(n, seed=0):
    """Made-up texts; every fifth has insults in it and is labelled toxic."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = prose(seed * 10_000 + i, rng.randint(20, 300)).split(" ")
        if i % 5 == 0:
            for _ in range(rng.randint(1, 6)):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_toxicity_of_texts_not_learned_from(spark, table, odd_rows):
    rows = labelled(600)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 2] + [(1, None), (3, 0), (3, 0)], "doc_id long, toxic long")
    docs = [(i, t) for i, t, _ in rows] + [(None if i is None else 1000 + i, t) for i, t in odd_rows]
    got = toxicity.score_toxicity(table(docs), labels).collect()
    assert len(got) == len(docs)
    assert all(0 <= r.score <= 1 for r in got)
    text, truth = dict(docs), {i: t for i, _, t in rows}
    held_out = [r for r in got if r.doc_id in truth and r.doc_id % 2 == 0]
    assert all((r.score >= 0.3) == bool(truth[r.doc_id]) for r in held_out)
    assert all(r.score < 0.3 for r in got if r.doc_id not in truth)
    for r in held_out:
        found = {text[r.doc_id][p.start : p.end] for p in r.passages}
        assert bool(found) == bool(truth[r.doc_id])
        assert all(f.split()[0] in INSULTS and f.split()[-1] in INSULTS for f in found)
        assert all(a.end < b.start for a, b in pairwise(r.passages))


def test_toxicity_without_labels_or_rows(spark, table, odd_rows):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.score_toxicity(table(odd_rows), none).collect()
    assert len(got) == len(odd_rows)
    assert all(r.passages == [] and r.score < 0.3 for r in got)
    clean = spark.createDataFrame([(4, 0), (6, 0)], "doc_id long, toxic int")
    assert all(r.score < 0.3 for r in toxicity.score_toxicity(table(odd_rows), clean).collect())
    assert toxicity.score_toxicity(table([]), clean).count() == 0


def test_toxicity_job_leaves_out_a_quarter(spark, mid_dir):
    got = toxicity.score_documents(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    ranks = np.argsort(np.argsort([r.score for r in got if r.held_out]))
    toxic = np.array([r.toxic == 1 for r in got if r.held_out])
    n = toxic.sum()
    assert (ranks[toxic].sum() - n * (n - 1) / 2) / (n * (~toxic).sum()) > 0.75
