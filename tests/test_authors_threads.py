import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.functions.ids import ID_EPOCH_MS
from postpulse.operators import hashtag_sets, shifts, threads
from postpulse.sources import tables

START = dt.datetime(2029, 3, 7, tzinfo=dt.timezone.utc)


def post_id(minutes: float, seq: int = 0) -> int:
    return (int((START.timestamp() + 60 * minutes) * 1000) - ID_EPOCH_MS << 22) + seq


def fetched(spark, rows):
    """Made-up posts: (ID, author, hashtags, ID replied to), each fetched once."""
    rows = [(str(i), (a,) if a else None, tags, None if to is None else str(to), START) for i, a, tags, to in rows]
    return spark.createDataFrame(rows, "id_str string, author struct<id: bigint>, hashtags array<string>, in_reply_to_status_id_str string, fetched_at timestamp")


def closed_by_trying_all(lists, min_posts):
    tags = sorted(set().union(*lists))
    counts = {}
    for size in range(1, len(tags) + 1):
        for chosen in itertools.combinations(tags, size):
            n = sum(set(chosen) <= t for t in lists)
            if n >= min_posts:
                counts[chosen] = n
    return {s: n for s, n in counts.items() if not any(set(s) < set(t) and m == n for t, m in counts.items())}


@pytest.mark.parametrize("seed", range(4))
def test_hashtag_sets_match_trying_all(spark, seed):
    rng = random.Random(seed)
    groups = [["B", "a", "f"], ["c", "d"], ["e"]]
    posts = []
    for i in range(60):
        tags = [t for g in groups if rng.random() < 0.5 for t in g if rng.random() < 0.85]
        posts.append([*tags, *(["always"] if seed == 3 else [])])
    odd = [None, [None, "", "a", "A"], []]
    got = hashtag_sets.hashtag_sets(fetched(spark, [(i + 1, 1, t, None) for i, t in enumerate(posts + odd)]), min_posts=5).collect()
    lists = [{t.lower() for t in p} for p in posts] + [set(), {"a"}, set()]
    share = {t: n / len(lists) for t, n in Counter(t for tags in lists for t in tags).items()}
    want = {s: n for s, n in closed_by_trying_all([t for t in lists if t], 5).items() if len(s) > 1}
    assert {tuple(r.hashtags): r.n_posts for r in got} == want
    assert len(got) == len(want)
    assert all(np.isclose(r.lift, r.n_posts / len(lists) / np.prod([share[t] for t in r.hashtags])) for r in got)


def test_hashtags_of_a_bot_are_one_set(spark):
    tags = [f"tag{i:02d}" for i in range(40)]
    rows = [(i + 1, 1, tags, None) for i in range(9)] + [(100 + i, 2, tags[:1], None) for i in range(9)]
    assert [(r.hashtags, r.n_posts) for r in hashtag_sets.hashtag_sets(fetched(spark, rows)).collect()] == [(tags, 9)]
    assert hashtag_sets.hashtag_sets(fetched(spark, [])).count() == 0


def places_by_climbing(parents):
    roots = set()
    for start in parents:
        path, at = [], start
        while at in parents and at not in path:
            path.append(at)
            at = parents[at]
        if at in path:
            roots.add(min(path[path.index(at) :]))
    places = {}
    for start in set(parents) - roots:
        at, depth = start, 0
        while at in parents and at not in roots:
            at, depth = parents[at], depth + 1
        places[start] = (at, depth)
    return places


@pytest.mark.parametrize("seed", range(3))
def test_thread_places_match_climbing_one_by_one(spark, seed):
    rng = random.Random(seed)
    parents = {i: rng.randint(-20, 60) for i in rng.sample(range(60), 40)}
    parents |= {100: 100, 201: 202, 202: 203, 203: 201, 204: 202, 205: 204}  # loops, and replies to one
    parents |= {i: i + 1 for i in range(300, 345)} | {i: 999 for i in range(400, 420)}  # a long chain, one missing post
    got = threads.thread_places(spark.createDataFrame(list(parents.items()), "id long, parent long")).collect()
    assert {r.id: (r.root, r.depth) for r in got} == places_by_climbing(parents)
    assert len(got) == len({r.id for r in got})


def test_reply_threads(spark):
    rows = [(1, 1, [], None), (2, 1, [], 1), (3, 1, [], " 02"), (4, 1, [], 77), (5, 1, [], "077"), (6, 1, [], "x"), (7, 1, [], 8), (8, 1, [], 7)]
    # Made-up scores, some of them repeated, unusable or of posts without replies.
    scores = spark.createDataFrame([("2", 0.5), ("2", 0.5), ("3", -1.0), ("3", None), ("1", 1.0), ("4", float("nan"))], "tweet_id string, sentiment float")
    got = sorted(map(tuple, threads.reply_threads(fetched(spark, rows), scores).collect()))
    assert got == [(1, True, 2, 2, 0.0), (7, True, 1, 1, None), (77, False, 2, 1, None)]
    assert threads.reply_threads(fetched(spark, []), scores).count() == 0


def scored(spark, levels, seed=5):
    """Made-up scores around each day's level."""
    rng = random.Random(seed)
    rows = [(str(post_id(1440 * d + 1, k)), level + rng.gauss(0, 0.3)) for d, level in enumerate(levels) for k in range(40 + 7 * (d % 5))]
    return spark.createDataFrame(rows, "tweet_id string, sentiment double")


def test_sentiment_shifts_are_found_and_flat_series_have_none(spark):
    levels = [0.1] * 20 + [0.4] * 15 + [-0.2] * 25
    found = lambda scores: [r.day for r in shifts.sentiment_shifts(scores).orderBy("day").collect() if r.is_shift]
    scores = scored(spark, levels)
    want = [(START + dt.timedelta(days=d)).date() for d in (20, 35)]
    assert found(scores) == want
    assert found(scores.withColumn("sentiment", F.col("sentiment") + 7)) == want
    assert found(scored(spark, [0.2] * 60)) == []
    assert found(scores.withColumn("sentiment", F.lit(0.1))) == []
    assert found(scores.where("false")) == []
    rows = shifts.sentiment_shifts(scores).collect()
    assert len(rows) == 60 and len({round(r.level, 9) for r in rows}) == 3


@pytest.mark.parametrize("seed", range(20))
def test_best_cuts_match_trying_all(seed):
    rng = np.random.default_rng(seed)
    n, mean = rng.integers(1, 9, 9).astype(float), rng.normal(size=9) + 2 * (np.arange(9) > rng.integers(9))
    cost = lambda cuts: sum(
        (n[a:b] * (mean[a:b] - np.average(mean[a:b], weights=n[a:b])) ** 2).sum() + 2 for a, b in itertools.pairwise([0, *cuts, 9])
    )
    every = [list(cuts) for k in range(9) for cuts in itertools.combinations(range(1, 9), k)]
    assert shifts.best_cuts(n, mean, 2.0) == min(every, key=cost)
