import datetime as dt

import pytest

from postpulse.plans import ingest, withdrawals
from postpulse.sources import files, sinks
from tests.compare import assert_same_rows

SCHEMA = "id_str string, full_text string, created_at string, retweeted_status_id_str string, fetched_at timestamp, shard int"


def made_up_posts(spark):
    """Fetched copies made up for the test: (ID, text, ID reposted, hour fetched)."""
    rows = [
        ("1", "old text", None, 1), ("1", None, None, 2),  # withdrawn
        ("2", None, None, 1), ("2", "back again", None, 2),  # its current copy has text
        ("3", "RT old text", "1", 1), ("3", "edited", None, 2),  # one copy is a repost
        ("4", "RT RT", " 3 ", 1), ("5", "RT RT RT", "4", 1), ("6", "RT four", "5", 1),
        ("x", "RT unnamed", "6", 1), (None, "RT no ID", "1", 1), (None, "no ID", None, 1),
        ("7", "", None, 1), ("7", "", None, 1),  # empty text, fetched twice
        ("8", None, "9", 1), ("9", "RT eight", "8", 1),  # a loop
        ("10", "RT missing", "999", 1),
    ]
    at = lambda hour: dt.datetime(2029, 5, 1, hour)
    return spark.createDataFrame([(i, text, "then", source, at(hour), 1) for i, text, source, hour in rows], SCHEMA)


def test_withdrawn_texts_leave_every_store(spark, scratch_dir):
    posts = made_up_posts(spark)
    stored, out = f"{scratch_dir}/stored", f"{scratch_dir}/out"
    posts.write.parquet(f"{stored}/hydrated_posts.parquet")
    ingest.flatten_posts(spark, stored, f"{stored}/posts")
    corpus = posts.selectExpr("id_str AS tweet_id", "full_text", "0.5D AS sentiment", "2 AS label")
    corpus.write.parquet(f"{stored}/training_corpus.parquet")
    left = [(None, "no ID"), ("10", "RT missing"), ("2", None), ("2", "back again"), ("7", ""), ("7", "")]
    texts = lambda df, key="id_str": sorted(((r[key], r.full_text) for r in df.collect()), key=str)

    assert texts(withdrawals.withdraw_posts(spark, stored, out)) == sorted(left, key=str)
    assert texts(spark.read.parquet(f"{out}/training_corpus.parquet"), "tweet_id") == sorted(left, key=str)
    assert texts(files.read_posts_tsv(spark, f"{out}/posts")) == sorted(((i, t or None) for i, t in left), key=str)
    # What is left has nothing more to remove.
    again = withdrawals.withdraw_posts(spark, out, f"{scratch_dir}/again")
    assert texts(again) == sorted(left, key=str)


def test_no_posts(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/in/hydrated_posts.parquet")
    assert withdrawals.withdraw_posts(spark, f"{scratch_dir}/in").count() == 0


def test_matches_a_recursive_search(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(withdrawals.withdraw_posts(spark, folder), folder, withdrawals.WITHDRAW_POSTS_SQL)


def test_post_files_are_rewritten_without_a_shuffle_of_their_texts(spark, scratch_dir, monkeypatch):
    made_up_posts(spark).write.parquet(f"{scratch_dir}/in/hydrated_posts.parquet")
    ingest.flatten_posts(spark, f"{scratch_dir}/in", f"{scratch_dir}/in/posts")
    plans, write = [], sinks.write_posts_tsv
    monkeypatch.setattr(sinks, "_spread_by_shard", lambda *_: pytest.fail("texts were dealt anew"))
    monkeypatch.setattr(sinks, "write_posts_tsv", lambda df, *a, **k: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *a, **k))
    withdrawals.withdraw_posts(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
    assert files.read_posts_tsv(spark, f"{scratch_dir}/out/posts").count() == 6
