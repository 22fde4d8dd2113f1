import collections
import gzip
import os

import pytest
from pyspark.sql import functions as F

from postpulse.operators import shards
from postpulse.plans import ingest
from postpulse.sources import files, sinks, tables


def _multiset(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _nullify_empty(df, cols):
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def test_posts_tsv_round_trip_keeps_any_text(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "tsv")
    posts = tables.posts(spark, odd_dir)
    written = sinks.write_posts_tsv(posts, target)
    assert written == sorted(r.shard for r in posts.select("shard").distinct().collect())
    back = files.read_posts_tsv(spark, target)
    cols = ["shard", "full_text", "id_str", "created_at"]
    want = _nullify_empty(posts.select(*cols), cols[1:])
    assert _multiset(back, cols) == _multiset(want, cols)
    # One file per shard, and an existing folder is refused.
    shard_dirs = [d for d in os.listdir(target) if d.startswith("shard=")]
    for d in shard_dirs:
        assert len([f for f in os.listdir(os.path.join(target, d)) if f.endswith(".tsv")]) == 1
    with pytest.raises(FileExistsError):
        sinks.write_posts_tsv(posts, target)


def test_tsv_golden_edge_texts(spark, scratch_dir):
    # Made-up texts with every character the format must carry.
    texts = ["tab\there", "lf\nline", "crlf\r\nline", 'say "hi"', "trailing\\", "  spaces  ", "", None, "\\\"mixed\\n\""]
    df = spark.createDataFrame([(1, t, str(i), "c") for i, t in enumerate(texts)], "shard int, full_text string, id_str string, created_at string")
    target = os.path.join(scratch_dir, "edge")
    sinks.write_posts_tsv(df, target)
    back = {r.id_str: r.full_text for r in files.read_posts_tsv(spark, target).collect()}
    for i, t in enumerate(texts):
        assert back[str(i)] == (None if t == "" else t), (i, t, back[str(i)])


def test_resume_writes_only_missing_shards(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "ids")
    scores = tables.scores(spark, odd_dir)
    first = sinks.write_id_text(ingest.id_lines_of(scores.where("shard <= 10")), target)
    assert first == list(range(1, 11))
    again = sinks.write_id_text(ingest.id_lines_of(scores), target, resume=True)
    assert min(again) == 11
    back = files.read_id_text(spark, target)
    assert back.count() == scores.count()


def test_extract_ids_files_hold_every_value(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "extract")
    rows = ingest.extract_ids(spark, odd_dir, target)
    back = files.read_id_text(spark, target)
    strip_cr = F.regexp_replace("value", "\r$", "")
    assert _multiset(back.select("shard", strip_cr.alias("value")), ["shard", "value"]) == _multiset(
        rows.select("shard", strip_cr.alias("value")), ["shard", "value"]
    )


def test_scores_csv_round_trip(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "scores")
    scores = tables.scores(spark, odd_dir)
    opts = {"quoteAll": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    sinks.write_per_shard(scores.select("shard", "tweet_id", "sentiment"), target, "csv", opts)
    back = files.read_scores_csv(spark, target)
    key = ["tweet_id", "sentiment", "shard"]

    def norm(df):
        return collections.Counter(
            (r.tweet_id, None if r.sentiment is None else ("nan" if r.sentiment != r.sentiment else r.sentiment), r.shard)
            for r in df.select(*key).collect()
        )

    assert norm(back) == norm(_nullify_empty(scores.select(*key), ["tweet_id"]))


def test_score_csv_permissive_parsing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "scores_07.csv")
    # Made-up score lines: junk score, missing field, extra field, blank line, stray header.
    with open(path, "w") as fh:
        fh.write("1,0.5\n2,abc\n3\n4,0.1,zz\n\ntweet_id,sentiment\n")
    rows = files.read_scores_csv(spark, path).collect()
    got = [(r.tweet_id, r.sentiment, r.shard) for r in rows]
    assert got == [("1", 0.5, 7), ("2", None, 7), ("3", None, 7), ("4", pytest.approx(0.1), 7), ("tweet_id", None, 7)]


def test_jsonl_reader_ignores_other_fields_and_sets_aside_bad_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "posts_03.jsonl")
    # Made-up raw posts, one of them not JSON.
    with open(path, "w") as fh:
        fh.write('{"id_str": "1", "full_text": "Stay home!\\n#safe", "created_at": "x", "user": {"id": 1}, "entities": {"hashtags": [{"text": "safe"}]}}\n')
        fh.write('{"id_str": "2"}\n')
        fh.write("not json\n")
    df = files.read_posts_jsonl(spark, path, keep_malformed=True).cache()
    good = df.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record", "_file").collect()
    assert [(r.shard, r.full_text, r.id_str, r.created_at) for r in good] == [(3, "Stay home!\n#safe", "1", "x"), (3, None, "2", None)]
    bad = files.malformed_lines(df).collect()
    assert [(r.shard, r.line) for r in bad] == [(3, "not json")]
    assert bad[0].file.endswith("posts_03.jsonl")


def test_shard_is_one_named_file_or_as_many_as_asked(spark, scratch_dir):
    # Made-up lines: shard 1 holds most rows, many of them equal.
    rows = [(1, "")] * 400 + [(1, f"{i}") for i in range(50)] + [(2, "a"), (2, "b")]
    df = spark.createDataFrame(rows, "shard int, value string")
    target = os.path.join(scratch_dir, "hot")
    whole = os.path.join(scratch_dir, "whole")
    sinks.write_id_text(df, whole)
    assert [f for n in (1, 2) for f in os.listdir(os.path.join(whole, f"shard={n}")) if not f.startswith(".")] == ["ids_01.txt", "ids_02.txt"]
    sinks.write_id_text(df, target, files_per_shard=4)
    hot = [f for f in os.listdir(os.path.join(target, "shard=1")) if f.endswith(".txt")]
    cold = [f for f in os.listdir(os.path.join(target, "shard=2")) if f.endswith(".txt")]
    sizes = [os.path.getsize(os.path.join(target, "shard=1", f)) for f in hot]
    assert 1 <= len(cold) <= 2 and len(hot) == 4 and max(sizes) < 2 * min(sizes)
    back = files.read_id_text(spark, target)
    assert sorted((r.shard, r.value) for r in back.collect()) == sorted(rows)


def test_appending_twice_doubles_every_line(spark, odd_dir, scratch_dir):
    target = os.path.join(scratch_dir, "appended")
    ids = tables.id_lines(spark, odd_dir)
    sinks.append_id_text(ids, target)
    once = _multiset(files.read_id_text(spark, target), ["shard", "value"])
    sinks.append_id_text(ids, target)
    twice = _multiset(files.read_id_text(spark, target), ["shard", "value"])
    assert twice == collections.Counter({k: 2 * v for k, v in once.items()})
    assert sum(once.values()) == ids.count()


def test_shards_are_put_together_by_position(spark):
    # Made-up shards that name their columns differently, the second in swapped order.
    first = spark.createDataFrame([("1", 0.5), ("1", 0.5)], "tweet_id string, sentiment float")
    second = spark.createDataFrame([("2", -1.0), (None, None)], "sentiment string, tweet_id float")
    third = spark.createDataFrame([("3", 0.0)], "id string, value float")
    both = shards.union_shards([first, second, third], first.schema)
    assert both.columns == ["tweet_id", "sentiment"]
    assert sorted(map(tuple, both.collect()), key=str) == [("1", 0.5), ("1", 0.5), ("2", -1.0), ("3", 0.0), (None, None)]
    assert shards.union_shards([], first.schema).count() == 0


def test_gzipped_shard_files_are_read_like_plain_ones(spark, scratch_dir):
    # Made-up post files, one of them gzipped.
    with gzip.open(f"{scratch_dir}/posts_01.jsonl.gz", "wt") as fh:
        fh.write('{"id_str": "1"}\n')
    with open(f"{scratch_dir}/posts_02.jsonl", "w") as fh:
        fh.write('{"id_str": "2"}\n')
    for shards in (None, (1, 2)):
        got = tables.fetched_posts(spark, scratch_dir, shards).select("shard", "id_str").collect()
        assert sorted(map(tuple, got)) == [(1, "1"), (2, "2")]
