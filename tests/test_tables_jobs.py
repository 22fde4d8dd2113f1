import pytest
from pyspark.sql import functions as F

from postpulse.operators import corpus as C
from postpulse.operators import shards as SH
from postpulse.plans import hydration as PH
from postpulse.sources import tables


def test_join_golden(spark):
    # Made-up post and score IDs.
    posts = spark.createDataFrame(
        [("a", i, "c") for i in ["1", "2", "2", "07", None]], "full_text string, id_str string, created_at string"
    )
    scores = spark.createDataFrame([(i, 0.1) for i in ["1", "2", "2", "3", "7", None]], "tweet_id string, sentiment float")
    got = sorted(r.id_str for r in C.attach_scores(posts, scores).collect())
    assert got == ["1", "2", "2", "2", "2"]


def test_sample_and_split_do_not_depend_on_partitioning(spark, odd_dir):
    s = tables.scores(spark, odd_dir).select("tweet_id", "sentiment")
    a = C.stratified_sample(C.with_label(s))
    b = C.stratified_sample(C.with_label(s.repartition(13, "sentiment")))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    split = C.train_test_split(s)
    per_id = split.groupBy("tweet_id").agg(F.countDistinct("split").alias("k"))
    assert per_id.where("k > 1").count() == 0
    assert split.count() == s.where("tweet_id IS NOT NULL").count()


def test_hydrated_and_unhydrated_partition_the_listed_ids(spark, odd_dir):
    ids = PH.hydrate_ids(spark, odd_dir).select("tweet_id").distinct()
    missing = PH.unhydrated_ids(spark, odd_dir).select("tweet_id")
    assert ids.join(missing, "tweet_id").count() == 0
    from postpulse.functions.ids import parse_id

    all_ids = tables.id_lines(spark, odd_dir).select(parse_id("value").alias("tweet_id")).where("tweet_id IS NOT NULL").distinct()
    assert ids.count() + missing.count() == all_ids.count()


def test_missing_shard_is_an_error(spark, odd_dir):
    scores = tables.scores(spark, odd_dir).where("shard <> 3")
    with pytest.raises(SH.MissingShardError, match="3"):
        SH.select_shards(scores, tables.manifest(spark, odd_dir), "scores", 1, 5)
    empty = SH.select_shards(scores, tables.manifest(spark, odd_dir), "scores", 1, 0)
    assert empty.count() == 0 and empty.columns == scores.columns


def test_random_sampler_options(spark, odd_dir):
    s = C.with_label(tables.scores(spark, odd_dir).select("tweet_id", "sentiment"))
    sample = C.stratified_sample(s, method="random", seed=3)
    kept = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    total = {r.label: r["count"] for r in s.where("label IS NOT NULL").groupBy("label").count().collect()}
    for label, n in kept.items():
        assert 0 < n < total[label]
    split = C.train_test_split(s, method="random", seed=3)
    assert split.count() == s.where("tweet_id IS NOT NULL").count()
    assert {r.split for r in split.select("split").distinct().collect()} == {"train", "test"}
