"""Jobs over a folder of raw shard files give the same results as over the
tables those files hold."""

import json
import os

import pytest
from pyspark.sql import functions as F

from postpulse.plans import corpus, ingest, quality, training, trends
from postpulse.sources import files, sinks, tables
from postpulse.sources.files import JSON_TIMESTAMP_FORMAT
from postpulse.sources.sinks import _FileSystem


def _as_shard_files(df, folder, prefix, ext, fmt, options=None):
    """Write one file per shard named <prefix>_<NN>.<ext> into ``folder``."""
    staging = os.path.join(folder, f"_{prefix}")
    sinks.write_per_shard(df, staging, fmt, options)
    fs = _FileSystem(df.sparkSession, folder)
    for shard_dir in os.listdir(staging):
        if not shard_dir.startswith("shard="):
            continue
        n = int(shard_dir.split("=")[1])
        (part,) = [f for f in os.listdir(os.path.join(staging, shard_dir)) if f.startswith("part-")]
        fs.rename(fs.path(f"_{prefix}", shard_dir, part), fs.path(f"{prefix}_{n:02d}.{ext}"))


def test_jobs_read_raw_shard_files(spark, odd_dir, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    os.makedirs(raw)
    csv = {"quoteAll": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    _as_shard_files(tables.scores(spark, odd_dir).select("shard", "tweet_id", "sentiment"), raw, "scores", "csv", "csv", csv)
    _as_shard_files(tables.id_lines(spark, odd_dir).select("shard", "value"), raw, "ids", "txt", "text")
    _as_shard_files(tables.posts(spark, odd_dir), raw, "posts", "jsonl", "json", {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    assert not tables.has_table(spark, raw, "post_scores")

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(trends.trend_report(spark, raw)) == rows(trends.trend_report(spark, odd_dir))
    assert rows(quality.latest_post_versions(spark, raw)) == rows(quality.latest_post_versions(spark, odd_dir))
    # Empty-string IDs read back from CSV as null, so compare the corpus on non-empty IDs.
    a = corpus.training_corpus(spark, raw)
    b = corpus.training_corpus(spark, odd_dir).where(F.col("tweet_id") != "")
    assert rows(a) == rows(b)


def test_submitted_jobs_run_in_a_chain_on_raw_files(spark, small_dir, scratch_dir):
    raw = os.path.join(scratch_dir, "chain")
    os.makedirs(raw)
    csv = {"quoteAll": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    scores = tables.scores(spark, small_dir).where("shard <= 40")
    _as_shard_files(scores.select("shard", "tweet_id", "sentiment"), raw, "scores", "csv", "csv", csv)
    _as_shard_files(tables.posts(spark, small_dir).where("shard <= 40"), raw, "posts", "jsonl", "json", {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    ingest.main(["extract-ids", "--data", raw, "--out", f"{raw}/ids"])
    ingest.main(["flatten-posts", "--data", raw, "--out", f"{raw}/posts"])
    trends.main(["--data", raw, "--out", f"{scratch_dir}/all"])
    trends.main(["--data", raw, "--out", f"{scratch_dir}/some", "--shards", "3-9"])
    volume = lambda name: spark.read.parquet(f"{scratch_dir}/{name}/report").agg(F.sum("post_count")).first()[0]
    assert volume("all") == scores.count() and volume("some") == scores.where("shard BETWEEN 3 AND 9").count()
    with pytest.raises(Exception, match="41"):
        trends.main(["--data", raw, "--out", f"{scratch_dir}/none", "--shards", "39-41"])
    training.main(["--data", raw, "--out", f"{scratch_dir}/model"])
    assert spark.read.parquet(f"{scratch_dir}/model/metrics").first().n_train > 0
