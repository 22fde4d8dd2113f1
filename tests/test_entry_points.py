"""The spark-submit entry points run end to end (inside the test session)."""

import csv
import os

import pytest

from postpulse.operators.shards import MissingShardError
from postpulse.plans import ingest, training, trends
from postpulse.sources import files


def test_trend_job_writes_report_and_series(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "trends")
    trends.main(["--data", small_dir, "--out", out, "--shards", "1-30", "--tz", "UTC"])
    report = spark.read.parquet(f"{out}/report")
    assert report.columns == ["day", "avg_sentiment", "post_count"] and report.count() > 0
    (series_file,) = [f for f in os.listdir(f"{out}/series") if f.endswith(".csv")]
    with open(os.path.join(out, "series", series_file)) as fh:
        rows = list(csv.DictReader(fh))
    assert {r["series"] for r in rows} == {"sentiment", "volume"}
    volume = [r for r in rows if r["series"] == "volume"]
    assert [int(r["position"]) for r in volume] == list(range(1, len(volume) + 1))


def test_ingest_jobs_write_per_shard_output_and_resume(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "ids")
    ingest.main(["extract-ids", "--data", small_dir, "--out", out, "--shards", "1-10"])
    ingest.main(["extract-ids", "--data", small_dir, "--out", out, "--shards", "1-20", "--resume"])
    shards = sorted(int(d.split("=")[1]) for d in os.listdir(out) if d.startswith("shard="))
    assert shards == sorted(set(shards)) and max(shards) <= 20 and min(shards) >= 1
    from postpulse.sources import tables

    want = tables.scores(spark, small_dir).where("shard BETWEEN 1 AND 20").count()
    assert files.read_id_text(spark, out).count() == want
    posts_out = os.path.join(scratch_dir, "posts")
    ingest.main(["flatten-posts", "--data", small_dir, "--out", posts_out])
    assert files.read_posts_tsv(spark, posts_out).count() > 0


def test_ingest_from_raw_files(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    os.makedirs(raw)
    # Made-up raw posts in JSON Lines.
    with open(os.path.join(raw, "posts_05.jsonl"), "w") as fh:
        fh.write('{"id_str": "7", "full_text": "a\\tb\\nc", "created_at": "x", "user": {"id": 1}}\n')
    out = os.path.join(scratch_dir, "tsv")
    ingest.main(["flatten-posts", "--raw", raw, "--out", out])
    rows = files.read_posts_tsv(spark, out).collect()
    assert [(r.shard, r.full_text, r.id_str) for r in rows] == [(5, "a\tb\nc", "7")]


def test_training_job_saves_model_and_metrics(spark, mid_dir, scratch_dir):
    out = os.path.join(scratch_dir, "train")
    training.main(["--data", mid_dir, "--out", out, "--shards", "1-86", "--partitions", "4"])
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics.n_train > 0 and 0 <= metrics.accuracy <= 1
    clf = training.MD.Classifier.load(f"{out}/model")
    assert clf.classes


def test_ingest_of_a_shard_range_needs_every_shard(spark, small_dir, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    os.makedirs(raw)
    # Made-up raw files of shards 1, 2 and 4.
    for n in (1, 2, 4):
        with open(os.path.join(raw, f"scores_{n:02d}.csv"), "w") as fh:
            fh.write(f"{n},0.5\n")
        with open(os.path.join(raw, f"posts_{n:02d}.jsonl"), "w") as fh:
            fh.write(f'{{"id_str": "{n}"}}\n')
    for source in ("--raw", "--data"):
        for job in ("extract-ids", "flatten-posts"):
            out = os.path.join(scratch_dir, f"{job}{source}")
            with pytest.raises(FileNotFoundError, match="shard.*3"):
                ingest.main([job, source, raw, "--out", out, "--shards", "1-4"])
            assert not os.path.exists(out)
            ingest.main([job, source, raw, "--out", out, "--shards", "1-2"])
            assert sorted(d for d in os.listdir(out) if d.startswith("shard=")) == ["shard=1", "shard=2"]
    table = os.path.join(scratch_dir, "table")
    scores = spark.read.parquet(f"{small_dir}/post_scores.parquet")
    scores.where("shard <> 7").write.parquet(f"{table}/post_scores.parquet")
    spark.read.parquet(f"{small_dir}/shard_manifest.parquet").write.parquet(f"{table}/shard_manifest.parquet")
    with pytest.raises(MissingShardError, match="7"):
        ingest.main(["extract-ids", "--data", table, "--out", f"{table}/ids", "--shards", "6-8"])


def test_flattening_resumes_inside_its_own_data_folder(spark, scratch_dir):
    # Made-up raw posts of two shards; only the first was flattened before the stop.
    for n in (1, 2):
        with open(os.path.join(scratch_dir, f"posts_{n:02d}.jsonl"), "w") as fh:
            fh.write(f'{{"id_str": "{n}"}}\n')
    for shards in ("1-1", "1-2"):
        ingest.main(["flatten-posts", "--data", scratch_dir, "--out", f"{scratch_dir}/posts", "--shards", shards, "--resume"])
    assert sorted(r.id_str for r in files.read_posts_tsv(spark, f"{scratch_dir}/posts").collect()) == ["1", "2"]
