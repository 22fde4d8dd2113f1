import datetime as dt
import os

from pyspark.sql import functions as F
from postpulse.plans import quality as PQ
from postpulse.sources import tables


def test_validation_writes_clean_quarantine_and_report(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "v")
    validated = PQ.validate_scores(spark, odd_dir, out)
    total = validated.count()
    clean = spark.read.parquet(f"{out}/clean")
    bad = spark.read.parquet(f"{out}/quarantine")
    report = spark.read.parquet(f"{out}/report")
    assert clean.count() + bad.count() == total
    assert "problem" not in clean.columns and bad.where("problem IS NULL").count() == 0
    assert report.agg(F.sum("n_rows")).first()[0] == total
    assert set(r.problem for r in report.select("problem").distinct().collect()) <= {
        None, "null_id", "bad_id", "null_score", "nan_score", "out_of_range"}


def _posts_frame(spark, rows):
    schema = (
        "id_str string, id bigint, created_at string, full_text string, author struct<id:bigint>,"
        " retweet_count int, favorite_count int, fetched_at timestamp, shard int"
    )
    return spark.createDataFrame(rows, schema)


def _post_id(when: dt.datetime, seq: int = 0) -> str:
    ms = int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return str(((ms - 1288834974657) << 22) + seq)
