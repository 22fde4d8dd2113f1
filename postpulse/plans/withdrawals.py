"""Removes withdrawn posts from everything stored in a data folder.

    spark-submit --py-files postpulse.zip postpulse/plans/withdrawals.py --data DATA --out OUT

``OUT`` gets new copies of whatever ``DATA`` stores of the posts' texts; the old ones
are left for their owner to delete once the new ones are in use.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.text import clean_text
from postpulse.operators import withdrawals as W
from postpulse.plans import duck as D
from postpulse.sources import files, sinks, tables
from postpulse.workspace import shared_dir

TRAINING_CORPUS = "training_corpus"


def _stored(texts: DataFrame) -> DataFrame:
    """``texts`` as a table of known size: if it is small, as nearly always, Spark joins it
    without a shuffle of all stored texts."""
    path = shared_dir(texts.sparkSession, "withdrawn-texts", fresh=True)
    texts.write.parquet(path)
    return texts.sparkSession.read.schema(texts.schema).parquet(path)


def withdraw_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the stored posts without withdrawn ones, and without reposts of them, to
    ``out`` (a fresh shared folder by default), under the names they have in
    ``data_dir``: the posts table and, where they are there, the tab-separated post
    files (``posts``) and the training corpus (``training_corpus.parquet``). The IDs
    withdrawn are in ``out``/withdrawn. Returns the rows kept in the posts table:
    id_str, full_text, fetched_at, shard."""
    out = out or shared_dir(spark, "without-withdrawn", fresh=True)
    posts = tables.fetched_posts(spark, data_dir)
    W.withdrawn_posts(posts).write.parquet(f"{out}/withdrawn")
    withdrawn = spark.read.schema("tweet_id long").parquet(f"{out}/withdrawn")
    kept = tables.table_path(out, tables.HYDRATED_POSTS)
    W.without_withdrawn(posts, withdrawn).write.parquet(kept)

    if sinks.published_shards(spark, f"{data_dir}/posts"):
        flat = files.read_posts_tsv(spark, f"{data_dir}/posts")
        nameless = _stored(W.texts_without_id(posts, withdrawn))
        sinks.write_posts_tsv(W.without_withdrawn_texts(flat, "id_str", withdrawn, nameless), f"{out}/posts", files_per_shard=None)
    if tables.has_table(spark, data_dir, TRAINING_CORPUS):
        corpus = tables.read_table(spark, data_dir, TRAINING_CORPUS)
        nameless = _stored(W.texts_without_id(posts, withdrawn, clean_text("full_text")))
        W.without_withdrawn_texts(corpus, "tweet_id", withdrawn, nameless).write.parquet(tables.table_path(out, TRAINING_CORPUS))
    return spark.read.schema(posts.schema).parquet(kept).select("id_str", "full_text", "fetched_at", "shard")


WITHDRAW_POSTS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT *, {D.parse_id('id_str')} AS pid, {D.parse_id('retweeted_status_id_str')} AS source FROM hydrated_posts),
latest AS (
  SELECT pid, full_text FROM p WHERE pid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pid ORDER BY fetched_at DESC, id_str) = 1),
gone AS (
  SELECT pid FROM latest WHERE full_text IS NULL
  UNION SELECT p.pid FROM p JOIN gone ON p.source = gone.pid WHERE p.pid IS NOT NULL)
SELECT id_str, full_text, fetched_at, shard FROM p
WHERE NOT EXISTS (SELECT 1 FROM gone WHERE gone.pid = coalesce(p.pid, p.source))"""


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="postpulse.plans.withdrawals", description=__doc__.split("\n")[0])
    ap.add_argument("--data", required=True, help="folder of the stored tables and files")
    ap.add_argument("--out", required=True, help="new folder for what is kept")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("postpulse withdrawals").config("spark.ui.enabled", "false").getOrCreate()
    withdraw_posts(spark, args.data, args.out)


if __name__ == "__main__":
    main()
