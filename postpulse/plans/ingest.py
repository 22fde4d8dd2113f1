"""Ingest jobs: per-shard ID lists from the score files, flattened post files
from the fetched posts, and the file sinks they use.

``extract_ids`` and ``flatten_posts`` are ``spark-submit`` entry points:

    spark-submit --py-files postpulse.zip postpulse/plans/ingest.py \\
        extract-ids --data DATA --out OUT --shards 1-86 [--resume]

Both write every selected shard in one Spark job and publish shard folders
atomically, so a rerun with ``--resume`` after a stop writes only the shards
that are not yet complete.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.shards import shard_range
from postpulse.sources import files, sinks, tables
from postpulse.workspace import shared_dir


def id_lines_of(scores: DataFrame) -> DataFrame:
    """shard and value: each score row's tweet_id text exactly as stored,
    null as an empty line."""
    return scores.select("shard", F.coalesce(F.col("tweet_id"), F.lit("")).alias("value"))


def flat_posts(posts: DataFrame) -> DataFrame:
    return posts.select("shard", "full_text", "id_str", "created_at")


def extract_ids(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    shards: tuple[int, int] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Write the ID column of the score rows of ``shards`` = (first, last), or of
    all, as one text file per shard under ``target`` (a fresh shared folder by
    default). A missing shard of the range is an error that names it, and nothing
    is written. Returns the rows written: shard, value."""
    rows = id_lines_of(tables.scores(spark, data_dir, shards))
    sinks.write_id_text(rows, target or shared_dir(spark, "ids", fresh=True), resume=resume)
    return rows


def flatten_posts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    shards: tuple[int, int] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Write text, ID and creation time of every fetched copy as one
    tab-separated file with a header per shard under ``target``; ``shards`` as in
    :func:`extract_ids`. Returns the rows written: shard, full_text, id_str, created_at."""
    rows = flat_posts(tables.fetched_posts(spark, data_dir, shards))
    sinks.write_posts_tsv(rows, target or shared_dir(spark, "posts_tsv", fresh=True), resume=resume)
    return rows


def flatten_post_files(
    spark: SparkSession, jsonl_paths, target: str, shards: tuple[int, int] | None = None, resume: bool = False
) -> list[int]:
    """The same job over raw JSON Lines files of fetched posts (declared
    three-field schema, shard from each file's name). With ``shards``, the input is
    a folder, and only its files of that range are read; a missing one is an
    error. Returns the shards written."""
    if shards:
        jsonl_paths = files.shard_files(spark, jsonl_paths, "posts", "jsonl", *shards)
    return sinks.write_posts_tsv(files.read_posts_jsonl(spark, jsonl_paths), target, resume=resume)


def extract_id_files(
    spark: SparkSession, csv_paths, target: str, shards: tuple[int, int] | None = None, resume: bool = False
) -> list[int]:
    """``extract_ids`` over raw score CSV files (shard from each file's name);
    ``shards`` as in :func:`flatten_post_files`."""
    if shards:
        csv_paths = files.shard_files(spark, csv_paths, "scores", "csv", *shards)
    return sinks.write_id_text(id_lines_of(files.read_scores_csv(spark, csv_paths)), target, resume=resume)


def load_raw_posts(
    spark: SparkSession, jsonl_paths, posts_table: str, quarantine: str, schema: T.StructType = files.FETCHED_POST_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Load JSON Lines files of fetched posts: all posts, with the fields of ``schema``, into the Parquet
    table ``posts_table`` and lines that are not JSON objects, with their file, into
    ``quarantine``. Returns both tables; together they have a row for every line
    that is not blank."""
    parsed = files.read_posts_jsonl(spark, jsonl_paths, keep_malformed=True, schema=schema)
    good, bad = files.good_posts(parsed), files.malformed_lines(parsed)
    good.write.mode("errorifexists").parquet(posts_table)
    bad.write.mode("errorifexists").parquet(quarantine)
    return spark.read.schema(good.schema).parquet(posts_table), spark.read.schema(bad.schema).parquet(quarantine)


def sink_posts_tsv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the posts as per-shard TSV files into a new folder (an existing
    one is refused) and return the files read back."""
    target = target or shared_dir(spark, "posts_tsv", fresh=True)
    sinks.write_posts_tsv(flat_posts(tables.posts(spark, data_dir)), target)
    return files.read_posts_tsv(spark, target)


def sink_ids_text(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the ID lines to per-shard text output in ``target`` and return
    the output read back: shard, value."""
    target = target or shared_dir(spark, "ids_text", fresh=True)
    sinks.append_id_text(tables.id_lines(spark, data_dir), target)
    return files.read_id_text(spark, target).select("shard", "value")


EXTRACT_IDS_SQL = "SELECT shard, coalesce(tweet_id, '') AS value FROM post_scores"
FLATTEN_POSTS_SQL = "SELECT shard, full_text, id_str, created_at FROM hydrated_posts"
SINK_POSTS_TSV_SQL = """
SELECT shard, nullif(full_text, '') AS full_text, nullif(id_str, '') AS id_str,
       nullif(created_at, '') AS created_at
FROM hydrated_posts"""
SINK_IDS_TEXT_SQL = "SELECT shard, regexp_replace(value, '\\r$', '') AS value FROM id_lines"


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="postpulse.plans.ingest", description=__doc__.split("\n")[0])
    ap.add_argument("job", choices=["extract-ids", "flatten-posts"])
    src = ap.add_mutually_exclusive_group(required=True)
    src.add_argument("--data", help="folder of the input tables")
    src.add_argument("--raw", help="raw input files: score CSVs (extract-ids) or post JSON Lines (flatten-posts); with --shards, their folder")
    ap.add_argument("--out", required=True, help="output folder (one sub-folder per shard)")
    ap.add_argument("--shards", help="shard range such as 1-30; a missing shard is an error")
    ap.add_argument("--resume", action="store_true", help="complete an interrupted run")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"postpulse {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    jobs = {"extract-ids": (extract_ids, extract_id_files), "flatten-posts": (flatten_posts, flatten_post_files)}
    job = jobs[args.job][bool(args.raw)]
    job(spark, args.raw or args.data, args.out, shard_range(args.shards), args.resume)


if __name__ == "__main__":
    main()
