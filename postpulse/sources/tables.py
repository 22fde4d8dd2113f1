"""Tables of the workload, read from a data folder.

* ``post_scores``    - lines of the score files: tweet_id, sentiment, shard
* ``id_lines``       - lines of the ID-list files: value, shard
* ``hydrated_posts`` - fetched posts, one row per fetched copy
* ``shard_manifest`` - the expected input files per dataset and shard

A data folder holds either the Parquet tables (``post_scores.parquet``, ...)
or the raw shard files themselves (``scores_NN.csv``, ``ids_NN.txt``,
``posts_NN.jsonl``); when a table is absent its raw files are read with the
declared schemas of :mod:`postpulse.sources.files`, so every job runs on
either layout. The folders ``ids`` and ``posts`` written there by the ingest jobs
take the place of the raw ID and post files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POST_SCORES = "post_scores"
ID_LINES = "id_lines"
HYDRATED_POSTS = "hydrated_posts"
SHARD_MANIFEST = "shard_manifest"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table; columns are pruned and filters pushed into the Parquet scan
    by the optimizer, so callers select only what they use."""
    return spark.read.parquet(table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    from postpulse.sources.sinks import _FileSystem

    return _FileSystem(spark, data_dir).exists(f"{name}.parquet")


def _select(spark: SparkSession, data_dir: str, table: str, dataset: str, shards: tuple[int, int] | None) -> DataFrame | None:
    """The Parquet table, or its rows of ``shards``; None if there is no such table."""
    from postpulse.operators.shards import select_shards

    if not has_table(spark, data_dir, table):
        return None
    rows = read_table(spark, data_dir, table)
    return select_shards(rows, manifest(spark, data_dir), dataset, *shards) if shards else rows


def _raw(spark: SparkSession, data_dir: str, prefix: str, ext: str, shards: tuple[int, int] | None) -> str | list[str]:
    """Paths of the raw shard files, gzipped or not; a missing one of a given range is an error."""
    from postpulse.sources.files import shard_files

    if shards:
        return shard_files(spark, data_dir, prefix, ext, *shards)
    return f"{data_dir.rstrip('/')}/{prefix}_*.{ext}{{,.gz}}"


def _ingested(spark: SparkSession, data_dir: str, name: str, shards: tuple[int, int] | None) -> str | list[str] | None:
    """Shard folders that the ingest jobs wrote to ``<data_dir>/<name>``, if any."""
    from postpulse.operators.shards import MissingShardError
    from postpulse.sources.sinks import published_shards

    folder = f"{data_dir.rstrip('/')}/{name}"
    there = published_shards(spark, folder)
    if not there or not shards:
        return folder if there else None
    missing = sorted(set(range(shards[0], shards[1] + 1)) - set(there))
    if missing:
        raise MissingShardError(f"{name}: shard(s) {', '.join(map(str, missing))} missing in {folder}")
    return [f"{folder}/shard={n}" for n in range(shards[0], shards[1] + 1)]


def scores(spark: SparkSession, data_dir: str, shards: tuple[int, int] | None = None) -> DataFrame:
    """Score lines, of the files ``shards`` = (first, last) or of all."""
    table = _select(spark, data_dir, POST_SCORES, "scores", shards)
    if table is not None:
        return table
    from postpulse.sources.files import read_scores_csv

    return read_scores_csv(spark, _raw(spark, data_dir, "scores", "csv", shards))


def id_lines(spark: SparkSession, data_dir: str, shards: tuple[int, int] | None = None) -> DataFrame:
    """ID lines, of the files ``shards`` = (first, last) or of all."""
    table = _select(spark, data_dir, ID_LINES, "ids", shards)
    if table is not None:
        return table
    from postpulse.sources.files import read_id_text

    extracted = _ingested(spark, data_dir, "ids", shards)
    if extracted:
        return read_id_text(spark, extracted, line_sep="\n")
    return read_id_text(spark, _raw(spark, data_dir, "ids", "txt", shards))


def fetched_posts(spark: SparkSession, data_dir: str, shards: tuple[int, int] | None = None) -> DataFrame:
    """Fetched posts with all their fields, of the files ``shards`` = (first, last) or of all."""
    table = _select(spark, data_dir, HYDRATED_POSTS, "posts", shards)
    if table is not None:
        return table
    from postpulse.sources.files import FETCHED_POST_SCHEMA, read_posts_jsonl

    df = read_posts_jsonl(spark, _raw(spark, data_dir, "posts", "jsonl", shards), schema=FETCHED_POST_SCHEMA)
    return df.select(*[f.name for f in FETCHED_POST_SCHEMA.fields], "shard")


def arriving_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched posts as :func:`fetched_posts` gives them, and the lines of raw files that are
    not JSON objects: their text is in ``_corrupt_record``, which is null for posts."""
    if has_table(spark, data_dir, HYDRATED_POSTS):
        return read_table(spark, data_dir, HYDRATED_POSTS).withColumn("_corrupt_record", F.lit(None).cast("string"))
    from postpulse.sources.files import FETCHED_POST_SCHEMA, read_posts_jsonl

    paths = _raw(spark, data_dir, "posts", "jsonl", None)
    return read_posts_jsonl(spark, paths, keep_malformed=True, schema=FETCHED_POST_SCHEMA).drop("_file")


def posts(spark: SparkSession, data_dir: str, shards: tuple[int, int] | None = None) -> DataFrame:
    """Fetched posts, of the files ``shards`` = (first, last) or of all. Posts that
    were flattened to tab-separated files have only text, ID and creation time."""
    from postpulse.sources.files import read_posts_tsv

    flattened = None if has_table(spark, data_dir, HYDRATED_POSTS) else _ingested(spark, data_dir, "posts", shards)
    return read_posts_tsv(spark, flattened) if flattened else fetched_posts(spark, data_dir, shards)


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHARD_MANIFEST)
