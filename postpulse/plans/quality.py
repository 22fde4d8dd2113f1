"""Data-quality jobs over the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import posts as PO
from postpulse.operators import quality as Q
from postpulse.plans import duck as D
from postpulse.sources import tables
from postpulse.workspace import shared_dir


def validate_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every score row with its first problem (null when valid). Valid rows
    are written to ``out``/clean, the rest to ``out``/quarantine and the
    counts per problem and shard to ``out``/report (``out`` is a fresh shared
    folder by default)."""
    validated = Q.validate_scores(tables.scores(spark, data_dir))
    _write_outcome(spark, validated, out or shared_dir(spark, "validated_scores", fresh=True))
    return validated


def validate_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every fetched post (ID, fetch time, shard) with its first problem. The
    clean posts (all columns) and the quarantined rows are written as in
    :func:`validate_scores`."""
    from postpulse.operators.layout import spread

    posts = spread(tables.posts(spark, data_dir))
    full = posts.select("*", Q.post_problem().alias("problem"))
    _write_outcome(spark, full, out or shared_dir(spark, "validated_posts", fresh=True))
    return Q.validate_posts(posts)


def _write_outcome(spark: SparkSession, validated: DataFrame, out: str) -> None:
    report = Q.write_validated(validated, f"{out}/clean", f"{out}/quarantine")
    report.write.mode("errorifexists").parquet(f"{out}/report")


def duplicate_score_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_score_ids(tables.scores(spark, data_dir))


def late_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_score_rows(tables.scores(spark, data_dir), tables.manifest(spark, data_dir))


def reconcile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reconcile_ids(tables.scores(spark, data_dir), tables.id_lines(spark, data_dir))


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    data = {
        "scores": tables.scores(spark, data_dir).select("shard"),
        "ids": tables.id_lines(spark, data_dir).select("shard"),
        "posts": tables.posts(spark, data_dir).select("shard"),
    }
    return Q.shard_inventory(tables.manifest(spark, data_dir), data)


def scan_shard_range(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Score rows of shards 1 to n; fails naming a listed shard with no rows."""
    from postpulse.operators.shards import select_shards

    return select_shards(
        tables.scores(spark, data_dir), tables.manifest(spark, data_dir), "scores", 1, n
    )


def latest_post_versions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One row per post, the latest fetched copy, written as the first
    version of the current-posts table under ``table`` (a fresh shared folder
    by default) and returned read back."""
    from postpulse.operators import upsert

    table = table or shared_dir(spark, "current_posts", fresh=True)
    upsert.create_table(PO.latest_post_versions(tables.posts(spark, data_dir)), table)
    return upsert.read_table(spark, table)


VALIDATE_SCORES_SQL = f"""
SELECT tweet_id, sentiment, shard,
  CASE WHEN tweet_id IS NULL THEN 'null_id'
       WHEN {D.parse_id('tweet_id')} IS NULL THEN 'bad_id'
       WHEN sentiment IS NULL THEN 'null_score'
       WHEN isnan(sentiment) THEN 'nan_score'
       WHEN sentiment < -1 OR sentiment > 1 THEN 'out_of_range' END AS problem
FROM post_scores"""

VALIDATE_POSTS_SQL = f"""
SELECT id_str, fetched_at, shard,
  CASE WHEN pid IS NULL THEN 'no_id'
       WHEN id IS NULL OR id <> pid THEN 'id_mismatch'
       WHEN full_text IS NULL THEN 'no_text'
       WHEN created_at IS NULL
         OR created_at <> strftime(epoch_ms({D.id_millis('pid')}), '%a %b %d %H:%M:%S +0000 %Y')
         THEN 'bad_created_at' END AS problem
FROM (SELECT *, {D.parse_id('id_str')} AS pid FROM hydrated_posts)"""

DUPLICATE_SCORE_IDS_SQL = f"""
SELECT pid AS tweet_id, count(*) AS n_rows, count(DISTINCT shard) AS n_shards,
       count(DISTINCT s) AS n_scores, min(s) AS min_sentiment, max(s) AS max_sentiment,
       count(DISTINCT s) > 1 AS conflicting
FROM (SELECT {D.parse_id('tweet_id')} AS pid, shard,
             CASE WHEN NOT isnan(sentiment) THEN sentiment END AS s FROM post_scores)
WHERE pid IS NOT NULL GROUP BY pid HAVING count(*) >= 2"""

LATE_SCORE_ROWS_SQL = f"""
SELECT tweet_id, s.shard, day, CAST(m.collected_on - day AS INTEGER) AS days_late
FROM (SELECT tweet_id, shard, {D.day_of(D.parse_id('tweet_id'))} AS day FROM post_scores) s
JOIN shard_manifest m ON m.dataset = 'scores' AND m.shard = s.shard
WHERE day IS NOT NULL AND day < m.collected_on"""

RECONCILE_IDS_SQL = f"""
WITH a AS (SELECT DISTINCT {D.parse_id('tweet_id')} AS pid FROM post_scores),
     b AS (SELECT DISTINCT {D.parse_id('value')} AS pid FROM id_lines)
SELECT coalesce(a.pid, b.pid) AS tweet_id,
       CASE WHEN b.pid IS NULL THEN 'scores_only' ELSE 'ids_only' END AS side
FROM (SELECT * FROM a WHERE pid IS NOT NULL) a
FULL OUTER JOIN (SELECT * FROM b WHERE pid IS NOT NULL) b ON a.pid = b.pid
WHERE a.pid IS NULL OR b.pid IS NULL"""

SHARD_INVENTORY_SQL = """
WITH c AS (
  SELECT 'scores' AS dataset, shard, count(*) AS n FROM post_scores GROUP BY shard
  UNION ALL SELECT 'ids', shard, count(*) FROM id_lines GROUP BY shard
  UNION ALL SELECT 'posts', shard, count(*) FROM hydrated_posts GROUP BY shard)
SELECT m.file_name, coalesce(m.dataset, c.dataset) AS dataset, coalesce(m.shard, c.shard) AS shard,
       coalesce(c.n, 0) AS n_rows, m.file_name IS NOT NULL AND coalesce(c.n, 0) = 0 AS missing
FROM shard_manifest m FULL OUTER JOIN c ON m.dataset = c.dataset AND m.shard = c.shard"""


SCAN_SHARD_RANGE_SQL = "SELECT tweet_id, sentiment, shard FROM post_scores WHERE shard BETWEEN 1 AND 30"

LATEST_POST_VERSIONS_SQL = f"""
WITH c AS (
  SELECT {D.parse_id('id_str')} AS tweet_id, id_str, full_text, created_at, author.id AS user_id,
         retweet_count, favorite_count, fetched_at, shard
  FROM hydrated_posts),
r AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC, id_str) AS rn,
         count(*) OVER (PARTITION BY tweet_id) AS n_copies
  FROM c WHERE tweet_id IS NOT NULL)
SELECT tweet_id, id_str, full_text, created_at, user_id, retweet_count, favorite_count,
       fetched_at, shard, n_copies
FROM r WHERE rn = 1"""
