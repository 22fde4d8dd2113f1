"""Hydration jobs: listed IDs resolved against the fetched posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import hydration as H
from postpulse.plans import duck as D
from postpulse.sources import tables


def hydrate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hydrate(tables.id_lines(spark, data_dir), tables.posts(spark, data_dir))


def unhydrated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.unhydrated(tables.id_lines(spark, data_dir), tables.posts(spark, data_dir))


def hydration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hydration_coverage(tables.id_lines(spark, data_dir), tables.posts(spark, data_dir))


def fetched_vs_deleted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.fetched_vs_deleted_sentiment(tables.scores(spark, data_dir), tables.posts(spark, data_dir))


_POST_IDS = f"SELECT DISTINCT {D.parse_id('id_str')} AS pid FROM hydrated_posts"
_LINE_IDS = f"SELECT {D.parse_id('value')} AS pid, shard FROM id_lines"

HYDRATE_IDS_SQL = f"""
SELECT {D.parse_id('id_str')} AS tweet_id, id_str, full_text, created_at, fetched_at
FROM hydrated_posts
WHERE {D.parse_id('id_str')} IN (SELECT pid FROM ({_LINE_IDS}) WHERE pid IS NOT NULL)"""

UNHYDRATED_IDS_SQL = f"""
SELECT pid AS tweet_id, min(shard) AS first_shard, count(*) AS n_lines
FROM ({_LINE_IDS}) WHERE pid IS NOT NULL
  AND pid NOT IN (SELECT pid FROM ({_POST_IDS}) WHERE pid IS NOT NULL)
GROUP BY pid"""

HYDRATION_COVERAGE_SQL = f"""
WITH l AS (SELECT DISTINCT pid FROM ({_LINE_IDS}) WHERE pid IS NOT NULL),
     f AS (SELECT l.pid, p.pid IS NOT NULL AS fetched FROM l LEFT JOIN ({_POST_IDS}) p ON l.pid = p.pid)
SELECT {D.day_of('pid')} AS day, count(*) AS n_ids, sum(CAST(fetched AS BIGINT)) AS n_fetched,
       sum(CAST(fetched AS BIGINT)) / count(*) AS fetched_share
FROM f GROUP BY 1"""

FETCHED_VS_DELETED_SENTIMENT_SQL = f"""
WITH s AS (SELECT {D.parse_id('tweet_id')} AS pid, {D.usable('sentiment')} AS s FROM post_scores),
     f AS (SELECT s.pid, s.s, p.pid IS NOT NULL AS fetched
           FROM s LEFT JOIN ({_POST_IDS}) p ON s.pid = p.pid WHERE s.pid IS NOT NULL)
SELECT {D.day_of('pid')} AS day, fetched, count(*) AS n_rows, avg(s) AS avg_sentiment
FROM f GROUP BY 1, 2"""
