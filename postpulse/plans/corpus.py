"""Corpus jobs: the post-score join, labels, the stratified sample, the
train/test split and the cleaned training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import corpus as C
from postpulse.plans import duck as D
from postpulse.plans.text import duck_clean
from postpulse.sources import tables


def join_posts_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.attach_scores(tables.posts(spark, data_dir), tables.scores(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = C.with_label(tables.scores(spark, data_dir).select("tweet_id", "sentiment"))
    return C.stratified_sample(labelled)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.train_test_split(tables.scores(spark, data_dir).select("tweet_id", "sentiment"))


def training_corpus(spark: SparkSession, data_dir: str, shards: tuple[int, int] | None = None) -> DataFrame:
    """The cleaned, labelled and sampled corpus, optionally from the score
    and post files of ``shards`` = (first, last) only (a listed shard with no
    rows is an error)."""
    from postpulse.plans.training import corpus_posts, corpus_scores

    return C.training_corpus(corpus_posts(spark, data_dir, shards), corpus_scores(spark, data_dir, shards))


def corpus_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.corpus_label_counts(tables.posts(spark, data_dir), tables.scores(spark, data_dir))


_FRACTION = "CASE label WHEN 0 THEN 0.1 WHEN 1 THEN 0.2 WHEN 2 THEN 0.3 WHEN 3 THEN 0.3 END"
_LABELLED = f"SELECT tweet_id, sentiment, {D.label('sentiment')} AS label FROM post_scores"
_KEPT = f"{D.unit_hash('sample', 'tweet_id')} < {_FRACTION}"

JOIN_POSTS_SCORES_SQL = """
SELECT p.full_text, p.id_str, p.created_at, s.tweet_id, s.sentiment
FROM hydrated_posts p JOIN post_scores s ON p.id_str = s.tweet_id"""

STRATIFIED_SAMPLE_SQL = f"""
SELECT tweet_id, sentiment, label FROM ({_LABELLED})
WHERE label IS NOT NULL AND tweet_id IS NOT NULL AND {_KEPT}"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT tweet_id, sentiment,
       CASE WHEN {D.unit_hash('split', 'tweet_id')} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM post_scores WHERE tweet_id IS NOT NULL"""

TRAINING_CORPUS_SQL = f"""
SELECT s.tweet_id, {duck_clean('p.full_text')} AS full_text, s.sentiment, s.label
FROM hydrated_posts p JOIN ({_LABELLED}) s ON p.id_str = s.tweet_id
WHERE s.label IS NOT NULL AND {_KEPT.replace('tweet_id', 's.tweet_id').replace('label', 's.label')}"""

CORPUS_LABEL_COUNTS_SQL = f"""
WITH pairs AS (
  SELECT s.label, CASE WHEN {_KEPT.replace('tweet_id', 's.tweet_id').replace('label', 's.label')}
                  THEN 1 ELSE 0 END AS kept
  FROM hydrated_posts p JOIN ({_LABELLED}) s ON p.id_str = s.tweet_id
  WHERE s.label IS NOT NULL)
SELECT label, count(*) AS n_before, sum(kept) AS n_after, sum(kept) / count(*) AS kept_share
FROM pairs GROUP BY label"""
