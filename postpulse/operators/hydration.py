"""Resolving listed post IDs against the archive of fetched posts.

Fetching ("hydrating") posts by ID is a network step outside Spark; what runs
here is its table side: which listed IDs have a fetched post, which do not, and
how coverage and sentiment differ between the two. Every operator compares
parsed 64-bit IDs, so spellings such as '0123' and '123' are one ID. The post
side is reduced to distinct IDs before a join so that re-fetched copies never
multiply rows, and semi/anti joins keep the ID side unmultiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ids import day_of, parse_id
from postpulse.functions.labels import usable_score


def fetched_ids(posts: DataFrame) -> DataFrame:
    """Distinct parsed IDs of fetched posts, column ``pid``."""
    return (
        posts.select(parse_id("id_str").alias("pid"))
        .where(F.col("pid").isNotNull())
        .distinct()
    )


def hydrate(ids: DataFrame, posts: DataFrame) -> DataFrame:
    """Every fetched copy of a post whose ID is listed: tweet_id, id_str,
    full_text, created_at, fetched_at. Repeated lines do not multiply rows."""
    listed = ids.select(parse_id("value").alias("tweet_id")).where(F.col("tweet_id").isNotNull()).distinct()
    p = posts.select(
        parse_id("id_str").alias("tweet_id"), "id_str", "full_text", "created_at", "fetched_at"
    ).where(F.col("tweet_id").isNotNull())
    return p.join(listed, "tweet_id", "left_semi")


def unhydrated(ids: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct listed IDs with no fetched post: tweet_id, first_shard (the
    smallest shard listing it), n_lines (lines listing it in any spelling)."""
    listed = (
        ids.select(parse_id("value").alias("tweet_id"), "shard")
        .where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(F.min("shard").alias("first_shard"), F.count(F.lit(1)).alias("n_lines"))
    )
    got = fetched_ids(posts).withColumnRenamed("pid", "tweet_id")
    return listed.join(got, "tweet_id", "left_anti")


def _with_fetched(keys: DataFrame, posts: DataFrame) -> DataFrame:
    got = fetched_ids(posts).withColumn("fetched", F.lit(True))
    return keys.join(got, "pid", "left").withColumn("fetched", F.coalesce("fetched", F.lit(False)))


def hydration_coverage(ids: DataFrame, posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per day of the distinct listed IDs: n_ids, n_fetched, fetched_share."""
    listed = ids.select(parse_id("value").alias("pid")).where(F.col("pid").isNotNull()).distinct()
    flagged = _with_fetched(listed, posts)
    return (
        flagged.groupBy(day_of("pid", tz).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.sum(F.col("fetched").cast("long")).alias("n_fetched"),
        )
        .withColumn("fetched_share", F.col("n_fetched") / F.col("n_ids"))
    )


def fetched_vs_deleted_sentiment(scores: DataFrame, posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per (day, fetched): score rows with a parseable ID and the mean of
    their usable scores, fetched meaning a post with that ID exists.

    Score rows are first reduced to one row per ID (row count, score sum and
    count); the join then sees each ID once, and the reduction's partitioning
    by ID is reused by the join."""
    per_id = (
        scores.select(parse_id("tweet_id").alias("pid"), usable_score("sentiment").alias("s"))
        .where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("s").alias("sum_s"), F.count("s").alias("n_s"))
    )
    flagged = _with_fetched(per_id, posts)
    return (
        flagged.groupBy(day_of("pid", tz).alias("day"), "fetched")
        .agg(F.sum("n").alias("n_rows"), F.sum("sum_s").alias("sum_s"), F.sum("n_s").alias("n_s"))
        .select("day", "fetched", "n_rows", F.when(F.col("n_s") > 0, F.col("sum_s") / F.col("n_s")).alias("avg_sentiment"))
    )
