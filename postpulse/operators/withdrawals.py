"""Withdrawn posts and the reposts that repeat them.

A post is withdrawn once its latest copy has no text. Reposts carry the text of the
post they repeat, so they go too, and so do reposts of those. The search goes from the
withdrawn posts outwards, one level of reposts a round: each round joins only the posts
found in the last one, and there are as many rounds as the longest chain has reposts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ids import parse_id
from postpulse.operators.posts import current_fields
from postpulse.workspace import shared_dir


def withdrawn_posts(posts: DataFrame) -> DataFrame:
    """``tweet_id`` of every withdrawn post in ``posts``, once each.

    A post counts as a repost if any of its copies is one. Empty text is text, and
    replies to withdrawn posts stay."""
    shared_dir(posts.sparkSession)  # makes sure the checkpoint folder is set
    reposts = (
        posts.select(parse_id("id_str").alias("tweet_id"), parse_id("retweeted_status_id_str").alias("source"))
        .where("tweet_id IS NOT NULL AND source IS NOT NULL")
        .distinct()
        .checkpoint()
    )
    found = current_fields(posts, withdrawn=F.col("full_text").isNull()).where("withdrawn").select("tweet_id").checkpoint()
    newest = found
    while not newest.isEmpty():
        repeats = reposts.join(newest.select(F.col("tweet_id").alias("source")), "source", "left_semi").select("tweet_id").distinct()
        newest = repeats.join(found, "tweet_id", "left_anti").checkpoint()
        found = found.unionByName(newest)
    return found


def _withdrawn_key() -> Column:
    """The post that a row stands or falls with: its own, or the one it repeats where
    its own ID cannot be read."""
    return F.coalesce(parse_id("id_str"), parse_id("retweeted_status_id_str"))


def without_withdrawn(posts: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The rows of ``posts`` that are neither copies of ``withdrawn`` posts nor, without
    a readable ID, reposts of them. Exact repeats stay."""
    return posts.join(withdrawn, _withdrawn_key() == withdrawn["tweet_id"], "left_anti")


def texts_without_id(posts: DataFrame, withdrawn: DataFrame, text: Column | str = "full_text") -> DataFrame:
    """``gone_id`` and ``gone_text`` of the rows that :func:`without_withdrawn` removes
    though their ID cannot be read."""
    nameless = posts.where(parse_id("id_str").isNull())
    removed = nameless.join(withdrawn, _withdrawn_key() == withdrawn["tweet_id"], "left_semi")
    text = F.col(text) if isinstance(text, str) else text
    return removed.select(F.coalesce("id_str", F.lit("")).alias("gone_id"), F.coalesce(text, F.lit("")).alias("gone_text")).distinct()


def without_withdrawn_texts(rows: DataFrame, id_col: str, withdrawn: DataFrame, nameless: DataFrame) -> DataFrame:
    """``rows`` derived from posts (``id_col``, ``full_text``) without those of
    ``withdrawn`` posts. They no longer tell what they repost, so a row whose ID
    cannot be read goes if its ID and text are in ``nameless`` (:func:`texts_without_id`)."""
    same_text = (
        parse_id(id_col).isNull()
        & (F.coalesce(rows[id_col], F.lit("")) == nameless["gone_id"])
        & (F.coalesce(rows["full_text"], F.lit("")) == nameless["gone_text"])
    )
    return rows.join(nameless, same_text, "left_anti").join(
        withdrawn.select(F.col("tweet_id").alias("gone")), parse_id(rows[id_col]) == F.col("gone"), "left_anti"
    )
