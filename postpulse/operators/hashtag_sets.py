"""Hashtags that are used together.

Of all sets of hashtags that enough posts have, only closed ones are of interest: those
that no further hashtag can join without losing posts. A bot that repeats thirty hashtags makes one
closed set, but a billion sets. Closed sets are therefore grown from closed sets, never
by single hashtags: a set and one more hashtag stand for a group of posts, and
whatever all of these have in common is the next set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.authors import distinct_tags
from postpulse.operators.posts import current_fields
from postpulse.workspace import shared_dir


def closed_sets(tag_lists: DataFrame, min_posts: int) -> DataFrame:
    """``hashtags`` (in ascending order) and ``n_posts`` of every closed set of one or
    more hashtags that at least ``min_posts`` posts have. ``tag_lists`` has ``tags``, without repeats,
    and ``n``, the posts with just these.

    A set is reached in one way only: from the largest set that it grew from, by its
    hashtag ``core``. An extension that brings in a hashtag before its own core is
    left out, as it is found elsewhere. Rounds go on as long as sets grow; each costs a pass
    over the posts that have one of the last round's sets."""
    shared_dir(tag_lists.sparkSession)  # makes sure the checkpoint folder is set
    kept = tag_lists.select(F.array_sort("tags").alias("tags"), F.col("n").cast("long").alias("n")).where(F.size("tags") > 0)
    # Of each set: itself, the hashtag that it was grown by, and the posts that have it.
    held = kept.select(F.array().cast("array<string>").alias("set"), F.lit("").alias("core"), "tags", "n")
    found = []
    while True:
        # For each set and further hashtag, how many posts have which hashtags.
        more = held.select("*", F.explode(F.filter(F.array_except("tags", "set"), lambda tag: tag > F.col("core"))).alias("tag"))
        together = more.select("set", "tag", "n", F.explode("tags").alias("other")).groupBy("set", "tag", "other").agg(F.sum("n").alias("n"))
        # A hashtag that all of the posts have is as frequent as the one they were chosen by.
        chosen = together.where("other = tag").select("set", "tag", F.col("n").alias("n_posts")).where(F.col("n_posts") >= min_posts)
        common = together.join(chosen, ["set", "tag"]).where("n = n_posts").groupBy("set", "tag", "n_posts")
        grown = common.agg(F.array_sort(F.collect_list("other")).alias("hashtags"))
        before = lambda tags: F.filter(tags, lambda tag: tag < F.col("tag"))
        grown = grown.where(before("hashtags") == before("set")).checkpoint()
        if grown.isEmpty():
            break
        found.append(grown.select("hashtags", "n_posts"))
        held = more.join(grown, ["set", "tag"]).select(F.col("hashtags").alias("set"), F.col("tag").alias("core"), "tags", "n").checkpoint()
    return reduce(DataFrame.unionByName, found) if found else kept.select(F.col("tags").alias("hashtags"), F.col("n").alias("n_posts")).where("false")


def hashtag_sets(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Closed sets of two or more hashtags that at least ``min_posts`` current posts
    have: hashtags, n_posts and lift, the set's share of all posts over the product of its hashtags' own shares."""
    tags = current_fields(posts, hashtags=F.col("hashtags")).select(F.array_sort(F.coalesce(distinct_tags("hashtags"), F.array())).alias("tags"))
    lists = tags.groupBy("tags").agg(F.count(F.lit(1)).alias("n"))
    shared_dir(posts.sparkSession)
    lists = lists.checkpoint()
    n_all = lists.agg(F.sum("n")).first()[0] or 0
    sets = closed_sets(lists, min_posts).where(F.size("hashtags") > 1)
    single = lists.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg((F.sum("n") / n_all).alias("share"))
    # Logarithms add up where the product of many small shares would run out of range.
    by_chance = F.sum(F.log("share"))
    return (
        sets.select("hashtags", "n_posts", F.explode("hashtags").alias("tag"))
        .join(single, "tag")
        .groupBy("hashtags", "n_posts")
        .agg(F.exp(F.log(F.first("n_posts") / n_all) - by_chance).alias("lift"))
        .select("hashtags", "n_posts", "lift")
    )
