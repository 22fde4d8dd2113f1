"""Reply threads: which post set off each reply, and at how many steps.

A reply names the post above it, so a thread is a tree that is climbed from below.
Every round doubles the steps that each post has climbed: a thread of a thousand
levels takes ten rounds, and a post leaves the search once it is at the top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ids import parse_id
from postpulse.operators.authors import post_scores
from postpulse.operators.posts import current_fields
from postpulse.workspace import shared_dir


def _climb(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id``, ``root`` and ``depth`` of every ID in ``parents`` (id, parent; one row an
    ID) that has a root, an ID without a row. For the others, which run into a
    loop: ``id``, ``up`` (an ID on the loop) and ``low`` (the smallest one between)."""
    done = parents.select("id", F.col("parent").alias("root"), F.lit(0).alias("depth")).where("false")
    open_ = parents.select("id", F.col("parent").alias("up"), F.lit(1).alias("depth"), F.col("id").alias("low")).checkpoint()
    steps, n_before = 1, None
    while True:
        n_open = open_.count()
        # As long as any open ID has a root, a round reaches one. A loop has at most
        # as many IDs as are left then.
        if not n_open or (n_open == n_before and steps >= n_open):
            return done, open_.select("id", "up", "low")
        n_before = n_open
        above = open_.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("low").alias("_low"))
        finished = done.select(F.col("id").alias("up"), "root", F.col("depth").alias("_rest"))
        moved = open_.join(above, "up", "left").join(finished, "up", "left").checkpoint()
        still = F.col("_up").isNotNull()
        root, depth = F.coalesce("root", "up").alias("root"), (F.col("depth") + F.coalesce("_rest", F.lit(0))).alias("depth")
        done = done.unionByName(moved.where(~still).select("id", root, depth))
        open_ = moved.where(still).select("id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), F.least("low", "_low").alias("low"))
        steps *= 2


def thread_places(parents: DataFrame) -> DataFrame:
    """``id``, ``root`` and ``depth`` (1 for a direct reply) of every reply in
    ``parents`` (id, parent; one row an ID). The smallest ID of a loop counts as having no parent."""
    shared_dir(parents.sparkSession)  # makes sure the checkpoint folder is set
    places, looped = _climb(parents)
    looped = looped.checkpoint()
    if looped.isEmpty():
        return places
    # All of a loop lies between an ID on it and where that one gets to.
    lowest = looped.join(looped.select(F.col("id").alias("up"), F.col("low").alias("first")), "up").where("id = first").select("id")
    cut = parents.join(looped.select("id"), "id", "left_semi").join(lowest, "id", "left_anti")
    return places.unionByName(_climb(cut)[0])


def reply_threads(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Per post with replies: root_id, root_fetched, n_replies at any depth, max_depth
    and avg_sentiment, the mean of the replies' usable scores.

    The parent is the one in a post's latest copy. Replies to one missing post are one thread."""
    current = current_fields(posts, parent=parse_id("in_reply_to_status_id_str"))
    places = thread_places(current.where("parent IS NOT NULL").select(F.col("tweet_id").alias("id"), "parent"))
    threads = (
        places.join(post_scores(scores), F.col("id") == F.col("tweet_id"), "left")
        .groupBy(F.col("root").alias("root_id"))
        .agg(F.count(F.lit(1)).alias("n_replies"), F.max("depth").cast("int").alias("max_depth"), (F.sum("total") / F.sum("n")).alias("avg_sentiment"))
    )
    fetched = posts.select(parse_id("id_str").alias("root_id"), F.lit(True).alias("found")).where("root_id IS NOT NULL").distinct()
    return threads.join(fetched, "root_id", "left").select(
        "root_id", F.coalesce("found", F.lit(False)).alias("root_fetched"), "n_replies", "max_depth", "avg_sentiment"
    )
