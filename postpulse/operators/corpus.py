"""The labelled training corpus: posts joined to their scores, labelled,
sampled per class and cleaned.

Scores and posts are paired by exact string equality of the post ID, as in
the original data: '07' does not match '7' and nulls never match. The sample
and the train/test split use per-ID key hashes (see
:mod:`postpulse.functions.keyhash`), so they are reproducible and do not depend
on partitioning. Labelling and sampling touch only score columns, so they run
before the join and shrink its shuffle; text is cleaned only for the rows kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.keyhash import SAMPLE_PURPOSE, SPLIT_PURPOSE, unit_hash
from postpulse.functions.labels import sentiment_label
from postpulse.functions.text import clean_text

# Keep fractions of the stratified sample for labels 0, 1, 2 and 3.
SAMPLE_FRACTIONS = {0: 0.1, 1: 0.2, 2: 0.3, 3: 0.3}
TRAIN_FRACTION = 0.7


def attach_scores(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join of posts and score rows on id_str = tweet_id as exact
    strings; repeated rows multiply. Columns: full_text, id_str, created_at,
    tweet_id, sentiment."""
    p = posts.select("full_text", "id_str", "created_at")
    s = scores.select("tweet_id", "sentiment")
    return p.join(s, p["id_str"] == s["tweet_id"], "inner")


def with_label(scores: DataFrame) -> DataFrame:
    return scores.withColumn("label", sentiment_label("sentiment"))


def _fraction_of(label, fractions: dict[int, float]):
    """The keep fraction of a label, one map lookup (null for other labels)."""
    pairs = []
    for k, f in sorted(fractions.items()):
        pairs += [F.lit(int(k)), F.lit(float(f))]
    return F.create_map(*pairs)[label]


def sample_keep(tweet_id, label, fractions=SAMPLE_FRACTIONS, seed: int = 0):
    """True when a labelled row is in the stratified sample, null when its
    label has no fraction or its label or ID is null (never kept). A plain
    comparison, so the optimizer sees a selective filter (and may push a
    runtime Bloom filter of the kept IDs into the other side of a join)."""
    u = unit_hash(tweet_id, SAMPLE_PURPOSE, seed)
    return u < _fraction_of(label, fractions)


def stratified_sample(
    labelled: DataFrame,
    fractions=SAMPLE_FRACTIONS,
    seed: int = 0,
    id_col: str = "tweet_id",
    method: str = "hash",
) -> DataFrame:
    """Rows of a labelled table kept by the per-class sample.

    ``method="hash"`` (default) keeps a row when its ID's key hash is below
    its label's fraction: reproducible under any partitioning, and all rows of
    an ID in one class go together. ``method="random"`` uses Spark's
    per-row Bernoulli sampler (``sampleBy``), which depends on partitioning."""
    if method == "random":
        return labelled.where(F.col("label").isNotNull()).sampleBy("label", fractions, seed)
    return labelled.where(sample_keep(F.col(id_col), F.col("label"), fractions, seed))


def split_of(tweet_id, train_fraction: float = TRAIN_FRACTION, seed: int = 0):
    """'train' when the ID's split draw is below the fraction, else 'test'."""
    u = unit_hash(tweet_id, SPLIT_PURPOSE, seed)
    return F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = 0,
    id_col: str = "tweet_id",
    method: str = "hash",
) -> DataFrame:
    """Rows with a non-null ID and their split column. With the default key
    hash, rows of one ID share a split whatever the partitioning;
    ``method="random"`` uses Spark's ``randomSplit`` instead."""
    keyed = df.where(F.col(id_col).isNotNull())
    if method == "random":
        train, test = keyed.randomSplit([train_fraction, 1 - train_fraction], seed)
        return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return keyed.withColumn("split", split_of(F.col(id_col), train_fraction, seed))


def training_corpus(
    posts: DataFrame, scores: DataFrame, fractions=SAMPLE_FRACTIONS, seed: int = 0
) -> DataFrame:
    """Cleaned, labelled and sampled post-score pairs: tweet_id, full_text
    (cleaned), sentiment, label."""
    s = scores.select("tweet_id", "sentiment", sentiment_label("sentiment").alias("label"))
    s = s.where(F.col("label").isNotNull() & sample_keep(F.col("tweet_id"), F.col("label"), fractions, seed))
    p = posts.select("id_str", "full_text").where(F.col("id_str").isNotNull())
    joined = p.join(s, p["id_str"] == s["tweet_id"], "inner")
    return joined.select("tweet_id", clean_text("full_text").alias("full_text"), "sentiment", "label")


def corpus_label_counts(
    posts: DataFrame, scores: DataFrame, fractions=SAMPLE_FRACTIONS, seed: int = 0
) -> DataFrame:
    """Labelled pairs per label before and after the sample: label,
    n_before, n_after, kept_share.

    Pairs are counted, not built: each side is first reduced to counts per
    ID (and label), so an ID with very many rows on both sides costs one row
    per side, and the pair count of an ID is the product of its counts."""
    s = scores.select("tweet_id", sentiment_label("sentiment").alias("label")).where(
        F.col("label").isNotNull() & F.col("tweet_id").isNotNull()
    )
    kept = F.coalesce(sample_keep(F.col("tweet_id"), F.col("label"), fractions, seed), F.lit(False))
    s = s.withColumn("kept", kept.cast("long"))
    per_score = s.groupBy("tweet_id", "label").agg(F.count(F.lit(1)).alias("n_s"), F.sum("kept").alias("kept_s"))
    per_post = posts.where(F.col("id_str").isNotNull()).groupBy("id_str").agg(F.count(F.lit(1)).alias("n_p"))
    pairs = per_post.join(per_score, per_post["id_str"] == per_score["tweet_id"], "inner")
    return (
        pairs.groupBy("label")
        .agg(
            F.sum(F.col("n_p") * F.col("n_s")).alias("n_before"),
            F.sum(F.col("n_p") * F.col("kept_s")).alias("n_after"),
        )
        .select("label", "n_before", "n_after", (F.col("n_after") / F.col("n_before")).alias("kept_share"))
    )
