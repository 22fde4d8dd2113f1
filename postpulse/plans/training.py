"""Training jobs: text features over the corpus, the classifiers, their test
predictions and metrics, and scoring of posts that have no sentiment score.

All of them start from the training corpus split by post ID. The split corpus
is written once to the shared checkpoint folder (``DataFrame.checkpoint``):
feature fitting, iterative model fits and scoring all read it again, and the
written copy both cuts the lineage and survives lost executors. Feature vectors
of the training rows are cached while models fit and released afterwards;
results are checkpointed before the caches are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.ids import day_of, parse_id
from postpulse.functions.keyhash import FOLD_PURPOSE, unit_hash
from postpulse.functions.text import clean_text
from postpulse.operators import corpus as C
from postpulse.operators import features as FT
from postpulse.operators import metrics as M
from postpulse.operators import models as MD
from postpulse.operators.layout import by_key, spread
from postpulse.operators.shards import shard_range
from postpulse.plans import ingest
from postpulse.sources import tables
from postpulse.workspace import shared_dir


def corpus_posts(spark: SparkSession, data_dir: str, shards: tuple[int, int] | None = None) -> DataFrame:
    """The post columns the corpus needs, spread over the cluster's cores."""
    return spread(tables.posts(spark, data_dir, shards).select("id_str", "full_text"))


def corpus_scores(spark: SparkSession, data_dir: str, shards: tuple[int, int] | None = None) -> DataFrame:
    return tables.scores(spark, data_dir, shards)


def split_corpus(
    spark: SparkSession, data_dir: str, partitions: int | None = None, shards: tuple[int, int] | None = None
) -> DataFrame:
    """The training corpus with a ``split`` column, written to the shared
    checkpoint folder. ``partitions`` optionally hash-partitions it by post
    ID; ``shards`` = (first, last) restricts it to those score and post files."""
    corpus = C.training_corpus(corpus_posts(spark, data_dir, shards), corpus_scores(spark, data_dir, shards))
    corpus = by_key(corpus, partitions, "tweet_id")
    shared_dir(spark)  # fails early when no shared folder is set
    return C.train_test_split(corpus).checkpoint(eager=True)


# Rows per partition of the cached training features. Every iteration of a
# model fit runs one task per partition and aggregates a gradient of
# 10,000 values per task, so partitions are sized by rows, not left at the
# corpus layout.
TRAIN_ROWS_PER_PARTITION = 100_000


class _Prepared:
    """One split with feature stages fitted on its train rows and the train
    feature rows cached; test rows are featurised by the fitted classifier's
    own pipeline."""

    def __init__(self, split: DataFrame, kind: str = "tfidf"):
        self.train_rows = split.where(F.col("split") == "train")
        self.test_rows = split.where(F.col("split") == "test")
        self.n_train = self.train_rows.count()
        self.features = FT.fit_features(self.train_rows, kind)
        parts = max(1, -(-self.n_train // TRAIN_ROWS_PER_PARTITION))
        # Only the label, its index and the vector: texts and tokens are not cached,
        # and a fit finds the table cached as it reads it.
        self.classes = MD.seen_classes(self.train_rows)
        train = MD.index_labels(self.features.transform(self.train_rows), self.classes).select("label", MD.LABEL_INDEX, "features")
        if parts < train.rdd.getNumPartitions():
            # A shuffle of the sparse vectors, so featurising keeps every task.
            train = train.repartition(parts)
        self.train = train.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self.train.unpersist()


def _finish(df: DataFrame, prepared: list[_Prepared]) -> DataFrame:
    out = df.checkpoint(eager=True)
    for p in prepared:
        p.release()
    return out


# --- feature tables -------------------------------------------------------------


def _post_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)  # makes sure the checkpoint folder is set
    posts = spread(tables.posts(spark, data_dir).select("id_str", "fetched_at", "full_text"))
    return posts.select("id_str", "fetched_at", FT.filtered_tokens(clean_text("full_text")).alias("filtered"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched post and hashed bucket: id_str, fetched_at, bucket, term_count."""
    return FT.hashed_term_counts(_post_docs(spark, data_dir), "filtered", ["id_str", "fetched_at"])


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of every occurring bucket over all fetched posts."""
    return FT.idf_weights(_post_docs(spark, data_dir), "filtered")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched post and bucket: id_str, fetched_at, bucket, weight.
    The hashed counts (with per-batch document counts) are written once and
    read by both the IDF and the weighting."""
    keep = ["id_str", "fetched_at"]
    counts = FT.hashed_counts_long(_post_docs(spark, data_dir), "filtered", keep, with_doc_counts=True)
    path = shared_dir(spark, "term-counts", fresh=True)
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    return FT.tfidf(FT.document_counts(counts), FT.idf_from_counts(counts))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched post and vocabulary term: id_str, fetched_at, term, term_count."""
    docs = _post_docs(spark, data_dir).checkpoint(eager=True)
    vocab = FT.vocabulary(docs, "filtered")
    return FT.bag_of_words(docs, "filtered", ["id_str", "fetched_at"], vocab)


def fit_text_features(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """TF-IDF of every corpus row with IDF fitted on all corpus rows:
    tweet_id, label, bucket, weight. The fitted IDF table is saved under
    ``model_dir`` (a fresh shared folder by default) to weight new text the
    same way."""
    model_dir = model_dir or shared_dir(spark, "models", "idf", fresh=True)
    corpus = C.training_corpus(corpus_posts(spark, data_dir), tables.scores(spark, data_dir))
    keep = ["tweet_id", "label"]
    tokens = corpus.select(*keep, FT.filtered_tokens("full_text").alias("filtered"))
    counts = FT.hashed_counts_long(tokens, "filtered", keep, with_doc_counts=True).checkpoint(eager=True)
    FT.idf_from_counts(counts).write.mode("errorifexists").parquet(model_dir)
    idf = spark.read.parquet(model_dir)
    return FT.tfidf(FT.document_counts(counts), idf)


def apply_text_features(spark: SparkSession, model_dir: str, docs: DataFrame, keep: list[str], text_col: str = "full_text") -> DataFrame:
    """TF-IDF of new (cleaned) text with an IDF table saved by
    :func:`fit_text_features`: ``keep`` columns, bucket, weight."""
    tokens = docs.select(*keep, FT.filtered_tokens(text_col).alias("filtered"))
    return FT.tfidf(FT.hashed_term_counts(tokens, "filtered", keep), spark.read.parquet(model_dir))


def top_terms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent terms of each class of the training corpus."""
    corpus = C.training_corpus(corpus_posts(spark, data_dir), tables.scores(spark, data_dir))
    docs = corpus.select("label", FT.filtered_tokens("full_text").alias("filtered"))
    return FT.top_terms_by_label(docs, "filtered")


# --- models ---------------------------------------------------------------------


def svm_binary(spark: SparkSession, data_dir: str, positive: int = 3) -> DataFrame:
    """Test rows scored by one SVM of class ``positive`` against the rest:
    tweet_id, label, margin, prediction."""
    prep = _Prepared(split_corpus(spark, data_dir))
    model = MD.fit_binary_svm(prep.train, positive)
    scored = model.transform(prep.features.transform(prep.test_rows)).select(
        "tweet_id", "label", MD.svm_margin().alias("margin")
    )
    out = scored.withColumn("prediction", (F.col("margin") > 0).cast("int"))
    return _finish(out, [prep])


def _train_ovr(spark: SparkSession, data_dir: str):
    prep = _Prepared(split_corpus(spark, data_dir))
    clf = MD.fit_classifier(prep.train, prep.features, "svm_one_vs_rest")
    return prep, clf


def svm_one_vs_rest(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per-class summary of the one-vs-rest SVM; the model is saved under
    ``model_dir`` (a fresh shared folder by default) for later scoring."""
    prep, clf = _train_ovr(spark, data_dir)
    clf.save(model_dir or shared_dir(spark, "models", "svm_one_vs_rest", fresh=True))
    return _finish(MD.ovr_summary(clf, prep.train_rows), [prep])


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the one-vs-rest SVM's class: tweet_id, label, prediction."""
    prep, clf = _train_ovr(spark, data_dir)
    out = clf.transform(prep.test_rows).select("tweet_id", "label", "prediction")
    return _finish(out, [prep])


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the logistic regression's class and its probability."""
    prep = _Prepared(split_corpus(spark, data_dir))
    clf = MD.fit_classifier(prep.train, prep.features, "logistic_regression")
    out = clf.transform(prep.test_rows).select(
        "tweet_id", "label", "prediction", MD.max_probability().alias("probability")
    )
    return _finish(out, [prep])


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the naive Bayes class (an original label)."""
    prep = _Prepared(split_corpus(spark, data_dir))
    clf = MD.fit_classifier(prep.train, prep.features, "naive_bayes")
    out = clf.transform(prep.test_rows).select("tweet_id", "label", "prediction")
    return _finish(out, [prep])


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` test rows by tweet_id with the logistic regression's
    prediction, probability and tokens."""
    prep = _Prepared(split_corpus(spark, data_dir))
    clf = MD.fit_classifier(prep.train, prep.features, "logistic_regression")
    first = prep.test_rows.orderBy("tweet_id").limit(n)
    out = clf.transform(first).select(
        "tweet_id", "full_text", "sentiment", "label", "filtered", "prediction",
        MD.max_probability().alias("probability"),
    )
    return _finish(out, [prep])


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    partitions: int | None = None,
    shards: tuple[int, int] | None = None,
) -> DataFrame:
    """Train the one-vs-rest SVM on TF-IDF (IDF from train rows only) and
    report n_train, n_test and the four test metrics. The classifier (with
    its feature stages) is saved under ``model_dir``."""
    prep = _Prepared(split_corpus(spark, data_dir, partitions, shards))
    clf = MD.fit_classifier(prep.train, prep.features, "svm_one_vs_rest")
    if model_dir:
        clf.save(model_dir)
    metrics = M.classification_metrics(clf.transform(prep.test_rows))
    return _finish(_metrics_row(prep, metrics), [prep])


def train_from_raw_files(
    spark: SparkSession,
    folder: str,
    model_dir: str | None = None,
    partitions: int | None = None,
    shards: tuple[int, int] | None = None,
) -> DataFrame:
    """:func:`train_and_evaluate` over a folder of raw score and post files. The posts are
    flattened first, to one tab-separated file a shard in the folder's ``posts``; shards
    that are there already are not written again. A missing file of the range ``shards`` is an error."""
    ingest.flatten_posts(spark, folder, f"{folder.rstrip('/')}/posts", shards, resume=True)
    return train_and_evaluate(spark, folder, model_dir, partitions, shards)


def _metrics_row(prep: _Prepared, metrics: DataFrame) -> DataFrame:
    return metrics.select(
        F.lit(prep.n_train).cast("long").alias("n_train"),
        F.col("n").alias("n_test"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of every (features, model) candidate on one shared split."""
    split = split_corpus(spark, data_dir)
    rows = None
    prepared = []
    for kind in ("tfidf", "bag_of_words"):
        prep = _Prepared(split, kind)
        prepared.append(prep)
        classes = MD.seen_classes(prep.train_rows)
        for model in MD.MODELS:
            clf = MD.fit_classifier(prep.train, prep.features, model, classes)
            m = M.classification_metrics(clf.transform(prep.test_rows)).select(
                F.lit(kind).alias("features"),
                F.lit(model).alias("model"),
                F.col("n").alias("n_test"),
                "accuracy",
                "weighted_precision",
                "weighted_recall",
                "weighted_f1",
            )
            rows = m if rows is None else rows.unionByName(m)
    return _finish(rows, prepared)


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    reg_params: Sequence[float] = (0.01, 0.1, 1.0),
    folds: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Choose the L2 regularisation of the one-vs-rest SVM by cross-validation over
    the train rows: reg_param, fold, n_fit, n_held_out, weighted_f1, selected.

    All rows of a post ID share a fold, and features are fitted anew without the
    fold. The value with the largest mean ``weighted_f1`` is selected, the smallest of equals. A model
    with it is fitted on all train rows and saved under ``model_dir`` (a fresh shared
    folder by default), next to its metrics on the test rows (``test_metrics``)."""
    split = split_corpus(spark, data_dir)
    train = split.where(F.col("split") == "train")
    fold = F.floor(unit_hash("tweet_id", FOLD_PURPOSE) * folds).cast("int")
    # The texts are cut into terms once for all folds and settings.
    terms = FT.hashed_terms(train).select("label", fold.alias("fold"), "rawFeatures").persist(StorageLevel.MEMORY_AND_DISK)
    scores = []
    for i in range(folds):
        # A pass over the fold's features serves every setting.
        prep = _Prepared(terms.withColumn("split", F.when(F.col("fold") == i, "test").otherwise("train")), "hashed_terms")
        for reg in reg_params:
            clf = MD.fit_classifier(prep.train, prep.features, "svm_one_vs_rest", prep.classes, regParam=reg)
            m = M.classification_metrics(clf.transform(prep.test_rows)).first()
            scores.append((float(reg), i, prep.n_train, m["n"] or 0, m["weighted_f1"]))
        prep.release()
    terms.unpersist()
    mean = {reg: fmean(f1 or 0.0 for r, _, _, _, f1 in scores if r == reg) for reg in map(float, reg_params)}
    best = min(mean, key=lambda reg: (-mean[reg], reg))
    prep = _Prepared(split)
    clf = MD.fit_classifier(prep.train, prep.features, "svm_one_vs_rest", prep.classes, regParam=best)
    model_dir = model_dir or shared_dir(spark, "models", "tuned_svm", fresh=True)
    clf.save(model_dir)
    _metrics_row(prep, M.classification_metrics(clf.transform(prep.test_rows))).write.parquet(f"{model_dir}/test_metrics")
    prep.release()
    schema = "reg_param double, fold int, n_fit long, n_held_out long, weighted_f1 double, selected boolean"
    return spark.createDataFrame([(*row, row[0] == best) for row in scores], schema)


def backtest_classifier(spark: SparkSession, data_dir: str, train_percent: int = 70) -> DataFrame:
    """Train on the earlier days and measure each later day: day, n_train, n_test,
    accuracy, weighted_f1.

    Train days are the fewest first days that hold ``train_percent`` of the dated corpus
    rows. Without later days the result is empty."""
    shared_dir(spark)  # fails early when no shared folder is set
    corpus = C.training_corpus(corpus_posts(spark, data_dir), corpus_scores(spark, data_dir))
    dated = corpus.withColumn("day", day_of(parse_id("tweet_id"))).where("day IS NOT NULL").checkpoint(eager=True)
    sizes = sorted(dated.groupBy("day").count().collect())
    total, seen, cut = sum(n for _, n in sizes), 0, None
    for cut, n in sizes:
        seen += n
        if 100 * seen >= train_percent * total:
            break
    if seen == total:
        return spark.createDataFrame([], "day date, n_train long, n_test long, accuracy double, weighted_f1 double")
    prep = _Prepared(dated.withColumn("split", F.when(F.col("day") <= F.lit(cut), "train").otherwise("test")))
    clf = MD.fit_classifier(prep.train, prep.features, "svm_one_vs_rest", prep.classes)
    metrics = M.classification_metrics(clf.transform(prep.test_rows), by=["day"])
    out = metrics.select("day", F.lit(prep.n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "accuracy", "weighted_f1")
    return _finish(out, [prep])


def unscored_posts(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """``tweet_id``, ``id_str`` and ``full_text`` of the current post versions whose
    id_str equals no score row's tweet_id."""
    # The same copy as latest_post_versions takes, without carrying its other columns.
    newest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), "id_str", "full_text")).alias("newest")
    copies = posts.select(parse_id("id_str").alias("tweet_id"), "id_str", "full_text", "fetched_at")
    latest = copies.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(newest).select("tweet_id", "newest.id_str", "newest.full_text")
    keys = scores.select(F.col("tweet_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return latest.join(keys, latest["id_str"] == keys["_k"], "left_anti")


def score_unlabeled_posts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Predicted class of every post without a score: tweet_id, prediction.

    Loads the classifier saved under ``model_dir``, training and saving one
    first when the folder is not given; the predictions are written as a
    table keyed by post ID under ``output_dir`` and returned read back."""
    if not model_dir:
        model_dir = shared_dir(spark, "models", "svm_one_vs_rest", fresh=True)
        train_and_evaluate(spark, data_dir, model_dir)
    clf = MD.Classifier.load(model_dir)
    todo = unscored_posts(tables.posts(spark, data_dir), tables.scores(spark, data_dir))
    docs = todo.select("tweet_id", clean_text("full_text").alias("full_text"))
    out = clf.transform(docs).select("tweet_id", F.col("prediction").cast("int").alias("prediction"))
    output_dir = output_dir or shared_dir(spark, "predictions", fresh=True)
    out.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def predicted_daily_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, predicted class) of the unscored posts: n_posts."""
    preds = score_unlabeled_posts(spark, data_dir)
    return preds.groupBy(day_of("tweet_id").alias("day"), "prediction").agg(F.count(F.lit(1)).alias("n_posts"))


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry point: train and evaluate the classifier on the
    score and post files of a shard range, print the metrics, and save the
    model and the metrics row."""
    import argparse

    ap = argparse.ArgumentParser(prog="postpulse.plans.training", description="Train and evaluate the sentiment classifier.")
    ap.add_argument("--data", required=True, help="folder of the input tables")
    ap.add_argument("--out", required=True, help="output folder for model/ and metrics/")
    ap.add_argument("--shards", help="shard range, e.g. 1-4 (default: all shards)")
    ap.add_argument("--partitions", type=int, default=None, help="hash-partition the corpus by post ID")
    ap.add_argument("--flatten", action="store_true", help="the folder holds raw files: flatten its posts first")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("postpulse train and evaluate").config("spark.ui.enabled", "false").getOrCreate()
    job = train_from_raw_files if args.flatten else train_and_evaluate
    metrics = job(
        spark, args.data, f"{args.out}/model", args.partitions, shard_range(args.shards)
    )
    metrics.write.mode("errorifexists").parquet(f"{args.out}/metrics")
    for row in metrics.collect():
        print(row.asDict())


if __name__ == "__main__":
    main()


# --- the same results in DuckDB SQL ------------------------------------------------

def _duck_sql():
    from postpulse.plans import corpus as PC
    from postpulse.plans.text import duck_clean, duck_filtered

    corpus_rows = PC.TRAINING_CORPUS_SQL
    top = f"""
WITH c AS ({corpus_rows}),
d AS (SELECT label, {duck_filtered('full_text')} AS filtered FROM c),
per_doc AS (SELECT d.label, t.term, count(*) AS k
            FROM (SELECT row_number() OVER () AS doc, label, filtered FROM d) d,
                 unnest(d.filtered) AS t(term)
            GROUP BY d.doc, d.label, t.term),
s AS (SELECT label, term, sum(k) AS n_occurrences, count(*) AS n_docs FROM per_doc GROUP BY label, term),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n_occurrences DESC, term) AS rank FROM s)
SELECT label, CAST(rank AS INTEGER) AS rank, term, n_occurrences, n_docs FROM r WHERE rank <= 20"""
    bow = f"""
WITH d AS (SELECT row_number() OVER () AS doc, id_str, fetched_at, {duck_filtered(duck_clean('full_text'))} AS filtered
           FROM hydrated_posts),
per_doc AS (SELECT d.doc, d.id_str, d.fetched_at, t.term, count(*) AS k
            FROM d, unnest(d.filtered) AS t(term) GROUP BY d.doc, d.id_str, d.fetched_at, t.term),
v AS (SELECT term FROM per_doc GROUP BY term HAVING count(*) >= 5
      ORDER BY sum(k) DESC, term LIMIT 10000)
SELECT id_str, fetched_at, per_doc.term, CAST(k AS DOUBLE) AS term_count
FROM per_doc JOIN v ON per_doc.term = v.term"""
    return top, bow


TOP_TERMS_BY_LABEL_SQL, BAG_OF_WORDS_SQL = _duck_sql()


def _duck_hashed_sql():
    from postpulse.plans import corpus as PC
    from postpulse.plans.duck import term_buckets_cte
    from postpulse.plans.text import duck_clean, duck_filtered

    def counts(docs: str, keys: str) -> str:
        # docs: (doc, <keys>, filtered); result CTE "counts" (doc, <keys>, bucket, term_count).
        return f"""
d AS ({docs}),
toks AS (SELECT d.doc, {', '.join('d.' + k for k in keys.split(', '))}, t.term
         FROM d, unnest(d.filtered) AS t(term)),
terms AS (SELECT DISTINCT term FROM toks),
{term_buckets_cte('terms')},
counts AS (SELECT toks.doc, {keys}, b.bucket, CAST(count(*) AS DOUBLE) AS term_count
           FROM toks JOIN term_buckets b ON toks.term = b.term GROUP BY ALL),
idf AS (SELECT bucket, count(*) AS doc_freq,
               CASE WHEN count(*) >= 5 THEN ln(((SELECT count(*) FROM d) + 1) / (count(*) + 1)) ELSE 0.0 END AS idf
        FROM counts GROUP BY bucket)"""

    post_docs = (
        f"SELECT row_number() OVER () AS doc, id_str, fetched_at, "
        f"{duck_filtered(duck_clean('full_text'))} AS filtered FROM hydrated_posts"
    )
    corpus_docs = (
        f"SELECT row_number() OVER () AS doc, tweet_id, label, {duck_filtered('full_text')} AS filtered "
        f"FROM ({PC.TRAINING_CORPUS_SQL})"
    )
    posts = counts(post_docs, "id_str, fetched_at")
    corpus = counts(corpus_docs, "tweet_id, label")
    return (
        f"WITH {posts}\nSELECT id_str, fetched_at, bucket, term_count FROM counts",
        f"WITH {posts}\nSELECT bucket, doc_freq, idf FROM idf",
        f"WITH {posts}\nSELECT c.id_str, c.fetched_at, c.bucket, c.term_count * i.idf AS weight "
        f"FROM counts c JOIN idf i ON c.bucket = i.bucket",
        f"WITH {corpus}\nSELECT c.tweet_id, c.label, c.bucket, c.term_count * i.idf AS weight "
        f"FROM counts c JOIN idf i ON c.bucket = i.bucket",
    )


HASHED_TERM_COUNTS_SQL, IDF_WEIGHTS_SQL, TFIDF_SQL, FIT_TEXT_FEATURES_SQL = _duck_hashed_sql()
