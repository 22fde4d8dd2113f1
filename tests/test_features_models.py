import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import functions as F

from postpulse.functions import tokens as TK
from postpulse.operators import features as FT
from postpulse.operators import metrics as M
from postpulse.plans import training as T

BUCKETS = {"a": 6467, "mask": 8733, "virus": 2301, "topic19": 9728, "lockdown": 990, "covid19": 8506}


def test_term_buckets_are_the_published_ones(spark):
    # A null and an empty list are documents without entries.
    docs = spark.createDataFrame([([*BUCKETS, "a"],), ([],), (None,)], "filtered array<string>")
    got = {r.bucket: r.term_count for r in FT.hashed_term_counts(docs, "filtered", []).collect()}
    assert got == {b: 2.0 if term == "a" else 1.0 for term, b in BUCKETS.items()}
    counts = FT.hashed_counts_long(docs, "filtered", [], with_doc_counts=True)
    assert counts.where(F.col("bucket") == FT.DOC_COUNT_BUCKET).count() == 3


def test_bucket_counts_match_hashing_tf_vectors(spark, odd_dir):
    from postpulse.functions.text import clean_text
    from postpulse.sources import tables

    docs = tables.posts(spark, odd_dir).select(
        F.monotonically_increasing_id().alias("rid"), FT.filtered_tokens(clean_text("full_text")).alias("filtered")
    ).checkpoint(eager=True)
    ours = {}
    for r in FT.hashed_term_counts(docs, "filtered", ["rid"]).collect():
        ours.setdefault(r.rid, {})[r.bucket] = r.term_count
    vecs = HashingTF(inputCol="filtered", outputCol="v", numFeatures=10000).transform(docs).collect()
    for r in vecs:
        want = {int(i): float(v) for i, v in zip(r.v.indices, r.v.values)}
        assert ours.get(r.rid, {}) == want


def test_idf_matches_spark_idf(spark, odd_dir):
    from postpulse.functions.text import clean_text
    from postpulse.sources import tables

    docs = tables.posts(spark, odd_dir).select(FT.filtered_tokens(clean_text("full_text")).alias("filtered"))
    docs = docs.checkpoint(eager=True)
    ours = {r.bucket: r.idf for r in FT.idf_weights(docs, "filtered").collect()}
    tf = HashingTF(inputCol="filtered", outputCol="tf", numFeatures=10000).transform(docs)
    model = IDF(inputCol="tf", outputCol="w", minDocFreq=5).fit(tf)
    spark_idf = model.idf.toArray()
    for b, v in ours.items():
        assert math.isclose(v, spark_idf[b], rel_tol=1e-9, abs_tol=1e-12), b


def test_idf_golden(spark):
    # Eight made-up documents: 'all' in 8, 'five' in 5, 'four' in 4.
    docs = [["all"] + (["five"] if i < 5 else []) + (["four"] if i < 4 else []) for i in range(8)]
    df = spark.createDataFrame([(d,) for d in docs], "filtered array<string>")
    got = {r.bucket: (r.doc_freq, r.idf) for r in FT.idf_weights(df, "filtered").collect()}
    bucket = HashingTF(numFeatures=10000).indexOf
    assert got[bucket("all")] == (8, 0.0)
    assert got[bucket("five")][0] == 5
    assert math.isclose(got[bucket("five")][1], math.log(9 / 6))
    assert got[bucket("four")] == (4, 0.0)


def test_vocabulary_and_top_terms_against_brute_force(spark):
    # Made-up token lists with repeats.
    rows = [(0, ["a", "b", "a"]), (0, ["a", "c"]), (1, ["b", "b", "d"]), (1, ["d"]), (0, [])] * 3
    df = spark.createDataFrame(rows, "label int, filtered array<string>")
    vocab = {r.term: (r.n_occurrences, r.doc_freq) for r in FT.vocabulary(df, "filtered", 2, 4).collect()}
    assert vocab == {"a": (9, 6), "b": (9, 6)}
    top = [(r.label, r.rank, r.term, r.n_occurrences, r.n_docs) for r in FT.top_terms_by_label(df, "filtered", k=2).orderBy("label", "rank").collect()]
    assert top == [(0, 1, "a", 9, 6), (0, 2, "b", 3, 3), (1, 1, "b", 6, 3), (1, 2, "d", 6, 6)]


def test_metrics_golden_and_against_evaluator(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (2, 2), (2, 2), (3, 2)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    r = M.classification_metrics(df).first()
    assert r.n == 8
    assert round(r.accuracy, 6) == 0.75
    assert round(r.weighted_precision, 6) == 0.697917
    assert round(r.weighted_recall, 6) == 0.75
    assert round(r.weighted_f1, 6) == 0.688095
    dd = df.select(F.col("label").cast("double"), F.col("prediction").cast("double"))
    for name, val in [("accuracy", r.accuracy), ("weightedPrecision", r.weighted_precision),
                      ("weightedRecall", r.weighted_recall), ("f1", r.weighted_f1)]:
        assert math.isclose(MulticlassClassificationEvaluator(metricName=name).evaluate(dd), val)
    per = {p["class"]: p for p in M.per_class(M.confusion(df)).collect()}
    assert per[3].n_predicted == 0 and per[3].precision == 0.0 and per[3].f1 == 0.0


def test_train_and_evaluate_laws(spark, mid_dir):
    r = T.train_and_evaluate(spark, mid_dir).first()
    corpus = T.C.training_corpus(T.tables.posts(spark, mid_dir), T.tables.scores(spark, mid_dir))
    assert r.n_train + r.n_test == corpus.count()
    assert r.weighted_recall == pytest.approx(r.accuracy)
    split = T.split_corpus(spark, mid_dir)
    test_counts = split.where("split = 'test'").groupBy("label").count().collect()
    majority = max(c["count"] for c in test_counts) / r.n_test
    assert r.accuracy > majority
    for v in (r.accuracy, r.weighted_precision, r.weighted_f1):
        assert 0 <= v <= 1


def test_classifiers_beat_majority_and_keep_test_rows(spark, mid_dir):
    split = T.split_corpus(spark, mid_dir)
    test = split.where("split = 'test'")
    want = sorted((r.tweet_id, r.label) for r in test.collect())
    counts = [c["count"] for c in test.groupBy("label").count().collect()]
    majority = max(counts) / sum(counts)
    for job in (T.score_posts, T.logistic_regression, T.naive_bayes):
        out = job(spark, mid_dir)
        rows = out.collect()
        assert sorted((r.tweet_id, r.label) for r in rows) == want
        acc = sum(1 for r in rows if r.prediction == r.label) / len(rows)
        assert acc > majority, (job.__name__, acc, majority)
        assert {r.prediction for r in rows} <= {0.0, 1.0, 2.0, 3.0}
    lr = T.logistic_regression(spark, mid_dir).collect()
    assert all(0.25 <= r.probability <= 1.0 for r in lr)


def test_ovr_summary_and_saved_model(spark, mid_dir, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "ovr")
    summary = T.svm_one_vs_rest(spark, mid_dir, path).collect()
    assert sum(r.n_positive for r in summary) == summary[0].n_train
    assert {r["class"] for r in summary} <= {0, 1, 2, 3}
    clf = T.MD.Classifier.load(path)
    assert clf.classes == sorted(r["class"] for r in summary)
    with pytest.raises(Exception, match="already exists"):
        clf.save(path)


def test_unscored_posts_are_scored_once(spark, mid_dir):
    preds = T.score_unlabeled_posts(spark, mid_dir)
    rows = preds.collect()
    ids = [r.tweet_id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.prediction for r in rows} <= {0, 1, 2, 3}
    todo = T.unscored_posts(T.tables.posts(spark, mid_dir), T.tables.scores(spark, mid_dir))
    assert sorted(ids) == sorted(r.tweet_id for r in todo.select("tweet_id").collect())


@pytest.mark.parametrize("job,sql", [
    (T.top_terms_by_label, T.TOP_TERMS_BY_LABEL_SQL),
    (T.bag_of_words, T.BAG_OF_WORDS_SQL),
], ids=["top_terms_by_label", "bag_of_words"])
def test_term_tables_match_sql(spark, odd_dir, job, sql):
    from tests.compare import assert_same_rows

    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_approximate_daily_queries_within_stated_error(spark, mid_dir):
    from postpulse.plans import trends as PT

    exact = {r.day: r for r in PT.daily_distinct_ids(spark, mid_dir).collect()}
    for r in PT.approx_daily_distinct_ids(spark, mid_dir).collect():
        assert r.n_lines == exact[r.day].n_lines
        assert abs(r.approx_ids - exact[r.day].n_ids) <= 0.05 * exact[r.day].n_ids
    from postpulse.functions.ids import day_of, parse_id
    from postpulse.functions.labels import usable_score
    from postpulse.sources import tables

    scores = tables.scores(spark, mid_dir).select(
        day_of(parse_id("tweet_id")).alias("day"), usable_score("sentiment").alias("s")
    ).where("s IS NOT NULL")
    by_day = {}
    for r in scores.collect():
        by_day.setdefault(r.day, []).append(r.s)
    for r in PT.approx_daily_sentiment_quantiles(spark, mid_dir).collect():
        vals = sorted(by_day[r.day])
        n = len(vals)
        assert r.n_scores == n and r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            best = min(abs(rank - p * n) for rank in (lo, hi, min(max(round(p * n), lo), hi)))
            assert best <= 0.01 * n + 1, (r.day, p, q)


def test_naive_bayes_matches_closed_form(spark, mid_dir):
    import numpy as np

    prep = T._Prepared(T.split_corpus(spark, mid_dir))
    try:
        train = prep.train.select("label", "features").collect()
        test = prep.features.transform(prep.test_rows).select("tweet_id", "label", "features").collect()
    finally:
        prep.release()
    classes = sorted({r.label for r in train})
    k, v = len(classes), 10000
    x = np.zeros((k, v))
    n_c = np.zeros(k)
    for r in train:
        c = classes.index(r.label)
        n_c[c] += 1
        x[c, r.features.indices] += r.features.values
    log_prior = np.log((n_c + 2) / (n_c.sum() + 2 * k))
    log_like = np.log((x + 2) / (x.sum(axis=1, keepdims=True) + 2 * v))
    want = {}
    for r in test:
        scores = log_prior + log_like[:, r.features.indices] @ r.features.values
        order = np.argsort(scores)[::-1]
        close = abs(scores[order[0]] - scores[order[1]]) <= 1e-9 * abs(scores[order[0]])
        want.setdefault(r.tweet_id, set()).add((classes[order[0]], close))
    got = T.naive_bayes(spark, mid_dir).collect()
    assert len(got) == len(test)
    for r in got:
        # Rows of one ID may carry different texts; the prediction must fit one of them.
        assert any(close or r.prediction == best for best, close in want[r.tweet_id]), r.tweet_id


def test_binary_svm_laws(spark, mid_dir):
    rows = T.svm_binary(spark, mid_dir).collect()
    assert all(r.prediction == (1 if r.margin > 0 else 0) for r in rows)
    positives = sum(1 for r in rows if r.label == 3)
    larger_side = max(positives, len(rows) - positives) / len(rows)
    accuracy = sum(1 for r in rows if r.prediction == (1 if r.label == 3 else 0)) / len(rows)
    assert accuracy >= larger_side


@pytest.mark.parametrize("job,sql", [
    (T.hashed_term_counts, T.HASHED_TERM_COUNTS_SQL),
    (T.idf_weights, T.IDF_WEIGHTS_SQL),
    (T.tfidf, T.TFIDF_SQL),
    (T.fit_text_features, T.FIT_TEXT_FEATURES_SQL),
], ids=["hashed_term_counts", "idf_weights", "tfidf", "fit_text_features"])
def test_hashed_features_match_sql(spark, odd_dir, job, sql):
    from tests.compare import assert_same_rows

    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_saved_idf_model_transforms_new_text_the_same_way(spark, odd_dir, scratch_dir):
    import os

    model_dir = os.path.join(scratch_dir, "idf")
    fitted = T.fit_text_features(spark, odd_dir, model_dir)
    corpus = T.C.training_corpus(T.corpus_posts(spark, odd_dir), T.tables.scores(spark, odd_dir))
    again = T.apply_text_features(spark, model_dir, corpus, ["tweet_id", "label"])
    def key(r):
        return (r.tweet_id, r.label, r.bucket, round(r.weight, 9))

    assert sorted(map(key, fitted.collect())) == sorted(map(key, again.collect()))


def test_only_labels_and_vectors_are_cached(spark, mid_dir):
    from postpulse.plans import training

    prep = training._Prepared(training.split_corpus(spark, mid_dir))
    assert prep.train.columns == ["label", "label_idx", "features"]
    assert prep.train.storageLevel.useMemory
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    training.MD.fit_classifier(prep.train, prep.features, "svm_one_vs_rest", prep.classes)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before + 1
    prep.release()


def test_term_counts_of_one_row(spark):
    from collections import Counter

    rows = [["b", "a", "b", "", "b"], ["x"], [], None, [str(i % 700) for i in range(30_000)]]
    df = spark.createDataFrame([(r,) for r in rows], "t array<string>").select(TK.term_counts("t").alias("c"))
    for tokens, r in zip(rows, df.collect()):
        assert {x.term: x.term_count for x in r.c or []} == Counter(tokens or [])


def test_model_comparison_preview_and_daily_predictions(spark, mid_dir):
    compared = T.compare_models(spark, mid_dir).collect()
    assert len(compared) == 6 and len({(r.features, r.model) for r in compared}) == 6
    assert len({r.n_test for r in compared}) == 1 and all(0 < r.accuracy <= 1 for r in compared)

    preview = T.prediction_preview(spark, mid_dir).collect()
    test_ids = [r[0] for r in T.split_corpus(spark, mid_dir).where("split = 'test'").select("tweet_id").collect()]
    assert len(preview) == 10
    assert sorted(r.tweet_id for r in preview) == sorted(test_ids)[:10]

    predicted = T.score_unlabeled_posts(spark, mid_dir)
    daily = T.predicted_daily_label_mix(spark, mid_dir).groupBy("day").agg(F.sum("n_posts").alias("n")).collect()
    from postpulse.functions.ids import day_of

    want = predicted.groupBy(day_of("tweet_id").alias("day")).count().collect()
    assert {r.day: r.n for r in daily} == {r.day: r[1] for r in want} and sum(r.n for r in daily) == predicted.count()


def test_tuning_selects_by_mean_score_and_saves_the_model(spark, mid_dir, scratch_dir):
    rows = T.tune_classifier(spark, mid_dir, reg_params=(0.1, 100.0), folds=2, model_dir=f"{scratch_dir}/tuned").collect()
    assert sorted((r.reg_param, r.fold) for r in rows) == [(0.1, 0), (0.1, 1), (100.0, 0), (100.0, 1)]
    train = T.split_corpus(spark, mid_dir).where("split = 'train'")
    assert {r.n_fit + r.n_held_out for r in rows} == {train.count()}
    mean = {reg: sum(r.weighted_f1 for r in rows if r.reg_param == reg) for reg in (0.1, 100.0)}
    assert {r.reg_param for r in rows if r.selected} == {max(mean, key=mean.get)}
    assert T.MD.Classifier.load(f"{scratch_dir}/tuned").classes == [0, 1, 2, 3]
    metrics = spark.read.parquet(f"{scratch_dir}/tuned/test_metrics").first()
    assert metrics.n_train == train.count() and 0 < metrics.weighted_f1 <= 1


def test_backtest_measures_the_later_days(spark, mid_dir):
    rows = T.backtest_classifier(spark, mid_dir).collect()
    corpus = T.C.training_corpus(T.corpus_posts(spark, mid_dir), T.corpus_scores(spark, mid_dir))
    days = {r.day: r["count"] for r in corpus.groupBy(T.day_of(T.parse_id("tweet_id")).alias("day")).count().collect() if r.day}
    total, train = sum(days.values()), {r.n_train for r in rows}
    first = min(r.day for r in rows)
    earlier = [n for day, n in sorted(days.items()) if day < first]
    assert train == {sum(earlier)} and sum(earlier) >= 0.7 * total > sum(earlier[:-1])
    assert {r.day: r.n_test for r in rows} == {day: n for day, n in days.items() if day >= first}
    assert all(0 <= r.accuracy <= 1 and 0 <= r.weighted_f1 <= 1 for r in rows)


def test_metrics_by_group_equal_those_of_each_group(spark):
    # Made-up predictions of two groups.
    rows = [("a", 0, 0), ("a", 0, 1), ("a", 1, 1), ("a", 1, 1), ("a", 1, 1), ("a", 2, 2), ("a", 2, 2), ("a", 3, 2), ("b", 1, 3), ("b", 3, 3)]
    df = spark.createDataFrame(rows, "part string, label int, prediction int")
    got = {r["part"]: tuple(r)[1:] for r in M.classification_metrics(df, by=["part"]).collect()}
    assert all(got[g] == pytest.approx(tuple(M.classification_metrics(df.where(F.col("part") == g)).first())) for g in "ab")
    assert [round(x, 6) for x in got["a"]] == [8, 0.75, 0.697917, 0.75, 0.688095]


def test_folds_share_the_hashed_terms(spark):
    # Made-up texts; "rain" stands in enough of them to have a weight.
    rows = [(f"rain today {'wind' * (i % 2)} n{i}",) for i in range(12)] + [(None,)]
    docs = spark.createDataFrame(rows, "full_text string")
    terms = FT.hashed_terms(docs)
    shared = FT.fit_features(terms, "hashed_terms").transform(terms).select("full_text", "features").collect()
    assert shared == FT.fit_features(docs).transform(docs).select("full_text", "features").collect()
