"""The physical plans keep the properties the jobs rely on at scale."""

from postpulse.plans import corpus, quality, training, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_report_is_one_aggregation_over_two_pruned_scans(spark, small_dir):
    plan = _plan(trends.trend_report(spark, small_dir))
    assert "EvalPython" not in plan
    assert plan.count("FileScan parquet") == 2
    assert "partial_avg" in plan and "partial_sum" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_daily_scans_read_only_used_columns(spark, small_dir):
    plan = _plan(trends.daily_sentiment(spark, small_dir))
    assert "FileScan parquet [tweet_id#" in plan and ",shard#" not in plan
    assert "EvalPython" not in plan


def test_shard_range_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(quality.scan_shard_range(spark, small_dir, 5))
    assert "PushedFilters: [IsNotNull(shard), GreaterThanOrEqual(shard,1), LessThanOrEqual(shard,5)]" in plan


def test_duplicate_scores_take_one_shuffle_of_single_rows(spark, small_dir):
    plan = _plan(quality.duplicate_score_ids(spark, small_dir))
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_hot_keys_are_pre_aggregated(spark, small_dir):
    for df in (quality.duplicate_score_ids(spark, small_dir), trends.daily_distinct_ids(spark, small_dir),
               quality.reconcile_ids(spark, small_dir)):
        assert "partial_" in _plan(df)


def test_top_terms_limit_runs_before_the_shuffle(spark, small_dir):
    plan = _plan(training.top_terms_by_label(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_corpus_cleaning_is_one_python_stage_after_the_join(spark, small_dir):
    plan = _plan(corpus.training_corpus(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
