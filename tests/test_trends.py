import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.functions.ids import day_of, parse_id, posted_at
from postpulse.functions.labels import sentiment_label
from postpulse.plans import trends as P
from tests.compare import assert_same_rows

ORACLE_CASES = [
    (P.date_posts_by_id, P.DATE_POSTS_BY_ID_SQL),
    (P.parse_ids, P.PARSE_IDS_SQL),
    (P.label_sentiment, P.LABEL_SENTIMENT_SQL),
    (P.daily_sentiment, P.DAILY_SENTIMENT_SQL),
    (P.daily_volume, P.DAILY_VOLUME_SQL),
    (P.trend_report, P.TREND_REPORT_SQL),
    (P.trend_series, P.TREND_SERIES_SQL),
    (P.rolling_sentiment_trend, P.ROLLING_SENTIMENT_TREND_SQL),
    (P.daily_distinct_ids, P.DAILY_DISTINCT_IDS_SQL),
    (P.daily_label_mix, P.DAILY_LABEL_MIX_SQL),
    (P.sentiment_histogram, P.SENTIMENT_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", ORACLE_CASES[3:7], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_mid_scale(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


GOLDEN = [
    ("1240790153425846271", -0.75, "2020-03-19 23:59:59.999", "2020-03-19", 0),
    ("1240790153425846272", -0.5, "2020-03-20 00:00:00.000", "2020-03-20", 1),
    ("1240971347358646272", 0.0, "2020-03-20 12:00:00.000", "2020-03-20", 1),
    ("1240971347358646273", 0.125, "2020-03-20 12:00:00.000", "2020-03-20", 2),
    ("1241152541291446272", 0.5, "2020-03-21 00:00:00.000", "2020-03-21", 2),
    ("1241152541291446273", 1.0, "2020-03-21 00:00:00.000", "2020-03-21", 3),
]


def test_day_and_label_boundaries(spark):
    df = spark.createDataFrame([(g[0], g[1]) for g in GOLDEN], "tweet_id string, sentiment float")
    pid = parse_id("tweet_id")
    rows = df.select(
        F.date_format(posted_at(pid), "yyyy-MM-dd HH:mm:ss.SSS").alias("t"),
        day_of(pid).cast("string").alias("d"),
        sentiment_label("sentiment").alias("label"),
    ).collect()
    for g, r in zip(GOLDEN, rows):
        assert r.t == g[2], (g, r)
        assert r.d == g[3]
        assert r.label == g[4]


def test_parse_rule(spark):
    # Made-up ID spellings covering the rule's edges.
    cases = {
        "0123": 123, " 123\r": 123, "\t+7 ": 7, "-5": -5, "": None, "12O4": None,
        "2.4E+18": None, "1 2": None, "12.0": None, "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None, "000000000000000000000000042": 42, "nan": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.p for r in df.select("value", parse_id("value").alias("p")).collect()}
    assert got == cases


def test_labels_nan_null_and_float_edges(spark):
    df = spark.createDataFrame(
        [(float("nan"),), (None,), (-2.0,), (2.0,), (0.50000001,), (-0.5,), (0.0,)], "s float"
    )
    assert [r[0] for r in df.select(sentiment_label("s")).collect()] == [None, None, 0, 3, 2, 1, 1]


def test_day_in_other_zone_ignores_session_zone(spark):
    df = spark.createDataFrame([("1240790153425846272",)], "tweet_id string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        utc = df.select(day_of(parse_id("tweet_id")).alias("d")).first().d
        ny = df.select(day_of(parse_id("tweet_id"), "America/New_York").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == dt.date(2020, 3, 20)
    assert ny == dt.date(2020, 3, 19)


def test_trend_report_is_ordered_with_null_day_last(spark, odd_dir):
    rows = P.trend_report(spark, odd_dir).collect()
    days = [r.day for r in rows]
    assert days[-1] is None
    assert days[:-1] == sorted(days[:-1])


def test_sql_functions_match_column_functions(spark, odd_dir):
    from postpulse.functions import sql
    from postpulse.sources import tables

    sql.register(spark)
    tables.scores(spark, odd_dir).createOrReplaceTempView("scores_view")
    a = spark.sql(
        "SELECT tweet_id, discretize_sentiment(sentiment) AS l, parse_post_id(tweet_id) AS p, "
        "post_day(parse_post_id(tweet_id)) AS d FROM scores_view"
    )
    b = tables.scores(spark, odd_dir).select(
        "tweet_id", sentiment_label("sentiment").alias("l"), parse_id("tweet_id").alias("p"),
        day_of(parse_id("tweet_id")).alias("d"),
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_shard_files_names_missing_shards(spark, scratch_dir):
    import os

    from postpulse.sources.files import shard_files

    for n in (1, 2, 4):
        open(os.path.join(scratch_dir, f"scores_{n:02d}.csv"), "w").close()
    assert [os.path.basename(p) for p in shard_files(spark, scratch_dir, "scores", "csv", 1, 2)] == [
        "scores_01.csv", "scores_02.csv"]
    assert shard_files(spark, scratch_dir, "scores", "csv", 1, 0) == []
    with pytest.raises(FileNotFoundError, match="3"):
        shard_files(spark, scratch_dir, "scores", "csv", 1, 4)
