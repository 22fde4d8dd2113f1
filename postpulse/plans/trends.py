"""Trend jobs: daily sentiment and volume, the chart-ready report and the
day-level analyses around them, read from a data folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import shifts
from postpulse.operators import trends as T
from postpulse.operators.quality import valid_scores
from postpulse.operators.shards import shard_range
from postpulse.plans import duck as D
from postpulse.plans.ingest import id_lines_of
from postpulse.sources import files, sinks, tables


def date_posts_by_id(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Every score row with its parsed ID, creation instant and day."""
    return T.date_posts(tables.scores(spark, data_dir), tz)


def parse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ID-list line with its parsed 64-bit ID (null when not an integer)."""
    from postpulse.functions.ids import parse_id

    return tables.id_lines(spark, data_dir).select("value", parse_id("value").alias("tweet_id"))


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score row with its four-class label."""
    from postpulse.functions.labels import sentiment_label

    s = tables.scores(spark, data_dir)
    return s.select("tweet_id", "sentiment", sentiment_label("sentiment").alias("label"))


def daily_sentiment(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return T.daily_sentiment(tables.scores(spark, data_dir), tz)


def daily_volume(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return T.daily_volume(tables.id_lines(spark, data_dir), tz)


def _inputs(spark: SparkSession, data_dir: str, shards: tuple[int, int] | None):
    return tables.scores(spark, data_dir, shards), tables.id_lines(spark, data_dir, shards)


def trend_report(
    spark: SparkSession, data_dir: str, tz: str = "UTC", shards: tuple[int, int] | None = None
) -> DataFrame:
    """Daily mean sentiment next to daily volume, ordered by day (null last);
    optionally over the score and ID files of ``shards`` = (first, last) only."""
    return T.trend_report(*_inputs(spark, data_dir, shards), tz)


def trends_from_files(
    spark: SparkSession, scores_dir: str, ids_dir: str, tz: str = "UTC", shards: tuple[int, int] | None = None
) -> DataFrame:
    """The trend report from score files alone: their IDs are first written to ID
    files under ``ids_dir``, from which the volume is then counted. A missing
    shard of a given range is an error naming it."""
    scores = tables.scores(spark, scores_dir, shards)
    sinks.write_id_text(id_lines_of(scores), ids_dir)
    return T.trend_report(scores, files.read_id_text(spark, ids_dir, line_sep="\n"), tz)


def trend_series(
    spark: SparkSession, data_dir: str, tz: str = "UTC", shards: tuple[int, int] | None = None
) -> DataFrame:
    """Both daily series in chart-ready long form."""
    return T.trend_series(*_inputs(spark, data_dir, shards), tz)


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry point: write the trend report (Parquet) and the two
    chart-ready series (one CSV file with a header; one row per day and
    series) under --out."""
    import argparse

    ap = argparse.ArgumentParser(prog="postpulse.plans.trends", description="Daily sentiment and volume trends.")
    ap.add_argument("--data", required=True, help="folder of the input tables")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--shards", help="shard range, e.g. 1-30 (default: all shards)")
    ap.add_argument("--tz", default="UTC", help="time zone of the calendar days")
    args = ap.parse_args(argv)
    shards = shard_range(args.shards)
    spark = SparkSession.builder.appName("postpulse trend report").config("spark.ui.enabled", "false").getOrCreate()
    trend_report(spark, args.data, args.tz, shards).write.mode("errorifexists").parquet(f"{args.out}/report")
    series = trend_series(spark, args.data, args.tz, shards)
    # The series have one row per day, so one file is small whatever the input size.
    series.orderBy("series", "position").coalesce(1).write.mode("errorifexists").option("header", True).csv(
        f"{args.out}/series"
    )


if __name__ == "__main__":
    main()


def sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the level of the valid scores changes for good."""
    return shifts.sentiment_shifts(valid_scores(tables.scores(spark, data_dir)))


def rolling_sentiment_trend(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return T.rolling_sentiment(tables.scores(spark, data_dir), 7, tz)


def daily_distinct_ids(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return T.daily_distinct_ids(tables.id_lines(spark, data_dir), tz)


def approx_daily_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_daily_distinct_ids(tables.id_lines(spark, data_dir))


def approx_daily_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_daily_sentiment_quantiles(tables.scores(spark, data_dir))


def daily_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_label_mix(tables.scores(spark, data_dir))


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sentiment_histogram(tables.scores(spark, data_dir))


_SCORE_DAYS = f"""
  SELECT {D.day_of(D.parse_id('tweet_id'))} AS day, {D.usable('sentiment')} AS s, sentiment
  FROM post_scores"""
_LINE_DAYS = f"SELECT {D.day_of(D.parse_id('value'))} AS day FROM id_lines"

DATE_POSTS_BY_ID_SQL = f"""
SELECT tweet_id, pid AS post_id, {D.posted_at('pid')} AS posted_at, {D.day_of('pid')} AS day
FROM (SELECT tweet_id, {D.parse_id('tweet_id')} AS pid FROM post_scores)"""

PARSE_IDS_SQL = f"SELECT value, {D.parse_id('value')} AS tweet_id FROM id_lines"

LABEL_SENTIMENT_SQL = f"SELECT tweet_id, sentiment, {D.label('sentiment')} AS label FROM post_scores"

DAILY_SENTIMENT_SQL = f"""
SELECT day, avg(s) AS avg_sentiment, count(s) AS n_scores
FROM ({_SCORE_DAYS}) GROUP BY day"""

DAILY_VOLUME_SQL = f"SELECT day, count(*) AS post_count FROM ({_LINE_DAYS}) GROUP BY day"

TREND_REPORT_SQL = f"""
WITH s AS (SELECT day, avg(s) AS avg_sentiment FROM ({_SCORE_DAYS}) GROUP BY day),
     v AS (SELECT day, count(*) AS post_count FROM ({_LINE_DAYS}) GROUP BY day)
SELECT coalesce(s.day, v.day) AS day, s.avg_sentiment, v.post_count
FROM s FULL OUTER JOIN v ON s.day IS NOT DISTINCT FROM v.day
ORDER BY day NULLS LAST"""

TREND_SERIES_SQL = f"""
WITH s AS (SELECT 'sentiment' AS series, day, avg(s) AS value FROM ({_SCORE_DAYS})
           WHERE day IS NOT NULL GROUP BY day),
     v AS (SELECT 'volume' AS series, day, CAST(count(*) AS DOUBLE) AS value FROM ({_LINE_DAYS})
           WHERE day IS NOT NULL GROUP BY day),
     u AS (SELECT * FROM s UNION ALL SELECT * FROM v)
SELECT series, day, strftime(day, '%d/%m/%Y') AS label, value,
       CAST(row_number() OVER (PARTITION BY series ORDER BY day) AS INTEGER) AS position
FROM u"""

ROLLING_SENTIMENT_TREND_SQL = f"""
WITH d AS (SELECT day, sum(s) AS sum_s, count(s) AS n_s FROM ({_SCORE_DAYS})
           WHERE day IS NOT NULL GROUP BY day)
SELECT a.day, CASE WHEN sum(b.n_s) > 0 THEN sum(b.sum_s) / sum(b.n_s) END AS avg_7d,
       sum(b.n_s) AS n_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day"""

DAILY_DISTINCT_IDS_SQL = f"""
SELECT {D.day_of('pid')} AS day, count(*) AS n_lines, count(DISTINCT pid) AS n_ids
FROM (SELECT {D.parse_id('value')} AS pid FROM id_lines) WHERE pid IS NOT NULL
GROUP BY 1"""

DAILY_LABEL_MIX_SQL = f"""
WITH c AS (SELECT {D.day_of(D.parse_id('tweet_id'))} AS day, {D.label('sentiment')} AS label,
                  count(*) AS n_rows
           FROM post_scores GROUP BY 1, 2)
SELECT day, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY day) AS share FROM c"""

SENTIMENT_HISTOGRAM_SQL = """
WITH b AS (
  SELECT CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN NULL
              WHEN sentiment < -1 THEN -1 WHEN sentiment > 1 THEN 16
              WHEN sentiment = 1 THEN 15
              ELSE CAST(floor(CAST(sentiment AS DOUBLE) * 8) + 8 AS INTEGER) END AS bin
  FROM post_scores)
SELECT bin,
       CASE WHEN bin BETWEEN 0 AND 15 THEN bin / 8.0 - 1 END AS lower,
       CASE WHEN bin BETWEEN 0 AND 15 THEN (bin + 1) / 8.0 - 1 END AS upper,
       count(*) AS n_rows
FROM b GROUP BY bin"""
