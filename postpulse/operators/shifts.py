"""Days on which the level of sentiment changes for good.

The days are cut into periods of steady level so that the scores lie as close as
possible to their period's mean, while each period costs as much as its gain must be
to stand out from daily ups and downs. Scores are first reduced to
three numbers a day; the search for the best cuts then runs over days only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ids import day_of, parse_id

#: Costs that differ by a smaller share of all variation are equal.
TOLERANCE = 1e-9


def best_cuts(n: np.ndarray, mean: np.ndarray, penalty: float) -> list[int]:
    """The first day of each period after the first, for days with ``n`` scores and
    their ``mean``, so that the squared distances of the scores from their period's mean
    and ``penalty`` for each period sum up to the least; of equal sums, the one with fewer periods.

    Distances within a day are the same however the days are cut, so they stay out."""
    mean = mean - np.average(mean, weights=n)
    count, total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, n * mean, n * mean * mean))
    equal = TOLERANCE * (square[-1] + penalty) + 1e-12 * count[-1]
    # Least cost of the first j days, its number of periods, and where the last one starts.
    cost, periods, start = np.zeros(len(n) + 1), np.zeros(len(n) + 1, int), np.zeros(len(n) + 1, int)
    for j in range(1, len(n) + 1):
        sums = cost[:j] + square[j] - square[:j] - (total[j] - total[:j]) ** 2 / (count[j] - count[:j]) + penalty
        near = np.flatnonzero(sums <= sums.min() + equal)
        start[j] = near[np.argmin(periods[near])]
        cost[j], periods[j] = sums[start[j]], periods[start[j]] + 1
    cuts, j = [], len(n)
    while start[j] > 0:
        j = int(start[j])
        cuts.append(j)
    return cuts[::-1]


def _with_levels(days: pd.DataFrame, strictness: float) -> pd.DataFrame:
    days = days.sort_values("day")
    n, mean = days["n"].to_numpy(float), days["avg_sentiment"].to_numpy()
    noise = days["spread"].sum() / n.sum()
    is_shift = np.zeros(len(days), bool)
    is_shift[best_cuts(n, mean, strictness * np.log(len(days)) * noise)] = True
    period = np.cumsum(is_shift)
    level = np.bincount(period, n * mean) / np.bincount(period, n)
    return pd.DataFrame({"day": days["day"], "avg_sentiment": mean, "level": level[period], "is_shift": is_shift})


def sentiment_shifts(scores: DataFrame, strictness: float = 3.0) -> DataFrame:
    """Per UTC day with scores: day, avg_sentiment, level (the mean score of its
    period) and is_shift, true on the first day of each period but the first.

    ``scores`` are valid rows (tweet_id, sentiment). A period costs ``strictness`` times
    the logarithm of the number of days times the scores' variance within days."""
    s = F.col("s")
    daily = (
        scores.select(day_of(parse_id("tweet_id")).alias("day"), F.col("sentiment").cast("double").alias("s"))
        .groupBy("day")
        .agg(F.count(s).alias("n"), F.avg(s).alias("avg_sentiment"), (F.var_pop(s) * F.count(s)).alias("spread"))
    )
    # One row a day, so all of them fit into one task.
    return daily.groupBy().applyInPandas(
        lambda days: _with_levels(days, strictness), "day date, avg_sentiment double, level double, is_shift boolean"
    )
