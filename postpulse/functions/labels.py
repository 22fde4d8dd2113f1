"""Sentiment scores: usable values and the four-class label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class boundaries on the 32-bit score s: 0 if s < -0.5; 1 if -0.5 <= s <= 0;
# 2 if 0 < s <= 0.5; 3 if s > 0.5. Class 1 is closed at both ends.
NEGATIVE_EDGE = -0.5
NEUTRAL_EDGE = 0.0
POSITIVE_EDGE = 0.5
LABELS = (0, 1, 2, 3)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable(score: Column | str) -> Column:
    """True for a score that is neither null nor NaN (out-of-range is usable)."""
    s = _col(score)
    return s.isNotNull() & ~F.isnan(s)


def usable_score(score: Column | str) -> Column:
    """The score as DOUBLE when usable, else null; feeds avg/count directly."""
    s = _col(score)
    return F.when(is_usable(s), s.cast("double"))


def sentiment_label(score: Column | str) -> Column:
    """Four-class label of a score, compared at its stored precision.

    Null and NaN give null (Spark orders NaN above every number, so it is
    excluded before any comparison). No range check: -2 gives 0, 2 gives 3.
    """
    s = _col(score)
    return (
        F.when(~is_usable(s), F.lit(None).cast("int"))
        .when(s < NEGATIVE_EDGE, F.lit(0))
        .when(s <= NEUTRAL_EDGE, F.lit(1))
        .when(s <= POSITIVE_EDGE, F.lit(2))
        .otherwise(F.lit(3))
    )
