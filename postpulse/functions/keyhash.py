"""Reproducible per-key random numbers for sampling and splitting.

``u = (first 8 hex digits of md5('<purpose>:<seed>:<key>')) / 2^32`` lies in
[0, 1) and depends only on the key, so all rows of one post ID fall on the same
side, whatever the partitioning, row order or run. Different purposes give
independent draws, so the training split is not correlated with the sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_PURPOSE = "sample"
SPLIT_PURPOSE = "split"
FOLD_PURPOSE = "fold"


def unit_hash(key: Column | str, purpose: str, seed: int = 0) -> Column:
    """Uniform draw in [0, 1) from a string key; null key gives null."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(2**32)
