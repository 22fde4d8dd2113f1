"""Partition layout helpers.

Text cleaning, tokenising and hashing are CPU-bound per row. A table stored as
a few large row groups is scanned by as few tasks, which would leave most
cores idle for that work; :func:`spread` then deals the rows round-robin over
as many partitions as the cluster has cores. On large inputs the scan already
yields at least that many partitions and ``spread`` changes nothing, so it
never adds a shuffle at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def by_key(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Optional hash partitioning on ``keys`` into ``partitions`` parts (for
    co-locating rows of one post ID before repeated joins or fits)."""
    return df.repartition(partitions, *keys) if partitions else df
