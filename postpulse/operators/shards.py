"""Shard selection and union.

Inputs are numbered shards, one file per collection day. Selecting shards 1 to
n is a filter on the ``shard`` column, which Spark pushes into the scan (and
turns into partition pruning on ``shard=N`` folders). A shard listed in the
manifest but absent from the data is an error named before any row is
returned; the check aggregates the shard column only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingShardError(RuntimeError):
    pass


def missing_shards(data: DataFrame, manifest: DataFrame, dataset: str, first: int, last: int) -> list[int]:
    """Shards in [first, last] listed for ``dataset`` whose data has no rows.
    The result is bounded by the manifest's size."""
    present = data.where(F.col("shard").between(first, last)).select("shard").distinct()
    listed = manifest.where((F.col("dataset") == dataset) & F.col("shard").between(first, last)).select("shard")
    return sorted(r.shard for r in listed.join(present, "shard", "left_anti").collect())


def select_shards(
    data: DataFrame, manifest: DataFrame, dataset: str, first: int, last: int
) -> DataFrame:
    """Rows of shards ``first``..``last``; raises MissingShardError naming
    listed shards that have no rows. ``last`` below ``first`` selects nothing."""
    if last < first:
        return union_shards([], data.schema)
    gone = missing_shards(data, manifest, dataset, first, last)
    if gone:
        raise MissingShardError(f"{dataset}: shard(s) {', '.join(map(str, gone))} listed but missing")
    return data.where(F.col("shard").between(first, last))


def union_shards(shards: Sequence[DataFrame], schema: T.StructType) -> DataFrame:
    """UNION ALL of shard tables by column position under ``schema``; an empty
    list gives an empty table with that schema."""
    from pyspark.sql import SparkSession

    if not shards:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], schema)
    out = shards[0].toDF(*schema.fieldNames())
    for df in shards[1:]:
        out = out.union(df.toDF(*schema.fieldNames()))
    return out


def shard_range(text: str | None) -> tuple[int, int] | None:
    """"3-7" as (3, 7) and "5" as (5, 5); None or empty text means all shards."""
    if not text:
        return None
    first, _, last = text.partition("-")
    return int(first), int(last or first)
