"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.workspace import shared_dir

#: Separators between words: every ASCII character but digits and letters.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: For ``bytes.translate``: ASCII letters in lower case, and a space for each character of ``WORD_BREAK``.
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

#: Largest index, in rows of a few numbers and short strings, that is broadcast.
BROADCAST_ROWS = 1_000_000

#: Largest table that is broadcast where a job has many of them. The driver builds each
#: one and holds it until its memory is cleaned.
SMALL_ROWS = 200_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The lower-case words of a text; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def utf8_words(text: bytes) -> list[bytes]:
    """The words of UTF-8 text, split at ``WORD_BREAK``; only A-Z are lower-cased."""
    return text.translate(_SPACED).split()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, with no
    lineage to repeat when an executor is lost."""
    path = shared_dir(df.sparkSession, "corpus", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_blocks(index: DataFrame, key: str, max_rows: int = BROADCAST_ROWS) -> list[DataFrame]:
    """``index`` in as many parts as keep each within ``max_rows`` on average,
    dealt by ``key``, so that each part can be broadcast whatever the size of
    the index. Almost always there is one."""
    n = max(1, -(-index.count() // max_rows))
    return [index if n == 1 else index.where(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)]


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, to be broadcast if it has ``SMALL_ROWS`` rows at most (by count,
    or ``rows`` if given); else it is joined by a shuffle. The hint says so because
    Spark goes by the size of the files, which hold numbers in far fewer bytes than
    the driver's memory does."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= SMALL_ROWS else df.hint("merge")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once. Spark would else compute an
    expression used inside a higher-order function anew for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_key(text: str) -> Column:
    """With the document ID, tells rows of one ID with different texts apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Joins on ``doc_id`` and ``text_key``, where null equals null."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text_key) is not in ``dropped``, with
    their own columns only."""
    gone = small(written(dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")).distinct(), "dropped"))
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (text_key("text") == gone["_gone_key"])
    return docs.join(gone, same, "left_anti")
