"""Removes multi-line chunks that repeat across documents.

Chunk boundaries follow the content: a chunk ends where the rolling hash of the
last lines is smaller than at the lines around, so a passage is cut at the same
places wherever it stands. A longer run of equal lines has no such places and is cut
into pairs, so that it repeats within itself. The first occurrence of a chunk stays; the others go once
their text has been compared with it. Chunks of a few words, such as closing brackets or
blank lines, repeat by nature and all stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import bound, documents, small, text_key, written


#: Equal lines in a row that are cut into pairs: the fewest that hold a pair twice.
RUN = 4


#: Fewest words of a chunk that is removed.
MIN_WORDS = 5

#: Scripts that put no space between words: each letter counts as one.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _has_words(text: str, n: int) -> Column:
    """Whether a text has ``n`` words; it is read no further than these."""
    return F.col(text).rlike(rf"(?U)^\s*+(?:(?:[{UNSPACED}]|[^\s{UNSPACED}]++)\s*+){{{n}}}")


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _ends(lines: Column, window: int) -> Column:
    """The numbers of the lines (from 1) that end a chunk; the last always does."""

    def rolling(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: F.xxhash64(*[F.get(hashes, i - j) for j in range(window)]))

    def least(rolled: Column) -> Column:
        # Beyond the first and last line there is nothing to compare with, so these are not chosen.
        smaller = lambda i: (F.get(rolled, i - 1) < F.get(rolled, i - 2)) & (F.get(rolled, i - 1) < F.get(rolled, i))
        return F.filter(F.sequence(F.lit(1), F.size(rolled)), smaller)

    def cut(hashes: Column, runs: Column) -> Column:
        # A run starts a chunk, and every second line of it ends one. Ends that would
        # leave a single line before or after these are not chosen.
        pairs = F.flatten(F.transform(runs, lambda r: F.concat(F.array(r["first"] - 1), F.sequence(r["first"] + 1, r["last"], F.lit(2)))))
        near = F.flatten(F.transform(runs, lambda r: F.sequence(r["first"] - 2, r["last"] + (r["last"] - r["first"]) % 2)))
        ends = F.array_union(F.array_except(bound(rolling(hashes), least), near), F.filter(pairs, lambda i: i > 0))
        return F.array_sort(F.array_union(ends, F.array(F.size(hashes))))

    return bound(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: bound(_runs(lines, hashes), lambda runs: cut(hashes, runs)))


def _runs(lines: Column, hashes: Column) -> Column:
    """First and last line (from 1) of each run of ``RUN`` or more equal lines that are not blank."""
    n = F.size(hashes)
    firsts = F.filter(F.sequence(F.lit(1), n), lambda i: (i == 1) | (F.get(hashes, i - 1) != F.get(hashes, i - 2)))
    run = lambda starts: F.transform(starts, lambda first, k: F.struct(first.alias("first"), (F.coalesce(F.get(starts, k + 1), n + 1) - 1).alias("last")))
    return F.filter(bound(firsts, run), lambda r: (r["last"] - r["first"] >= RUN - 1) & F.get(lines, r["first"] - 1).rlike(r"(?U)\S"))


def line_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """The chunks of two or more lines of ``docs``: ``doc_id``, ``text_key``,
    ``first`` and ``last`` line (from 1), ``chunk`` (the text) and its ``digest``.

    A line ends a chunk if the hash of it and the ``window`` - 1 lines before
    it is smaller than the hashes at the lines next to it, or if it ends a pair in a
    run of equal lines. Only a text's last line and a single line next to such a
    run can be chunks of their own; these are left out.
    """
    return (
        docs.select("doc_id", text_key("text").alias("text_key"), _lines("text").alias("lines"))
        .withColumn("ends", _ends(F.col("lines"), window))
        .select("doc_id", "text_key", "lines", "ends", F.posexplode("ends").alias("n", "last"))
        .withColumn("first", F.coalesce(F.get("ends", F.col("n") - 1), F.lit(0)) + 1)
        .where(F.col("last") > F.col("first"))
        .select("doc_id", "text_key", "first", "last", F.array_join(F.expr("slice(lines, first, last - first + 1)"), "\n").alias("chunk"))
        .withColumn("digest", F.xxhash64("chunk"))
    )


def repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The chunks of at least ``min_words`` words that stand earlier already, in a document with a smaller ID or
    further up in the same one: ``doc_id``, ``text_key``, ``first``, ``last`` and
    ``kept_doc_id``, the document in which the chunk stays."""
    place = F.struct("doc_id", "text_key", "first")
    chunks = line_chunks(docs)
    # Only chunks with a repeated digest carry their text through a shuffle. The
    # digests are written first, so that Spark can split the join at a frequent one.
    shared = written(chunks.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("kept")).where("n > 1").drop("n"), "digests")
    found = written(chunks.join(small(shared), "digest"), "chunks")
    # Only now, as Spark would else look for words in all chunks before the join.
    found = found.where(_has_words("chunk", min_words))
    is_kept = place.eqNullSafe(F.col("kept"))
    kept = written(found.where(is_kept).select("digest", F.col("chunk").alias("kept_chunk")).distinct(), "kept-chunks")
    return (
        found.where(~is_kept)
        .join(kept, "digest")
        .where(F.col("chunk") == F.col("kept_chunk"))
        .select("doc_id", "text_key", "first", "last", F.col("kept.doc_id").alias("kept_doc_id"))
    )


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every multi-line chunk of ``min_words`` or more kept only where it
    stands first.

    All rows and columns stay; ``text`` loses the repeated lines and may become
    empty. A null text stays null. ``n_chars``, if there is such a column, is
    counted anew for changed texts. Rows equal in ``doc_id`` and ``text`` are one
    document and keep the same lines; an empty table stays empty. Columns of any
    other name are passed through.
    """
    repeated = written(repeated_chunks(docs, min_words), "repeated")
    gone = repeated.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("chunks"))
    rows, gone = docs.alias("rows"), small(gone, repeated.count()).alias("gone")
    same = F.col("rows.doc_id").eqNullSafe(F.col("gone.doc_id")) & (text_key("rows.text") == F.col("gone.text_key"))
    numbers = F.flatten(F.transform("gone.chunks", lambda chunk: F.sequence(chunk["first"], chunk["last"])))
    left = bound(
        _lines("rows.text"),
        lambda lines: F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), numbers), lambda i: F.get(lines, i - 1)),
    )
    text = F.array_join(left, "\n")
    changed = {"text": text, "n_chars": F.char_length(text)}
    column = lambda f: F.col(f"rows.`{f.name}`")
    return rows.join(gone, same, "left").select(
        *[
            F.when(F.col("gone.chunks").isNotNull(), changed[f.name].cast(f.dataType)).otherwise(column(f)).alias(f.name) if f.name in changed else column(f)
            for f in docs.schema.fields
        ]
    )


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the chunks that stand in an earlier place."""
    return dedup_lines(documents(spark, data_dir))
