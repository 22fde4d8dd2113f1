"""Finds benchmark items inside documents.

A document is compared with an item through windows as long as the item. Only
windows that share a word shingle with the benchmark can reach the similarity
asked for, so only those are formed. Their SimHash fingerprints are looked up
in an index of the items' fingerprints, cut into blocks: of fingerprints that
differ in at most ``RADIUS`` bits, at least one block differs in at most ``FLIPS``,
and each block is looked up with every choice of up to so many bits flipped, so
no such pair is missed. Most of the bits are flipped in the index and one in the window: that takes far fewer rows
than flipping them all on one side. The radius is wide enough for short items with a few words
changed. Candidates count if their shingles, each weighted by how
often it occurs, are similar enough.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import BROADCAST_ROWS, bound, documents, small, small_blocks, text_key, without, words, written

BLOCKS = 4
BITS = 64 // BLOCKS
ITEM_FLIPS, WINDOW_FLIPS = 3, 1
FLIPS = ITEM_FLIPS + WINDOW_FLIPS
RADIUS = (FLIPS + 1) * BLOCKS - 1


def _shingles(word_list: Column, k: int) -> Column:
    """Hashes of the runs of ``k`` words, repeats included; a shorter list is
    one run."""
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - k + 1, F.lit(1)))
    return bound(word_list, lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, k))))


def _simhash(word_list: Column) -> Column:
    """A bit is 1 if it is set in over half the words' hashes."""
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def fold(hashes: Column) -> Column:
        ones = lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        add = lambda bits, b: F.when(2 * ones(b) > F.size(hashes), bits.bitwiseOR(F.call_function("shiftleft", one, b))).otherwise(bits)
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), none, add)

    return bound(F.transform(word_list, lambda w: F.xxhash64(w)), fold)


def _blocks(fingerprint: Column) -> Column:
    mask = F.lit((1 << BITS) - 1).cast("long")
    return F.array(*[F.shiftrightunsigned(fingerprint, BITS * i).bitwiseAND(mask) for i in range(BLOCKS)])


def _index(prints: DataFrame, fingerprint: str, flips: int) -> DataFrame:
    """``n_words``, the fingerprint and, for each of its blocks, every ``value`` that
    differs in up to ``flips`` bits."""
    masks = [sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(BITS), n)]
    flipped = F.explode(F.array(*[F.lit(mask).cast("long") for mask in masks])).alias("flip")
    return (
        prints.select("n_words", fingerprint)
        .distinct()
        .select("n_words", fingerprint, F.posexplode(_blocks(F.col(fingerprint))).alias("block", "exact"))
        .select("n_words", fingerprint, "block", "exact", flipped)
        .select("n_words", fingerprint, "block", F.col("exact").bitwiseXOR(F.col("flip")).alias("value"))
    )


def benchmark_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored, and so are texts without words. Returns
    ``doc_id``, ``text_key``, ``item_id``, ``start`` and ``n_words`` of the best
    place (words from 0; the first of equals) and its ``similarity``. Equal rows
    count once; an empty table on either side gives an empty result.
    """
    k = shingle_words
    wanted = (
        items.select("item_id", words(F.col("text")).alias("i_words"))
        .where(F.size("i_words") > 0)
        .distinct()
        .withColumn("n_words", F.size("i_words"))
    )
    places = (
        wanted.select("n_words", F.least("n_words", F.lit(k)).alias("run_words"), F.posexplode(_shingles(F.col("i_words"), k)).alias("i_at", "run"))
        .distinct()
    )
    doc_words = docs.select("doc_id", text_key("text").alias("text_key"), words(F.col("text")).alias("w"))
    # Items shorter than a shingle are runs of their own length: at most k lengths.
    lengths = [r[0] for r in places.select("run_words").distinct().collect()]
    found = [
        doc_words.select("doc_id", "text_key", "w", F.posexplode("w").alias("at", "_"))
        .where(F.col("at") <= F.size("w") - n)
        .withColumn("run", F.xxhash64(F.array(*[F.get("w", F.col("at") + i) for i in range(n)])))
        .join(F.broadcast(part.drop("run_words")), "run")
        # An item that lacks its first words may begin a text.
        .withColumn("start", F.greatest(F.col("at") - F.col("i_at"), F.lit(0)))
        .select("doc_id", "text_key", "start", "n_words", F.expr("slice(w, start + 1, n_words)").alias("d_words"))
        for n in lengths
        for part in small_blocks(places.where(F.col("run_words") == n), "run")
    ]
    if not found:
        found = [doc_words.where("false").select("doc_id", "text_key", F.lit(0).alias("start"), F.lit(0).alias("n_words"), F.col("w").alias("d_words"))]
    # Fingerprints are written, as the plan would else compute them anew for each block.
    windows = written(
        reduce(DataFrame.union, found).distinct().withColumn("d_print", _simhash(F.col("d_words"))), "windows"
    )

    prints = written(wanted.withColumn("i_print", _simhash(F.col("i_words"))), "items")
    # Spark takes the index for as small as the items, so its true size decides.
    index = _index(prints, "i_print", ITEM_FLIPS)
    index = F.broadcast(index) if index.count() <= BROADCAST_ROWS else index.hint("merge")
    near = written(
        _index(windows, "d_print", WINDOW_FLIPS)
        .join(index, ["n_words", "block", "value"])
        .where(F.bit_count(F.col("d_print").bitwiseXOR(F.col("i_print"))) <= RADIUS)
        .select("n_words", "d_print", "i_print")
        .distinct(),
        "near",
    )
    candidates = (
        windows.join(small(near), ["n_words", "d_print"])
        .join(small(prints), ["n_words", "i_print"])
        .select("doc_id", "text_key", "item_id", "start", "n_words", "d_words", "i_words")
    )
    side = lambda column, in_doc: F.transform(
        _shingles(F.col(column), k), lambda s: F.struct(s.alias("s"), F.lit(in_doc).alias("d"), F.lit(1 - in_doc).alias("i"))
    )
    pair = ["doc_id", "text_key", "item_id", "start", "n_words"]
    return (
        candidates.select(*pair, F.inline(F.concat(side("d_words", 1), side("i_words", 0))))
        .groupBy(*pair, "s")
        .agg(F.sum("d").alias("d"), F.sum("i").alias("i"))
        .groupBy(*pair)
        .agg((F.sum(F.least("d", "i")) / F.sum(F.greatest("d", "i"))).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best"))
        .select("doc_id", "text_key", "item_id", (-F.col("best.before")).alias("start"), "best.n_words", "best.similarity")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found."""
    return without(docs, benchmark_matches(docs, items))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_matches(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text_key")
