"""Removes long passages that repeat across documents.

Texts are cut into units, the sentences and lines. Units are normalised and
hashed, the digests grouped over all documents, and each unit stays where it
stands first. Runs of repeated units that are long enough are the passages to
remove; their places in the original text are kept.

Most units cannot be part of a passage. A bitmap of the repeated digests tells
so where a text is cut, so that these units are not shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.common import documents, small, text_key, written

#: Letters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese,
#: Khmer, and Chinese and Japanese.
PHRASED = r"\u0e00-\u109f\u1780-\u17ff"
UNSPACED = re.compile(rf"[{PHRASED}\u3041-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")

#: Where a unit ends: line breaks, white space after a full stop or the like or before
#: a capital, ideographic full stops, and white space in scripts that put it between
#: phrases only. The capitals matter where a passage was put into a sentence.
UNSPACED_BREAK = re.compile(
    r"\s*\n\s*|(?<=[.!?…])\s+|(?<=[。！？｡])(?![。！？｡」』”’）])\s*|(?<=[。！？｡][」』”’）])\s*"
    rf"|(?<=[{PHRASED}])\s+|\s+(?=[A-ZÀ-ÖØ-Þ](?![A-Z]))"
)

#: The same for texts without such letters and full stops, which is faster.
UNIT_BREAK = re.compile(r"\s*\n\s*|(?<=[.!?…])\s+|\s+(?=[A-ZÀ-ÖØ-Þ](?![A-Z]))")
IS_UNSPACED = re.compile(UNSPACED.pattern[:-2] + "。！？｡]")

#: Base-2 logarithm of the bits in the largest bitmap of repeated digests: 32 MB.
MAX_BITS = 28

UNITS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int32()), ("high", pa.int64()), ("low", pa.int64())])


def units(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and text of each unit that is not blank."""
    start = 0
    breaks = UNSPACED_BREAK if not text.isascii() and IS_UNSPACED.search(text) else UNIT_BREAK
    for gap in breaks.finditer(text):
        if gap.start() > start:
            yield start, gap.start(), text[start : gap.start()]
        start = gap.end()
    if start < len(text):
        yield start, len(text), text[start:]


def count_words(unit: str) -> int:
    """Words between white space; each letter counts as one where a script has no
    spaces between words."""
    if unit.isascii() or not UNSPACED.search(unit):
        return len(unit.split())
    letters = sum(map(str.isalpha, "".join(UNSPACED.findall(unit))))
    return letters + sum(any(map(str.isalnum, word)) for word in UNSPACED.sub(" ", unit).split())


def repeated_bits(digests: DataFrame, n: int) -> np.ndarray:
    """A bitmap with a bit set for each of the ``n`` numbers in the column ``high``,
    by its last bits. Other numbers may share a bit, about one in ten; in the largest
    bitmap more of them do once there are over 30 million digests."""
    size = 1 << min(max((8 * n).bit_length(), 15), MAX_BITS)
    bit = F.col("high").bitwiseAND(F.lit(size - 1)) + 1
    blocks = digests.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for row in blocks.collect():
        bits[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def in_long_runs(high: np.ndarray, words: np.ndarray, bits: np.ndarray, min_words: int) -> np.ndarray:
    """Which units of a text stand in a run of ``min_words`` words or more of units
    that have their bit set."""
    bit = high & (8 * len(bits) - 1)
    is_set = (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
    run = np.cumsum(~is_set)
    return is_set & (np.bincount(run, words * is_set)[run] >= min_words)


def _unit_batches(bits: np.ndarray | None = None, min_words: int = 0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts texts into units: all of them, or those in long runs of set ``bits``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            for i, text in enumerate(batch.column(2)):
                places, digests = [], []
                for start, end, unit in units(text.as_py() or ""):
                    places.append((start, end, count_words(unit)))
                    digests.append(xxhash.xxh3_128_digest(" ".join(unit.lower().split())))
                if not places:
                    continue
                at = np.column_stack([np.arange(len(places)), places]).astype(np.int32)
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                if bits is not None:
                    kept = in_long_runs(halves[:, 0], at[:, 3], bits, min_words)
                    if not kept.any():
                        continue
                    at, halves = at[kept], halves[kept]
                same = lambda column: pa.array([column[i].as_py()] * len(at), column.type)
                yield pa.RecordBatch.from_arrays([same(ids), same(keys), *map(pa.array, at.T), *map(pa.array, halves.T)], UNITS.names)

    return cut


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The passages of ``docs`` (doc_id, text; other columns are ignored) to
    remove, so that each stays only where it stands first (by ID, then place).

    One row per passage: ``doc_id``, ``text_key``, ``start`` and ``end`` (code
    points in the original text, end exclusive), ``n_words``, at least
    ``min_words``, and ``kept_doc_id``, the smallest document in which a part of
    it stays. Null and empty texts have none. Rows equal in ID and text are one
    document; an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_key long, n int, start int, end int, n_words int, high long, low long"
    texts = docs.select("doc_id", text_key("text").alias("text_key"), "text")
    place = F.struct("doc_id", "text_key", "n")
    # The first places are written before they are joined, so that Spark can split a frequent unit.
    counted = texts.mapInArrow(_unit_batches(), schema).groupBy("high", "low").agg(F.min(place).alias("kept"), F.count("*").alias("copies"))
    first = written(counted.where("copies > 1").drop("copies"), "first-units")
    n_first = first.count()
    found = texts.mapInArrow(_unit_batches(repeated_bits(first, n_first), min_words), schema)
    in_order = Window.partitionBy("doc_id", "text_key").orderBy("n")
    passages = (
        found.join(small(first, n_first), ["high", "low"])
        .where(~place.eqNullSafe(F.col("kept")))
        .select("doc_id", "text_key", "n", "start", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id"))
        .repartition("doc_id", "text_key")
        .distinct()
        .withColumn("run", F.col("n") - F.row_number().over(in_order))
        .groupBy("doc_id", "text_key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"), F.min("kept_doc_id").alias("kept_doc_id"))
        .where(F.col("n_words") >= min_words)
        .drop("run")
    )
    return written(passages, "passages")


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in an earlier place already."""
    return repeated_passages(documents(spark, data_dir)).drop("text_key")
