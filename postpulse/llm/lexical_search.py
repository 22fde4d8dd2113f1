"""Ranks documents for each item of a query table by the terms they share.

The score is a sum over an item's terms of the term's weight times its impact in the
document (how often it stands there, set against the document's length), all in whole
numbers. Documents are first reduced to the counts of the terms that items use. Then
tiles of items and documents are multiplied as dense matrices of doubles. Weights and
impacts are whole numbers, and a tile has so few terms that no sum reaches 2^53: the
products are exact, whatever the order in which they are added.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.common import WORD_BREAK, documents, utf8_words, written

#: Items, documents and terms that are multiplied at a time.
TILE_ITEMS, TILE_DOCS, TILE_TERMS = 256, 1024, 4096

#: Pairs of item and term that a pass over the documents serves.
PASS_TERMS = 500_000

#: An impact is less than this.
MAX_IMPACT = 1_000_000

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _item_terms(items: DataFrame) -> DataFrame:
    """The different terms of each item."""
    terms = F.split(F.translate("text", CAPITALS, CAPITALS.lower()), WORD_BREAK)
    return items.select("item_id", F.explode(terms).alias("term")).where("term != ''").distinct()


def _count_terms(codes: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (doc_id, text): the ID, the number of terms, and codes
    and counts of those in ``codes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                terms = utf8_words(text.as_py() or b"")
                sizes.append(len(terms))
                found.append(np.unique(np.array([codes[t] for t in terms if t in codes], np.int32), return_counts=True))
            columns = [pa.array([c for c, _ in found], pa.list_(pa.int32())), pa.array([n for _, n in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *columns], ["doc_id", "n_terms", "codes", "counts"])

    return run


class _Best:
    """The ``top`` documents found so far for each item of a tile."""

    def __init__(self, n_items: int, top: int) -> None:
        self.top = top
        self.least = np.ones(n_items, np.int64)
        # Item, score, whether the document has an ID, and its ID: ties go by the last two.
        self.rows = [np.empty(0, np.int64)] * 4

    def add(self, scores: np.ndarray, known: np.ndarray, ids: np.ndarray) -> None:
        """Takes in the scores of more documents (items x documents)."""
        least = self.least
        if scores.shape[1] > self.top:
            least = np.maximum(least, np.partition(scores, -self.top, axis=1)[:, -self.top])
        # Equal scores all stay until their documents have been compared.
        item, doc = np.nonzero(scores >= least[:, None])
        if not len(item):
            return
        new = [item, scores[item, doc], known[doc], ids[doc]]
        rows = [np.concatenate(pair) for pair in zip(self.rows, new, strict=True)]
        order = np.lexsort((rows[3], rows[2], -rows[1], rows[0]))
        item = rows[0][order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.rows = [column[order[rank < self.top]] for column in rows]
        full = rank == self.top - 1
        self.least[item[full]] = rows[1][order[full]]


def _multiply(
    item_ids: pa.Array, item: np.ndarray, term: np.ndarray, weights: np.ndarray, n_docs: int, n_all_terms: int, top: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over the rows of ``_count_terms``: the best documents of a
    task for each item. ``item`` and ``term`` are the pairs of both, by item."""
    tile_terms = int(min(TILE_TERMS, (2**53 - 1) // (MAX_IMPACT * max(1, int(weights.max(initial=1))))))

    def tile_scores(lo: int, n_items: int, row: np.ndarray, code: np.ndarray, impact: np.ndarray, n_rows: int) -> np.ndarray:
        start, end = np.searchsorted(item, [lo, lo + n_items])
        items, terms = item[start:end] - lo, term[start:end]
        # Only terms of both the items and the documents of the tile get a column.
        used = np.intersect1d(terms, code)
        scores = np.zeros((n_items, n_rows), np.int64)
        for at in range(0, len(used), tile_terms):
            columns = np.full(len(weights), -1, np.int32)
            columns[used[at : at + tile_terms]] = np.arange(len(used[at : at + tile_terms]))
            width = min(tile_terms, len(used) - at)
            left, right = np.zeros((n_items, width)), np.zeros((n_rows, width))
            here = columns[terms] >= 0
            left[items[here], columns[terms[here]]] = weights[terms[here]]
            here = columns[code] >= 0
            right[row[here], columns[code[here]]] = impact[here]
            scores += (left @ right.T).astype(np.int64)
        return scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [(lo, min(TILE_ITEMS, len(item_ids) - lo)) for lo in range(0, len(item_ids), TILE_ITEMS)]
        best = [_Best(n, top) for _, n in tiles]
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(at, TILE_DOCS)
                known = part.column(0).is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
                ids = part.column(0).fill_null(0).to_numpy()
                # In whole numbers: a length of one tenth, and nine tenths in proportion to the mean.
                length = 10 + 90 * part.column(1).to_numpy() * n_docs // n_all_terms
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column(2)).to_numpy())
                code, count = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                impact = 1_000_000_000 * count // (1000 * count + 8 * length[row])
                for (lo, n), found in zip(tiles, best, strict=True):
                    found.add(tile_scores(lo, n, row, code, impact, part.num_rows), known, ids)
        for (lo, _), found in zip(tiles, best, strict=True):
            items, scores, known, ids = found.rows
            columns = [item_ids.take(pa.array(items + lo)), pa.array(ids, mask=known == 0), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``
    and ``score``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Terms are runs of letters, digits and non-ASCII
    characters, with A-Z in lower case. Higher scores come first, then smaller IDs,
    a null one before all. Documents that share no term with an item are not
    ranked for it, so it may have fewer rows, or none; null texts have no terms. Rows
    that share an ``item_id``, null included, are one item with the terms of them all; repeated documents
    are ranked each. An empty table on either side gives an empty result.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    pairs = written(_item_terms(items), "item-terms")
    passes = -(-pairs.count() // PASS_TERMS)
    found = []
    for i in range(passes):
        block = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow()
        if not block.num_rows:
            continue
        item = block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        term = block["term"].combine_chunks().dictionary_encode()
        by_item = np.argsort(item.indices.to_numpy(), kind="stable")
        codes = {t.encode(): code for code, t in enumerate(term.dictionary.to_pylist())}
        counted = written(texts.mapInArrow(_count_terms(codes), "doc_id long, n_terms long, codes array<int>, counts array<long>"), "term-counts")
        n_docs, n_all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not n_docs:
            break
        weights = np.zeros(len(codes), np.int64)
        for code, n in counted.select(F.explode("codes").alias("code")).groupBy("code").count().collect():
            weights[code] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        multiply = _multiply(item.dictionary, item.indices.to_numpy()[by_item], term.indices.to_numpy()[by_item], weights, n_docs, n_all_terms, top)
        found.append(counted.where(F.size("codes") > 0).mapInArrow(multiply, f"item_id {id_type}, doc_id long, score long"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
