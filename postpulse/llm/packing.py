"""Packs tokenised documents into training sequences with almost no padding.

Every document gives full windows and a rest. Short combinations of rest lengths
that fill a window are enumerated, and non-negative least squares finds how often
to repeat each so that together they use up the histogram of lengths. Rounded down,
they take most rests uncut. What is left is packed greedily one after another, cut
where a window is full, so only the very last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.common import documents, text_key, written
from postpulse.llm.tokens import default_vocabulary, encode

PIECE = "start long, length long, ids_crc32 long, doc_tokens long"

#: Pieces of one length that are numbered together, about.
GROUP_ROWS = 1_000

#: Texts whose ids a task holds at once.
BATCH_TEXTS = 500


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def combinations(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Lengths that fill a window of ``len(counts)`` - 1 tokens together, out of
    those that occur: two, two equal ones and a third, and three equal and a fourth."""
    window = len(counts) - 1
    found = set()
    for a in np.flatnonzero(counts).tolist():
        for times in (1, 2, 3):
            rest = window - times * a
            if 0 < rest < window and counts[rest]:
                found.add(tuple(sorted([a] * times + [rest])))
    return sorted(found)


def repeat_counts(counts: np.ndarray, combos: list[tuple[int, ...]], sweeps: int = 100) -> np.ndarray:
    """How often to use each combination: the non-negative least-squares fit to
    the histogram by coordinate descent, rounded down, never beyond what is there."""
    uses = [np.unique(c, return_counts=True) for c in combos]
    left = counts.astype(float)
    times = np.zeros(len(combos))
    for _ in range(sweeps):
        moved = 0.0
        for i, (lengths, n) in enumerate(uses):
            step = max(-times[i], float(left[lengths] @ n) / float(n @ n))
            times[i] += step
            left[lengths] -= step * n
            moved = max(moved, abs(step))
        if moved < 0.01:
            break
    there = counts.astype(np.int64)
    out = np.zeros(len(combos), np.int64)
    for i in np.argsort(-times, kind="stable"):
        lengths, n = uses[i]
        out[i] = min(int(times[i]), int((there[lengths] // n).min()))
        there[lengths] -= out[i] * n
    return out


def plan(counts: np.ndarray) -> np.ndarray:
    """Rows (length, first rank, sequence, offset, cut) that place the rests of
    each length by rank. Uncut, rank r goes to sequence + r - first rank, at
    offset. Cut, rests follow one another from offset of sequence on."""
    window = len(counts) - 1
    combos = combinations(counts)
    used = np.zeros(len(counts), np.int64)
    rows, sequence = [], 0
    for combo, times in zip(combos, repeat_counts(counts, combos).tolist(), strict=True):
        offset = 0
        for length in combo if times else ():
            rows.append((length, int(used[length]), sequence, offset, 0))
            used[length] += times
            offset += length
        sequence += times
    at = sequence * window
    for length in np.flatnonzero(counts - used).tolist():
        rows.append((length, int(used[length]), at // window, at % window, 1))
        at += length * int(counts[length] - used[length])
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text; other columns are ignored) in
    sequences of ``window`` tokens, each document followed by ``end_id``.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, without gaps
    from 0. All sequences but one are full. Null and empty texts are ``end_id``
    alone; repeated rows are packed each; an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full windows, and rests with their ids, of a limited number of texts at a time."""
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            rows, of = [], []
            for i, text in enumerate(batch.column(2)):
                ids = np.append(encode(vocabulary, text.as_py()), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((start, len(piece), _crc(piece), len(ids), None if len(piece) == window else piece.tobytes()))
                    of.append(i)
            at = pa.array(of, pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)] if rows else [pa.array([], t) for t in [pa.int64()] * 4 + [pa.binary()]]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *columns], ["doc_id", "text_key", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    pieces = written(
        docs.select("doc_id", text_key("text").alias("text_key"), "text").mapInArrow(cut, f"doc_id {id_type}, text_key long, {PIECE}, ids binary"), "pieces"
    )
    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    n_full, counts[window] = int(counts[window]), 0
    places = plan(counts)

    # Ranks within a length: numbered in groups of limited size, after the sizes of the groups before.
    groups = F.lit([*(counts[:-1] // GROUP_ROWS + 1).tolist(), n_full // GROUP_ROWS + 1])
    group = F.pmod(F.xxhash64("doc_id", "text_key", "start"), F.get(groups, F.col("length")))
    grouped = pieces.withColumn("group", group)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "group").agg(F.count("*").alias("n")).select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"))
    in_group = Window.partitionBy("length", "group").orderBy("doc_id", "text_key", "start")
    ranked = (
        grouped.withColumn("rank", F.row_number().over(in_group) - 1)
        .join(sizes, ["length", "group"])
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", (F.col("rank") + F.col("n_before")).alias("rank"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Looks up each rest in the plan; cuts those that cross a window's end."""
        span = np.int64(1) << 40
        for batch in batches:
            start, length, crc, total, rank = (batch.column(i).to_numpy() for i in (1, 2, 3, 4, 6))
            row = places[np.searchsorted(places[:, 0] * span + places[:, 1], length * span + rank, side="right") - 1]
            far = rank - row[:, 1]
            at = np.where(row[:, 4] == 1, row[:, 2] * window + row[:, 3] + far * length, (row[:, 2] + far) * window + row[:, 3])
            room = window - at % window
            head = np.minimum(length, room)
            crossing = np.flatnonzero(length > room)
            tails = []
            crc = crc.copy()
            for i in crossing:
                ids = np.frombuffer(batch.column(5)[int(i)].as_py(), "<u4")
                crc[i] = _crc(ids[: head[i]])
                tails.append(_crc(ids[head[i] :]))
            both = lambda a, b: pa.array(np.concatenate([a, b]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(both(np.arange(len(start)), crossing)),
                    both(start, (start + head)[crossing]),
                    both(head, (length - head)[crossing]),
                    both(crc, np.array(tails, np.int64)),
                    both(total, total[crossing]),
                    both(at // window, at[crossing] // window + 1),
                    both(at % window, np.zeros(len(crossing))),
                ],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    rests = ranked.where(F.col("length") < window).mapInArrow(place, f"doc_id {id_type}, {PIECE}, sequence_id long, offset long")
    first_full = -(-int(counts @ np.arange(window + 1)) // window)
    full = ranked.where(F.col("length") == window).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + first_full).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return rests.union(full)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack(documents(spark, data_dir), default_vocabulary())
