"""Rearranges documents so that a model learns to fill in a missing middle.

A text is cut twice, at places that its ID alone decides, and its middle moves behind
the rest, with marks between the parts. Cuts count characters (code points), while
texts are held as UTF-8 bytes. An index of a text's multibyte characters converts
between the two: it holds nothing for ASCII characters, which are one byte each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]


class MultibyteIndex:
    """Positions of the multibyte characters of UTF-8 bytes, and the bytes that each
    takes beyond one."""

    def __init__(self, text: bytes) -> None:
        data = np.frombuffer(text, np.uint8)
        self.byte_at = np.flatnonzero(data >= 0xC0)
        first = data[self.byte_at]
        # Excess bytes before each of these characters, and in all.
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))]).astype(np.int64)
        self.char_at = self.byte_at - self.excess[:-1]
        self.n_chars = len(text) - int(self.excess[-1])

    def bytes_before(self, chars: int) -> int:
        """The bytes that the first ``chars`` characters take."""
        return chars + int(self.excess[np.searchsorted(self.char_at, chars)])

    def chars_before(self, size: int) -> int:
        """The whole characters within the first ``size`` bytes."""
        k = int(np.searchsorted(self.byte_at, size))
        chars = size - int(self.excess[k])
        # Within a character, only those before it are whole.
        return max(chars, int(self.char_at[k - 1])) if k else chars


def _rearrange(text: bytes, key: str, plain_percent: int, suffix_first_percent: int, unit: str) -> tuple[int, str, int | None, int | None, bytes]:
    index = MultibyteIndex(text)
    digest = sha256(key.encode()).hexdigest()
    a, b, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or form % 100 >= 100 - plain_percent:
        return index.n_chars, "plain", None, None, text
    n = index.n_chars if unit == "chars" else len(text)
    cuts = sorted((a % (n + 1), b % (n + 1)))
    first, last = cuts if unit == "chars" else map(index.chars_before, cuts)
    i, j = index.bytes_before(first), index.bytes_before(last)
    prefix, middle, suffix = text[:i], text[i:j], text[j:]
    p, s, m = MARKS
    if order % 100 < suffix_first_percent:
        return index.n_chars, "spm", first, last - first, b"".join((s, suffix, p, prefix, m, middle))
    return index.n_chars, "psm", first, last - first, b"".join((p, prefix, s, suffix, m, middle))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, unit: str = "chars") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    Returns ``doc_id``, ``n`` (the text's code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. The form is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first) or ``plain`` (the text as it is, its two lengths null): so
    for ``plain_percent`` of the texts, for empty and null ones, and for those that hold
    a mark already. ``unit`` says whether cuts are drawn among ``chars`` or ``bytes``; a cut inside a
    character moves before it. All choices follow from ``seed`` and the ID, so a rerun
    gives the same rows and repeated rows are treated alike. A null ID counts as an
    empty one; an empty table gives an empty result.
    """
    if unit not in ("chars", "bytes"):
        raise ValueError(f"unit is chars or bytes, not {unit}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (f"{seed}:{'' if i is None else i}" for i in batch.column(0).to_pylist())
            texts = (text.as_py() or b"" for text in batch.column(1))
            rows = [_rearrange(text, key, plain_percent, suffix_first_percent, unit) for text, key in zip(texts, keys, strict=True)]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, types, strict=True))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output binary"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema).withColumn("output", F.col("output").cast("string"))


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made. No part holds a mark, so each mark
    stands in it once."""
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of the rearranged text and of
    the text restored from it."""
    return fill_in_middle(documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
