"""Byte-level BPE encoding of whole texts, and token counts per section."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.common import documents

#: How the vocabulary's byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Marks the end of a text. It is one token, whose id follows the vocabulary's last.
END_OF_TEXT = "<|endoftext|>"


def default_vocabulary() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder, and each token's length in bytes."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    markers = {END_OF_TEXT: max(ranks.values()) + 1}
    sizes = np.zeros(markers[END_OF_TEXT] + 1, np.int64)
    for token, rank in [*ranks.items(), *markers.items()]:
        sizes[rank] = len(token)
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=markers), sizes


def encode(path: str, text: str | None) -> np.ndarray:
    """The token ids of a text; null has none."""
    return np.array(_encoding(path)[0].encode(text or "", allowed_special={END_OF_TEXT}), np.uint32)


def section_counts(path: str, text: str | None, separator: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """Code-point starts of a text's sections, and their token counts.

    The text is encoded whole, so tokens may cross a boundary. A token belongs
    to the section in which its first character lies. A section ends with its
    separator.
    """
    parts = (text or "").split(separator)
    if parts[-1] == "":
        parts.pop()
    chars = np.fromiter(map(len, parts), np.int64, len(parts)) + len(separator)
    sizes = np.fromiter((len(p.encode()) for p in parts), np.int64, len(parts)) + len(separator.encode())
    token_sizes = _encoding(path)[1][encode(path, text)]
    token_starts = np.cumsum(token_sizes) - token_sizes
    section = np.searchsorted(np.cumsum(sizes) - sizes, token_starts, side="right") - 1
    return np.cumsum(chars) - chars, np.bincount(section, minlength=len(parts))


def count_tokens(docs: DataFrame, vocabulary: str, separator: str = "\n") -> DataFrame:
    """Tokens of each section of ``docs`` (doc_id, text; other columns are
    ignored): ``doc_id``, ``section`` (from 0), ``start`` (its first code point)
    and ``n_tokens``.

    The counts of a document add up to the tokens of its whole text. Null and
    empty texts have no sections; repeated rows are counted each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [section_counts(vocabulary, text.as_py(), separator) for text in batch.column(1)]
            n = np.array([len(starts) for starts, _ in counted], np.int64)
            if not n.sum():
                continue
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(n)), n))),
                    pa.array(np.concatenate([np.arange(k) for k in n])),
                    pa.array(np.concatenate([starts for starts, _ in counted])),
                    pa.array(np.concatenate([tokens for _, tokens in counted]).astype(np.int64)),
                ],
                ["doc_id", "section", "start", "n_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, section long, start long, n_tokens long")


def count_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_tokens(documents(spark, data_dir), default_vocabulary())
