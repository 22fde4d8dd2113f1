"""Keeps documents by weak supervision: rules vote, and their accuracies are learned.

Each rule votes for good (1) or bad (-1) text, or abstains (0). No rule decides
alone: expectation-maximisation over all documents estimates how often each rule is
right, without labels, and a document stays if its probability of being good is
at least one half. Only the counts of the vote patterns, at most three to the
power of the number of rules, leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import documents, text_key, without, written

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = CAPITALS + CAPITALS.lower()

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def _repeated_words(codes: np.ndarray) -> int:
    """Words in runs of three that occur twice or more."""
    if len(codes) < 4:
        return 0
    n = int(codes.max()) + 1
    _, pairs = np.unique(codes[:-2] * n + codes[1:-1], return_inverse=True)
    _, runs, times = np.unique(pairs * n + codes[2:], return_inverse=True, return_counts=True)
    again = times[runs] > 1
    covered = np.zeros(len(codes), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


#: What the rules read from a text, and each rule's vote on it. ``share`` values are 0 to 1 or a little more.
RULES = {
    "symbols": lambda m: -1 if m["symbols"] > 0.1 else 0,
    "shouting": lambda m: -1 if m["capitals"] > 0.3 else 0,
    "exclaiming": lambda m: -1 if m["exclamations"] > 0.2 else 0,
    "stuttering": lambda m: -1 if m["stutter"] > 0.15 else 0,
    "repeating": lambda m: -1 if m["repeated"] > 0.5 else 0,
    "same_lines": lambda m: -1 if m["same_lines"] > 0.5 else 0,
    "varied": lambda m: 1 if m["varied"] > 0.45 and m["repeated"] < 0.3 and m["symbols"] + m["exclamations"] < 0.05 else 0,
    "prose": lambda m: 1 if m["capitals"] < 0.15 and m["stutter"] < 0.1 and m["symbols"] + m["exclamations"] < 0.05 else 0,
}


def measure(text: str | None) -> tuple[list[int], str]:
    """The ``COUNTS`` of a text and its votes, one of ``+-0`` for each rule."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    code = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.translate(None, SPACES)]
    counts = [len(words), len(text) - _count(raw, SPACES), _count(raw, SYMBOLS), len(lines) - len(set(lines)), _repeated_words(codes)]
    n = max(1, len(words))
    shares = {
        "symbols": counts[2] / n,
        "capitals": _count(raw, CAPITALS) / max(1, _count(raw, LETTERS)),
        "exclamations": raw.count(b"!") / n,
        "stutter": int((codes[1:] == codes[:-1]).sum()) / n,
        "repeated": counts[4] / n,
        "same_lines": counts[3] / max(1, len(lines)),
        "varied": len(code) / n,
    }
    votes = (rule(shares) if words else 0 for rule in RULES.values())
    return counts, "".join("-0+"[v + 1] for v in votes)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measured = [measure(text.as_py()) for text in batch.column(2)]
        columns = [pa.array(column, pa.int64()) for column in zip(*(counts for counts, _ in measured), strict=True)] or [pa.array([], pa.int64())] * len(COUNTS)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns, pa.array([v for _, v in measured], pa.string())], ["doc_id", "text_key", *COUNTS, "votes"])


def learn_posteriors(patterns: dict[str, int], rounds: int = 50, prior_accuracy: float = 0.9, prior_votes: float = 100.0) -> dict[str, float]:
    """The probability of good text for each vote pattern, given how many
    documents have it.

    A rule's accuracy is the expected share of right votes among those it cast,
    started from ``prior_accuracy`` with the weight of ``prior_votes`` votes plus
    a tenth of its own, so a rule that no other confirms keeps its say.
    """
    names = list(patterns)
    votes = np.array([["-0+".index(v) - 1 for v in name] for name in names], float).reshape(len(names), -1)
    n = np.array([patterns[name] for name in names], float)[:, None]
    cast = (n * np.abs(votes)).sum(axis=0)
    weight = prior_votes + cast / 10
    accuracy = np.full(votes.shape[1], prior_accuracy)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))
        right = np.where(votes > 0, good[:, None], np.where(votes < 0, 1 - good[:, None], 0))
        accuracy = ((n * right).sum(axis=0) + prior_accuracy * weight) / (cast + weight)
        accuracy = np.clip(accuracy, 0.01, 0.999)
    return dict(zip(names, good.tolist(), strict=True))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    Returns ``doc_id``, ``text_key``, the ``COUNTS`` (words are separated by
    ASCII white space), ``base_failed`` (fewer than ``min_words`` words, or more
    than ``max_repeated`` of them in repeated runs of three), ``quality`` (the
    probability of good text) and ``kept`` (not failed, and at least one half).
    Null texts count as empty and fail; an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_key long, {', '.join(f'{c} long' for c in COUNTS)}, votes string"
    measured = written(docs.select("doc_id", text_key("text").alias("text_key"), "text").mapInArrow(_count_batches, schema), "votes")
    patterns = {r["votes"]: r["count"] for r in measured.groupBy("votes").count().collect()}
    posterior = F.create_map(*[F.lit(x) for pair in learn_posteriors(patterns).items() for x in pair]) if patterns else F.create_map(F.lit(""), F.lit(0.0))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", posterior[F.col("votes")])
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
        .drop("votes")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept."""
    return without(docs, judge_quality(docs).where(~F.col("kept")))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(documents(spark, data_dir)).drop("text_key")
