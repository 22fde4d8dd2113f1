"""Finds toxic passages in documents, and scores each document for toxicity.

Every word has a log-odds: how much likelier it is in toxic than in other texts, learned
from labelled rows with a Dirichlet prior, which draws words seen in few texts to zero.
A scan that takes linear time finds all maximal passages of a text, those whose
sum no longer or shorter passage around them beats. What the best passage
of a clean text reaches by chance follows an extreme-value distribution; against it a
passage is significant or not, and a document's score is set.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import documents, small, utf8_words, written

#: The words of a text in its own case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Mean of the standard extreme-value distribution.
EULER = 0.5772156649


@dataclass(frozen=True)
class WordModel:
    """What is known of the words that speak for toxicity.

    ``texts`` has, for each, the toxic and the clean texts with it; ``toxic`` and
    ``clean`` are the sums of such numbers over all words. ``prior`` is how many texts
    the prior counts for each word, and every word of a passage must make up for ``cost``.
    """

    texts: dict[bytes, tuple[int, int]]
    toxic: int
    clean: int
    prior: float
    cost: float

    def gain(self, toxic: int, clean: int) -> float:
        """What a word adds to a passage, given the texts of each kind with it."""
        share = self.toxic / (self.toxic + self.clean)
        return math.log((toxic + self.prior * share) / (clean + self.prior * (1 - share)) * (1 - share) / share) - self.cost

    def gains(self, label: int | None = None) -> dict[bytes, float]:
        """The words with a gain above zero. For a labelled text, as if the model
        had been learned without it."""
        left_out = (label == 1, label == 0)
        found = {word: self.gain(max(toxic - left_out[0], 0), max(clean - left_out[1], 0)) for word, (toxic, clean) in self.texts.items()}
        return {word: gain for word, gain in found.items() if gain > 0}


def maximal_passages(places: list[int], gains: list[float], cost: float) -> list[tuple[int, int, float]]:
    """First and last word and sum of each maximal passage, where the words at
    ``places`` (rising) have the ``gains`` (above zero) and all others -``cost``.

    Each new word is a passage at first. It takes in those before it, back to the nearest one that began
    lower, unless that one ended at least as high. Every passage keeps a link to
    the nearest one that began lower, so the search never repeats a step.
    """
    # First and last word, sums before and after them, and the link.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for k, (at, gain) in enumerate(zip(places, gains, strict=True)):
        before = total - cost * (at - k)
        total += gain
        after = total - cost * (at - k)
        first = at
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            first, _, before, _, link = found[j]
            del found[j:]
            j = link
        found.append((first, at, before, after, j))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (text, toxic): each word of a batch with its toxic and clean texts, and
    its places in clean ones."""
    for batch in batches:
        texts: tuple[Counter, Counter] = (Counter(), Counter())
        places: Counter = Counter()
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = utf8_words(text.as_py())
            texts[toxic].update(set(words))
            if not toxic:
                places.update(words)
        clean, toxic = texts
        words = list(clean | toxic)
        counts = [pa.array([count[w] for w in words], pa.int64()) for count in (toxic, clean, places)]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *counts], ["word", "toxic", "clean", "places"])


def _scan(model: WordModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (doc_id, text, label): the ID, the label, the number of
    words and all maximal passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = {label: model.gains(label) for label in (None, 0, 1)}
        for batch in batches:
            sizes, found = [], []
            for text, label in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                raw, gain = text.as_py() or b"", gains[label]
                words = utf8_words(raw)
                sizes.append(len(words))
                places = [i for i, word in enumerate(words) if word in gain]
                passages = maximal_passages(places, [gain[words[i]] for i in places], model.cost)
                if passages:
                    # Characters are only counted in the few texts with a passage.
                    spans = [m.span() for m in WORD.finditer(raw.decode(errors="replace"))]
                    passages = [{"start": spans[first][0], "end": spans[last][1], "gain": gain} for first, last, gain in passages]
                found.append(passages)
            passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("gain", pa.float64())])
            columns = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(passage))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "n_words", "passages"])

    return run


def _decay(gains: np.ndarray, shares: np.ndarray, cost: float) -> float:
    """How fast high sums become rare in clean text: the rate at which the mean of
    exp(rate * gain) over its words is one. ``shares`` are those of the words with a gain."""
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        if (shares * np.exp(np.minimum(rate * gains, 700))).sum() + (1 - shares.sum()) * math.exp(-rate * cost) > 1:
            high = rate
        else:
            low = rate
    return max(low, 0.01)


def _logistic(x: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of label 1, fitted to ``n`` rows at each ``x``.
    Two and a half rows are added at 0, nearly all clean, so that a fit exists for any labels."""
    x, toxic, n = np.append(x, [0.0, 0.0]), np.append(toxic, [0.0, 1.0]), np.append(n, [2.0, 0.5])
    inputs = np.stack([x, np.ones_like(x)])
    fit = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(fit @ inputs, -30, 30)))
        slope = inputs @ (n * (toxic - p)) - 0.01 * fit
        step = np.linalg.solve((inputs * n * p * (1 - p)) @ inputs.T + 0.01 * np.eye(2), slope)
        fit += np.clip(step, -1, 1)
    return max(float(fit[0]), 0.0), float(fit[1])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, prior: float = 5.0, cost: float = 1.5, min_share: float = 0.001, max_expected: float = 0.05
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows with null are left out, and of
    repeated IDs the highest label counts). Returns ``doc_id``, ``n_words``,
    ``score`` (the probability of label 1) and ``passages``: ``start`` and ``end`` (code
    points), ``gain`` and ``expected``, how many passages as strong a clean text of
    this length has on average, for each of at most ``max_expected``.

    Only words that stand in a share of ``min_share`` of the labelled toxic texts, and in
    two or more, can speak for toxicity, which bounds the model whatever the size of the
    table: it holds at most 1 / ``min_share`` times the words of a mean text. Equal texts teach once. Texts
    without words, null ones too, have no passages and get the lowest score. Without toxic
    labels no text has passages; an empty table gives an empty result.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("label"))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(small(known), "doc_id", "left")
    taught = rows.where(F.col("label").isNotNull() & F.col("text").isNotNull()).groupBy("text").agg(F.max("label").alias("toxic"))
    counted = taught.mapInArrow(_count_words, "word binary, toxic long, clean long, places long")
    counts = written(counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "places")]), "word-counts")
    n_toxic = taught.where("toxic = 1").count()
    toxic, clean, places = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("toxic", "clean", "places")]).first()
    telling = counts.where(F.col("toxic") >= max(2, min_share * n_toxic)).collect() if toxic else []
    model = WordModel({bytes(r["word"]): (r["toxic"], r["clean"]) for r in telling}, toxic or 1, clean or 1, prior, cost)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    passage = "array<struct<start: long, end: long, gain: double>>"
    scanned = written(rows.select("doc_id", "text", "label").mapInArrow(_scan(model), f"doc_id {id_type}, label int, n_words long, passages {passage}"), "passages")

    gains = model.gains()
    share = {bytes(r["word"]): r["places"] / max(places, 1) for r in telling}
    rate = _decay(np.array(list(gains.values())), np.array([share[w] for w in gains]), cost)
    size = F.log(F.greatest("n_words", F.lit(1)))
    best = rate * F.coalesce(F.array_max(F.transform("passages", lambda p: p["gain"])), F.lit(0.0)) - size
    # The mean of clean texts places the distribution.
    chance = (scanned.where("label = 0").agg(F.avg(best)).first()[0] or 0.0) - EULER
    evidence = F.log1p(_surprise(best - chance))
    bins = scanned.where("label is not null").groupBy("label", F.round(evidence, 2).alias("x")).count().collect()
    slope, offset = _logistic(*(np.array([r[c] for r in bins], float) for c in ("x", "label", "count")))
    expected = lambda p: F.exp(chance + size - rate * p["gain"])
    kept = F.filter(F.transform("passages", lambda p: p.withField("expected", expected(p))), lambda p: p["expected"] <= max_expected)
    return scanned.select("doc_id", "n_words", (1 / (1 + F.exp(-(slope * evidence + offset)))).alias("score"), kept.alias("passages"))


def _surprise(height: Column) -> Column:
    """Minus the logarithm of the probability that chance reaches ``height``, in units
    of the standard extreme-value distribution. Far up, both are nearly equal."""
    return F.when(height > 30, height).otherwise(-F.log(-F.expm1(-F.exp(-height))))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the IDs, chosen by their CRC-32, is held
    out: their labels are never learned from."""
    docs = documents(spark, data_dir)
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_words", "passages")
