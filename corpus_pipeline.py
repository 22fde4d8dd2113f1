"""Prepares a documents table for language-model training.

Stages run one after another, each over all rows that the one before kept, with
its result written as Parquet in between: poor text goes, repeated line chunks
go, one document of each group of near-duplicates stays, documents that contain
benchmark items go, and the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import decontamination, line_chunks, near_duplicates, packing, quality_rules
from postpulse.llm.common import documents, written
from postpulse.llm.tokens import default_vocabulary


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality vote."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without multi-line chunks that stand elsewhere already."""
    return line_chunks.dedup_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no item of the benchmark table stands."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, packed into sequences of 1024 tokens."""
    return packing.pack(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_copies),
    ("benchmark decontamination", benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES) - 1:
            docs = written(docs, f"stage-{i + 1}")
    return docs
