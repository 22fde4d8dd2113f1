"""Finds license phrases and notices by diagonal voting.

Every run of ``k`` words of a document is looked up among the runs of the
license templates. A hit votes for the diagonal (its place in the document less
its place in the template), so the hits of one copy of a template meet on one
diagonal, or on neighbouring ones where words were added or left out. Merged
diagonals with enough of the template's runs are matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.common import BROADCAST_ROWS, documents, same_document, text_key, words

#: (label, text) of the license names that are looked for word by word.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: (label, text) of notices, which may differ from the text in some words.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl", "Mozilla Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "BSD License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc", "licensed under a Creative Commons Attribution"),
    ("cc", "licensed under CC BY"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def _run(word_list: Column, at: Column, k: int) -> list[Column]:
    return [F.get(word_list, at + i) for i in range(k)]


def license_spans(
    docs: DataFrame,
    templates: list[tuple[str, str]],
    k: int = 2,
    min_overlap: float = 0.8,
) -> DataFrame:
    """One row per place where a template's text stands in ``docs`` (doc_id,
    text; other columns are ignored).

    Returns ``doc_id``, ``text_key``, ``template`` (its index), ``label``,
    ``start`` and ``end`` (words from 0, end exclusive) and ``overlap``, the
    share of the template's ``k``-word runs found, at least ``min_overlap``.
    A null or empty text has no matches; equal rows count once; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    rows = [(i, label, text) for i, (label, text) in enumerate(templates)]
    wanted = (
        spark.createDataFrame(rows, "template int, label string, text string")
        .select("template", "label", words(F.col("text")).alias("t"))
        .select("template", "label", F.size("t").alias("t_words"), "t", F.posexplode("t").alias("t_at", "_"))
        .where(F.col("t_at") <= F.col("t_words") - k)
    )
    wanted = wanted.select(
        "template", "label", "t_words", "t_at",
        F.xxhash64(*_run(F.col("t"), F.col("t_at"), k)).alias("run"),
        *[c.alias(f"t{i}") for i, c in enumerate(_run(F.col("t"), F.col("t_at"), k))],
    )
    if sum(len(text) for _, text in templates) < BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    at = F.col("at")
    runs = (
        docs.select("doc_id", text_key("text").alias("text_key"), words(F.col("text")).alias("w"))
        .select("doc_id", "text_key", "w", F.posexplode("w").alias("at", "_"))
        .withColumn("run", F.xxhash64(*_run(F.col("w"), at, k)))
    )
    alike = reduce(Column.__and__, [c == F.col(f"t{i}") for i, c in enumerate(_run(F.col("w"), at, k))])
    diagonals = (
        runs.join(wanted, "run")
        .where(alike)
        .groupBy("doc_id", "text_key", "template", "label", "t_words", (at - F.col("t_at")).alias("diagonal"))
        .agg(F.collect_set("t_at").alias("hits"), F.min("at").alias("start"), F.max("at").alias("last"))
    )
    # A template may shift by one word in eight: short ones must stand as they are.
    in_order = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.floor(F.col("t_words") / 8)
    return (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("band", F.sum("apart").over(in_order))
        .groupBy("doc_id", "text_key", "template", "label", "t_words", "band")
        .agg(
            F.min("start").alias("start"),
            (F.max("last") + k).alias("end"),
            F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("found"),
        )
        .withColumn("overlap", F.col("found") / (F.col("t_words") - (k - 1)))
        .where((F.col("overlap") >= min_overlap) & (F.col("end") - F.col("start") <= F.col("t_words") * 1.25))
        .select("doc_id", "text_key", "template", "label", "start", "end", "overlap")
    )


def label_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per row of ``docs`` with the licenses it names.

    ``n_base`` counts the places of the ``phrases``, ``first_word`` and
    ``last_word`` are their smallest and largest start (null if there is none),
    ``base_labels`` their labels and ``labels`` those of the notices too, sorted
    and comma-joined; ``score`` is the best match's overlap, 0 if there is none.
    """
    base = F.col("template") < len(phrases)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = (
        license_spans(docs, [*phrases, *notices])
        .groupBy("doc_id", "text_key")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
            joined(F.collect_set("label")).alias("labels"),
            F.max("overlap").alias("score"),
        )
    )
    all_docs = docs.select("doc_id", text_key("text").alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return all_docs.join(found, same_document(all_docs, found), "left").select(
        all_docs["doc_id"],
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return label_licenses(documents(spark, data_dir))
