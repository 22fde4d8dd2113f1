"""Text features: hashed term counts, inverse document frequency, TF-IDF,
bag of words and the most frequent terms per class.

Two forms of the same features are offered:

* Long tables, one row per (document, bucket or term), built from column
  expressions and ``HashingTF``. Per-row counting happens inside each task, so the
  only shuffles are the per-bucket or
  per-term aggregations, which partial-aggregate map-side. The IDF table has at
  most ``num_buckets`` rows and the vocabulary at most ``vocab_size``, so both
  are broadcast to the joins that weight the documents.
* A Spark ML ``PipelineModel`` (tokenizer, stop words, ``HashingTF``, ``IDF``)
  producing the sparse vectors the classifiers train on, in the same buckets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import tokens as TK

NUM_BUCKETS = TK.NUM_BUCKETS
MIN_DOC_FREQ = 5
VOCAB_SIZE = 10000
TOP_TERMS = 20


def filtered_tokens(text) -> F.Column:
    """Tokens of (cleaned) text without stop words."""
    return TK.remove_stop_words(TK.tokenize(text), lower_case=True)


DOC_COUNT_BUCKET = -1


def hashed_counts_long(
    docs: DataFrame, tokens_col: str, keep: list[str], num_buckets: int = NUM_BUCKETS, with_doc_counts: bool = False
) -> DataFrame:
    """One row per (document, bucket with a positive count): ``keep``
    columns, bucket, term_count; collisions add up.

    These are the entries of the ``HashingTF`` vectors that the classifiers use.
    With ``with_doc_counts`` every document, empty ones included, also yields a row
    with bucket -1 and count 1, so N comes from the same pass."""
    tokens = docs.select(*keep, F.coalesce(tokens_col, F.array().cast("array<string>")).alias("_tokens"))
    hashed = HashingTF(numFeatures=num_buckets, inputCol="_tokens", outputCol="_vector").transform(tokens)
    hashed = hashed.select(*keep, F.unwrap_udt("_vector").alias("_vector"))
    entries = F.arrays_zip(F.col("_vector.indices").alias("bucket"), F.col("_vector.values").alias("term_count"))
    if with_doc_counts:
        document = F.struct(F.lit(DOC_COUNT_BUCKET).alias("bucket"), F.lit(1.0).alias("term_count"))
        entries = F.concat(F.array(document), entries)
    return hashed.select(*keep, F.inline(entries))


def hashed_term_counts(docs: DataFrame, tokens_col: str, keep: list[str]) -> DataFrame:
    """One row per (document, bucket with a positive count): ``keep`` columns,
    bucket, term_count. Documents without tokens give no rows."""
    return hashed_counts_long(docs, tokens_col, keep)


def idf_weights(docs: DataFrame, tokens_col: str, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Per bucket occurring in a document: doc_freq and
    idf = ln((N + 1) / (doc_freq + 1)), or 0 when doc_freq < min_doc_freq.
    Every row is a document, empty ones included (they count in N)."""
    return idf_from_counts(hashed_counts_long(docs, tokens_col, [], with_doc_counts=True), min_doc_freq)


def idf_from_counts(counts: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """IDF from long counts made ``with_doc_counts``: one aggregation gives
    the document frequency of every bucket and, from the bucket -1 rows, N.
    The window runs over at most one row per bucket."""
    df = counts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("term_count").alias("docs")
    )
    n_docs = F.max(F.when(F.col("bucket") == DOC_COUNT_BUCKET, F.col("docs"))).over(Window.partitionBy())
    idf = F.when(
        F.col("doc_freq") >= min_doc_freq, F.log((n_docs + 1) / (F.col("doc_freq") + 1))
    ).otherwise(F.lit(0.0))
    return df.select("bucket", "doc_freq", idf.alias("idf")).where(F.col("bucket") >= 0)


def document_counts(counts: DataFrame) -> DataFrame:
    """The per-document rows of long counts made ``with_doc_counts``."""
    return counts.where(F.col("bucket") >= 0)


def tfidf(counts: DataFrame, idf: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Hashed term counts weighted by IDF (zero weights kept, no norming).
    The IDF table has at most one row per bucket, so it is broadcast."""
    w = F.col("term_count") * F.col("idf")
    joined = counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "inner")
    cols = [c for c in counts.columns if c not in ("bucket", "term_count")]
    return joined.select(*cols, "bucket", w.alias(weight_col))


def vocabulary(docs: DataFrame, tokens_col: str, vocab_size: int = VOCAB_SIZE, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """The ``vocab_size`` terms with most occurrences among terms found in at
    least ``min_doc_freq`` documents: term, n_occurrences, doc_freq."""
    per_doc = docs.select(F.inline(TK.term_counts(tokens_col)))
    stats = per_doc.groupBy("term").agg(
        F.sum("term_count").cast("long").alias("n_occurrences"), F.count(F.lit(1)).alias("doc_freq")
    )
    return (
        stats.where(F.col("doc_freq") >= min_doc_freq)
        .orderBy(F.col("n_occurrences").desc(), F.col("term"))
        .limit(vocab_size)
    )


def bag_of_words(docs: DataFrame, tokens_col: str, keep: list[str], vocab: DataFrame) -> DataFrame:
    """One row per (document, vocabulary term it contains): ``keep`` columns,
    term, term_count. The vocabulary is bounded by its size and broadcast."""
    per_doc = docs.select(*keep, F.inline(TK.term_counts(tokens_col)))
    return per_doc.join(F.broadcast(vocab.select("term")), "term", "inner").select(*keep, "term", "term_count")


def top_terms_by_label(docs: DataFrame, tokens_col: str, label_col: str = "label", k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` most frequent terms per label (ties by term, code-point
    order): label, rank, term, n_occurrences, n_docs. The rank filter lets
    Spark cut each label to its top ``k`` inside every task before the
    per-label shuffle."""
    per_doc = docs.select(label_col, F.inline(TK.term_counts(tokens_col)))
    stats = per_doc.groupBy(label_col, "term").agg(
        F.sum("term_count").cast("long").alias("n_occurrences"), F.count(F.lit(1)).alias("n_docs")
    )
    order = Window.partitionBy(label_col).orderBy(F.col("n_occurrences").desc(), F.col("term"))
    ranked = stats.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        F.col(label_col).alias("label"), F.col("rank").cast("int"), "term", "n_occurrences", "n_docs"
    )


# --- Spark ML form -------------------------------------------------------------


def _token_stages(text_col: str) -> list:
    return [
        SQLTransformer(statement=f"SELECT *, coalesce({text_col}, '') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="words", pattern=TK.TOKEN_SPLIT_PATTERN, gaps=True, toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=list(TK.STOP_WORDS), caseSensitive=False),
    ]


def tfidf_pipeline(text_col: str = "full_text", num_buckets: int = NUM_BUCKETS, min_doc_freq: int = MIN_DOC_FREQ) -> Pipeline:
    """Tokenize (null text as empty), drop stop words, hash to ``num_buckets``
    and weight by IDF: output column ``features``."""
    return Pipeline(
        stages=_token_stages(text_col)
        + [
            HashingTF(inputCol="filtered", outputCol="rawFeatures", numFeatures=num_buckets),
            IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=min_doc_freq),
        ]
    )


def bag_of_words_pipeline(text_col: str = "full_text", vocab_size: int = VOCAB_SIZE, min_doc_freq: int = MIN_DOC_FREQ) -> Pipeline:
    """Tokenize, drop stop words, count the ``vocab_size`` most frequent terms
    found in at least ``min_doc_freq`` documents: output column ``features``."""
    return Pipeline(
        stages=_token_stages(text_col)
        + [CountVectorizer(inputCol="filtered", outputCol="features", vocabSize=vocab_size, minDF=float(min_doc_freq))]
    )


def hashed_terms(docs: DataFrame, text_col: str = "full_text") -> DataFrame:
    """``docs`` with ``rawFeatures``, the hashed term counts of :func:`tfidf_pipeline`. They do
    not depend on the rows fitted on, so several fits can share them."""
    *hashing, _ = tfidf_pipeline(text_col).getStages()
    return PipelineModel(stages=hashing).transform(docs)


def fit_features(train: DataFrame, kind: str = "tfidf", text_col: str = "full_text") -> PipelineModel:
    """``kind`` is "tfidf", "bag_of_words", or "hashed_terms" for the TF-IDF of rows that
    have their :func:`hashed_terms` already."""
    if kind == "hashed_terms":
        return Pipeline(stages=tfidf_pipeline(text_col).getStages()[-1:]).fit(train)
    pipe = tfidf_pipeline(text_col) if kind == "tfidf" else bag_of_words_pipeline(text_col)
    return pipe.fit(train)
