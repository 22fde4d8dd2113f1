"""Tokens, stop words and hashed term buckets.

Tokens: the text is lower-cased by Unicode rules and split at every character
other than ASCII letters, digits and '_'; empty pieces are dropped. So 'café'
gives 'caf' and emoji vanish.

Buckets: a term's bucket is the 32-bit MurmurHash3 (x86 variant, seed 42) of
its UTF-8 bytes, read as a signed integer, modulo the number of buckets made
non-negative, as Spark ML's ``HashingTF`` computes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SPLIT_PATTERN = r"[^a-zA-Z0-9_]"
NUM_BUCKETS = 10000

# English and platform stop words (155 words): the apostrophe-free words of
# Spark's default English list without cannot, could, ought and would, plus
# contraction stems and the platform words fav and rt. Matched ignoring case.
STOP_WORDS = tuple(
    """
    a about above after again against ain all am an and any are aren as at be
    because been before being below between both but by can couldn d did didn
    do does doesn doing don down during each fav few for from further had hadn
    has hasn have haven having he her here hers herself him himself his how i
    if in into is isn it its itself just ll m ma me mightn more most mustn my
    myself needn no nor not now o of off on once only or other our ours
    ourselves out over own re rt s same shan she should shouldn so some such t
    than that the their theirs them themselves then there these they this those
    through to too under until up ve very was wasn we were weren what when
    where which while who whom why will with won wouldn y you your yours
    yourself yourselves
    """.split()
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case word tokens; null text gives an empty array."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.array_remove(F.split(lowered, TOKEN_SPLIT_PATTERN), "")


def remove_stop_words(tokens: Column | str, stop_words=STOP_WORDS, lower_case: bool = False) -> Column:
    """Tokens minus stop words (ignoring case), keeping order and repeats.

    The literal IN list is turned into a hash-set lookup by the optimizer.
    Pass ``lower_case=True`` for tokens known to be lower-case already (as
    :func:`tokenize` makes them), which skips folding each token."""
    words = [F.lit(w.lower()) for w in stop_words]
    if lower_case:
        return F.filter(_col(tokens), lambda t: ~t.isin(*words))
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(*words))


def term_counts(tokens: Column | str) -> Column:
    """Per-row distinct terms with their counts, as array<struct<term, term_count>>,
    in the order of the terms. Equal terms are counted as runs of the sorted
    tokens, so long rows cost little more than their sorting."""

    def of_sorted(terms: Column) -> Column:
        is_edge = lambda i: (i == 0) | (i == F.size(terms)) | (F.get(terms, i) != F.get(terms, i - 1))
        edges = F.filter(F.sequence(F.lit(0), F.size(terms)), is_edge)
        return F.get(F.transform(F.array(edges), lambda e: runs(terms, e)), F.lit(0))

    def runs(terms: Column, edges: Column) -> Column:
        starts = F.slice(edges, F.lit(1), F.size(edges) - 1)
        count = lambda i, k: (F.get(edges, k + 1) - i).cast("double")
        return F.transform(starts, lambda i, k: F.struct(F.get(terms, i).alias("term"), count(i, k).alias("term_count")))

    # Bound to a variable, the sorted tokens are computed once per row.
    return F.get(F.transform(F.array(F.array_sort(_col(tokens))), of_sorted), F.lit(0))
