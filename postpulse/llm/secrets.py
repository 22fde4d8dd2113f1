"""Finds secrets in texts: by their form, and by tests of randomness.

Key assignments, access keys and long hexadecimal strings are found by pattern.
Other long strings are taken for secrets if they look random: the encoding is
inferred from the characters used, and the characters are tested for uniformity
(chi-squared), for the number of runs above and below the middle of the alphabet, for
likeness to names and paths (long runs of capitals, small letters and digits, and many letters that
are common in words), and for correlation of neighbours. Strings for which randomness is rejected are
dropped; the limit is set per class of length by the Benjamini-Hochberg rule, so
that among the strings dropped few are random, whatever their length.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from math import pi
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.common import documents, same_document, text_key, written

#: Kind: (pattern, group whose length counts, least length), in the order in which spans of one start are listed.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = (r"[A-Za-z0-9+/_-]{20,}", 0, 20)

#: Name: (alphabet in code order, pattern that its strings match). The first that fits
#: is taken; the last fits every string that ``RANDOM`` finds.
ENCODINGS = {
    "decimal": (digits, r"^[0-9]+$"),
    "hex": (digits + "abcdef", r"^[0-9a-f]+$"),
    "upper hex": (digits + "ABCDEF", r"^[0-9A-F]+$"),
    "base32": (ascii_uppercase + "234567", r"^[A-Z2-7]+$"),
    "lower base32": (ascii_lowercase + "234567", r"^[a-z2-7]+$"),
    "base36": (digits + ascii_uppercase, r"^[A-Z0-9]+$"),
    "lower base36": (digits + ascii_lowercase, r"^[a-z0-9]+$"),
    "letters": (ascii_uppercase + ascii_lowercase, r"^[A-Za-z]+$"),
    "base64": (ascii_uppercase + ascii_lowercase + digits + "+/", r"^[A-Za-z0-9+/]+$"),
    "base64url": (ascii_uppercase + ascii_lowercase + digits + "-_", r"^[A-Za-z0-9_-]+$"),
    "any": (ascii_uppercase + ascii_lowercase + digits + "+/-_", r""),
}

#: Hexadecimal groups, as in a UUID. The dashes are no part of what is tested.
GROUPED = r"^(?:[0-9a-f]{4,}(?:-[0-9a-f]{4,})+|[0-9A-F]{4,}(?:-[0-9A-F]{4,})+)$"


#: For ``translate``: a character, and the one that stands for its class.
CLASSES = (ascii_uppercase + ascii_lowercase + digits, "A" * 26 + "a" * 26 + "0" * 10)


#: Letters that make up two thirds of most European texts, and a third of a random string.
COMMON = "etaoinsr"


def _same_class(alphabet: str) -> float:
    """How likely two random characters of ``alphabet`` are of one class."""
    sizes = Counter(alphabet.translate(str.maketrans(*CLASSES))).values()
    return sum(size * size for size in sizes) / len(alphabet) ** 2


def pattern_spans(docs: DataFrame, patterns: dict[str, tuple[str, int, int]]) -> DataFrame:
    """Leftmost non-overlapping matches of each pattern: ``doc_id``,
    ``text_key``, ``rank`` (of the kind), ``kind``, ``start``, ``end`` (code
    points, end exclusive) and ``found``, the matched text. Matches whose group
    is too short are dropped after matching. Equal rows count once."""
    text = F.col("text")
    parts = [
        F.struct(
            F.lit(i).alias("rank"),
            F.lit(kind).alias("kind"),
            F.arrays_zip(
                F.split(text, pattern, -1).alias("before"),
                F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"),
            ).alias("matches"),
            F.lit(least).alias("least"),
        )
        for i, (kind, (pattern, group, least)) in enumerate(patterns.items())
    ]
    hit = reduce(Column.__or__, [text.rlike(pattern) for pattern, _, _ in patterns.values()])
    so_far = Window.partitionBy("doc_id", "text_key", "rank").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return (
        docs.where(hit)
        .select("doc_id", text_key("text").alias("text_key"), F.inline(F.array(*parts)))
        .select("doc_id", "text_key", "rank", "kind", "least", F.posexplode("matches").alias("n", "m"))
        .where(F.col("m.found").isNotNull())
        .select("doc_id", "text_key", "rank", "kind", "least", "n", "m.found", F.char_length("m.before").alias("before"), F.char_length("m.counted").alias("counted"))
        .distinct()
        .withColumn("end", F.sum(F.col("before") + F.char_length("found")).over(so_far))
        .where(F.col("counted") >= F.col("least"))
        .select("doc_id", "text_key", "rank", "kind", (F.col("end") - F.char_length("found")).alias("start"), "end", "found")
    )


def _tail(z: Column) -> Column:
    """The share of the normal distribution above ``z`` >= 0, by Sampford's close
    upper bound."""
    density = F.exp(-z * z / 2) / (2 * pi) ** 0.5
    return F.least(F.lit(0.5), 4 * density / (3 * z + F.sqrt(z * z + 8)))


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` with an inferred encoding, plus ``p``: how likely a random
    string of that encoding does worse in the worst of the four tests, times
    four."""
    token, n = F.col("token"), F.char_length("token").cast("double")
    fits = [
        F.when(token.rlike(pattern), F.struct(F.lit(alphabet).alias("alphabet"), F.lit(_same_class(alphabet)).alias("same"), F.lit(sum(c in COMMON for c in alphabet.lower()) / len(alphabet)).alias("common")))
        for alphabet, pattern in ENCODINGS.values()
    ]
    k = F.char_length("alphabet").cast("double")
    df = k - 1
    # One pass over the string for each letter, so long strings take linear time.
    squares = F.aggregate(
        F.split("alphabet", ""), F.lit(0.0), lambda s, c: s + F.pow(n - F.char_length(F.replace(token, c)), F.lit(2.0))
    )
    chi = F.pow((squares * k / n - n) / df, F.lit(1 / 3))
    codes = F.transform(F.split(token, ""), lambda c: (F.call_function("instr", F.col("alphabet"), c) - 1 - df / 2))
    x, at = F.col("codes"), F.sequence(F.lit(1), F.size("codes") - 1)
    high = F.size(F.filter(x, lambda v: v > 0)).cast("double")
    both = 2 * high * (n - high)
    runs = 1 + F.size(F.filter(at, lambda i: (F.get(x, i) > 0) != (F.get(x, i - 1) > 0)))
    runs_sd = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
    products = F.aggregate(at, F.lit(0.0), lambda s, i: s + F.get(x, i) * F.get(x, i - 1))
    variance = (k * k - 1) / 12
    same = F.size(F.filter(at, lambda i: F.get("classes", i) == F.get("classes", i - 1)))
    common = n - F.char_length(F.translate("token", COMMON + COMMON.upper(), ""))
    # How far a count lies above its mean. An alphabet in which it cannot vary says nothing.
    above = lambda count, size, share: (count - size * share) / F.sqrt(F.greatest(size * share * (1 - share), F.lit(1e-9)))
    return (
        tokens.withColumn("token", F.when(F.col("found").rlike(GROUPED), F.replace("found", F.lit("-"))).otherwise(F.col("found")))
        .withColumn("encoding", F.coalesce(*fits))
        .select("*", "encoding.*")
        .withColumn("classes", F.split(F.translate("token", *CLASSES), ""))
        .withColumn("codes", codes)
        .withColumn("uniform_z", (chi - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))
        .withColumn("runs_z", F.abs(runs - both / n - 1) / runs_sd)
        .withColumn("serial_z", F.abs(products / variance / F.sqrt(n - 1)))
        .withColumn("name_z", (above(same, n - 1, F.col("same")) + above(common, n, F.col("common"))) / 2**0.5)
        .withColumn("one_sided", _tail(F.greatest("uniform_z", "name_z", F.lit(0.0))))
        .withColumn("p", F.least(F.lit(1.0), 4 * F.least("one_sided", 2 * _tail(F.col("runs_z")), 2 * _tail(F.col("serial_z")))))
        .drop("token", "codes", "encoding", "alphabet", "same", "common", "classes", "uniform_z", "runs_z", "serial_z", "name_z", "one_sided")
    )


def random_spans(tokens: DataFrame, q: float = 0.05) -> DataFrame:
    """Those of ``tokens`` that pass for random. Within each class of length (a
    doubling each) randomness is rejected by the Benjamini-Hochberg rule at
    level ``q``, over p-values rounded up to half powers of two, so only their
    histogram is sorted."""
    scored = written(
        randomness(tokens)
        .withColumn("length_class", F.floor(F.log2(F.char_length("found"))))
        .withColumn("step", F.floor(-2 * F.log2(F.greatest("p", F.lit(1e-60))))),
        "strings",
    )
    smaller = Window.partitionBy("length_class").orderBy(F.desc("step"))
    limits = (
        scored.groupBy("length_class", "step")
        .agg(F.count("*").alias("n"))
        .withColumn("rejected", F.sum("n").over(smaller))
        .withColumn("all", F.sum("n").over(Window.partitionBy("length_class")))
        .where(F.pow(F.lit(2.0), -F.col("step") / 2) <= q * F.col("rejected") / F.col("all"))
        .groupBy("length_class")
        .agg(F.min("step").alias("limit"))
    )
    return scored.join(F.broadcast(limits), "length_class", "left").where(F.col("limit").isNull() | (F.col("step") < F.col("limit")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    ``n_assign``, ``n_access`` and ``n_hex`` count the spans found by pattern,
    ``base_sha256`` is the digest of their list and ``spans`` the list of all
    spans, those found by randomness too, as kind:start:end by start. A null or
    empty text has none; an empty table gives an empty result.
    """
    found = written(pattern_spans(docs, BASE | {"random": RANDOM}), "spans")
    base = found.where(F.col("kind") != "random").drop("found")
    spans = base.unionByName(random_spans(found.where(F.col("kind") == "random")).select(*base.columns))
    written_out = lambda keep: F.array_join(
        F.transform(F.filter(F.col("all"), keep), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    by_doc = (
        spans.groupBy("doc_id", "text_key")
        .agg(
            *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE],
            F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("all"),
        )
        .select("*", written_out(lambda s: s["kind"] != "random").alias("base"), written_out(lambda s: F.lit(True)).alias("spans"))
    )
    every = docs.select("doc_id", text_key("text").alias("text_key"))
    return every.join(by_doc, same_document(every, by_doc), "left").select(
        every["doc_id"],
        *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(documents(spark, data_dir))
