"""Readers for the raw sharded input files.

Every input file is one numbered shard (``scores_07.csv``, ``ids_07.txt``,
``posts_07.jsonl``, ...). Readers take any Hadoop-compatible paths (files,
folders or globs), declare their schema so no inference pass runs, and add the
shard number taken from each file's name (or from a ``shard=N`` folder written
by the sinks of :mod:`postpulse.sources.sinks`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORE_SCHEMA = T.StructType(
    [T.StructField("tweet_id", T.StringType()), T.StructField("sentiment", T.FloatType())]
)
POST_FIELDS = ("full_text", "id_str", "created_at")
# Every field of a fetched post as stored in JSON Lines files.
FETCHED_POST_SCHEMA = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "author",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("followers_count", T.IntegerType()),
                    T.StructField("verified", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("retweeted_status_id_str", T.StringType()),
        T.StructField("in_reply_to_status_id_str", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
# Timestamps in JSON Lines files, with microseconds and a zone offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
POST_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in POST_FIELDS])

# The shard number of a file: a 'shard=N' folder, else the last digit run in
# the file name before its extension.
_SHARD_IN_PATH = r"(?:shard=([0-9]+)/[^/]*|([0-9]+)(?:\.[A-Za-z0-9]+)?(?:\.gz)?)$"


def shard_of_path(path: Column) -> Column:
    folder = F.regexp_extract(path, _SHARD_IN_PATH, 1)
    name = F.regexp_extract(path, _SHARD_IN_PATH, 2)
    return F.when(folder != "", folder).otherwise(name).try_cast("int")


def shard_files(spark: SparkSession, folder: str, prefix: str, ext: str, first: int, last: int) -> list[str]:
    """Paths of the files ``<prefix>_<NN>.<ext>`` for shards first..last in
    ``folder`` (NN zero-padded to two digits), or of the same files gzipped
    (``.gz`` after the name), for one multi-path read. A missing shard is an error naming it; ``last < first`` gives no paths."""
    from postpulse.sources.sinks import _FileSystem

    if last < first:
        return []
    fs = _FileSystem(spark, folder)
    present = set(fs.children())
    names = [f"{prefix}_{n:02d}.{ext}" for n in range(first, last + 1)]
    names = [f"{name}.gz" if name not in present and f"{name}.gz" in present else name for name in names]
    missing = [n for n, name in zip(range(first, last + 1), names) if name not in present]
    if missing:
        raise FileNotFoundError(f"{prefix}: shard file(s) missing for shard(s) {', '.join(map(str, missing))}")
    return [f"{folder.rstrip('/')}/{name}" for name in names]


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _with_shard(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(shard_of_path(F.col("_metadata.file_path")).alias("shard"), *columns)


def read_scores_csv(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = "\n") -> DataFrame:
    """Headerless comma-separated score files, parsed permissively under the
    declared schema: a non-numeric score is null, extra fields are ignored,
    missing ones are null, blank lines are skipped and a stray header is an
    ordinary row. Columns: tweet_id, sentiment, shard.

    Records end at a line feed only (``line_sep``), so a carriage return inside
    a quoted ID survives and files stay splittable across tasks; pass
    ``line_sep=None`` to let CR, LF and CRLF all end a record."""
    reader = (
        spark.read.schema(SCORE_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("header", False)
        .option("recursiveFileLookup", True)
    )
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    df = reader.csv(_paths(paths))
    out = _with_shard(df, ["tweet_id", "sentiment"])
    return out.select("tweet_id", "sentiment", "shard")


def read_posts_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Tab-separated post files with a header line and quoted multi-line
    records. Fields are assigned by position to full_text, id_str, created_at,
    whatever the header says. Multi-line files cannot be split, so parallelism
    comes from the number of files. Columns: shard, full_text, id_str, created_at."""
    df = (
        spark.read.schema(POST_SCHEMA)
        .option("header", True)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", "\\")
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .csv(_paths(paths))
    )
    return _with_shard(df, POST_FIELDS)


def parse_posts(lines: DataFrame, schema: T.StructType = POST_SCHEMA) -> DataFrame:
    """Text ``lines`` (value, and _metadata of their file) as posts.

    A value that does not fit its field is null and leaves the other fields as
    they are. Columns: shard, the schema's fields, ``_corrupt_record`` (the text
    of a line that is not a JSON object, else null) and ``_file``. Blank lines
    are skipped. Works on batch and streaming tables alike."""
    fields = [f for f in schema.fields if f.name != "shard"]
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt_record",
        "timestampFormat": JSON_TIMESTAMP_FORMAT,
    }
    parse_schema = T.StructType([*fields, T.StructField("_corrupt_record", T.StringType())])
    # The parser flags lines with a misfit value as well; only those are looked at again.
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("value")).startswith("OBJECT"), F.lit(False))
    bad = F.col("r._corrupt_record").isNotNull() & ~is_object
    return (
        lines.where(F.length(F.trim(F.col("value"))) > 0)
        .select(
            shard_of_path(F.col("_metadata.file_path")).alias("shard"),
            F.col("_metadata.file_path").alias("_file"),
            "value",
            F.from_json(F.col("value"), parse_schema, options).alias("r"),
        )
        .select(
            "shard",
            *[F.col(f"r.{f.name}").alias(f.name) for f in fields],
            F.when(bad, F.col("value")).alias("_corrupt_record"),
            "_file",
        )
    )


def read_posts_jsonl(
    spark: SparkSession,
    paths: str | Sequence[str],
    keep_malformed: bool = False,
    schema: T.StructType = POST_SCHEMA,
) -> DataFrame:
    """JSON Lines post files under a declared schema (by default the three
    fields full_text, id_str, created_at), read as :func:`parse_posts` says;
    every other field is skipped by the parser and a missing field is null.

    Lines that are not JSON objects are left out unless ``keep_malformed``; then
    split them off with :func:`malformed_lines`.
    Columns: shard, the schema's fields."""
    parsed = parse_posts(spark.read.option("recursiveFileLookup", True).text(_paths(paths)), schema)
    return parsed if keep_malformed else good_posts(parsed)


def good_posts(parsed: DataFrame) -> DataFrame:
    """The posts among the lines of :func:`parse_posts`."""
    return parsed.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record", "_file")


def malformed_lines(df: DataFrame) -> DataFrame:
    """The lines set aside by ``read_posts_jsonl(keep_malformed=True)``:
    shard, file, line. The others are :func:`good_posts`."""
    return df.where(F.col("_corrupt_record").isNotNull()).select(
        "shard", F.col("_file").alias("file"), F.col("_corrupt_record").alias("line")
    )


def read_id_text(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """ID-list text files: one row per line (LF, CRLF or a lone CR end a line,
    or only ``line_sep`` if given), blank lines included as ''. Columns: value, shard."""
    df = spark.read.option("recursiveFileLookup", True).text(_paths(paths), lineSep=line_sep)
    return _with_shard(df, ["value"]).select("value", "shard")
