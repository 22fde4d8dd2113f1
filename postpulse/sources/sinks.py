"""Per-shard file sinks.

Output is laid out as one folder per shard, ``<target>/shard=<N>/``. A job
writes every selected shard in a single Spark job into a staging folder inside
the target, then publishes each finished shard by renaming its folder into
place. A rename is atomic on HDFS-like file systems, so a shard folder in the
target is always complete: a rerun after a stop skips published shards
(``resume=True``) and writes only the rest, without duplicating lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGING = "_staging"

# CSV writer options under which any text survives a round trip through
# postpulse.sources.files.read_posts_tsv: tab separator, header, quotes around
# every value, backslash escapes, no trimming, nulls as empty fields.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": "\\",
    "quoteAll": "true",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}


class _FileSystem:
    """Thin access to the Hadoop FileSystem of a path, through the session."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.root = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return self.fs.exists(self.path(*parts))

    def children(self, *parts: str) -> list[str]:
        base = self.path(*parts)
        if not self.fs.exists(base):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(base)]

    def rename(self, src, dst) -> bool:
        return self.fs.rename(src, dst)

    def mkdirs(self, *parts: str) -> None:
        self.fs.mkdirs(self.path(*parts))

    def delete(self, p) -> None:
        self.fs.delete(p, True)


def published_shards(spark: SparkSession, target: str) -> list[int]:
    """Shard numbers whose folders are already published under ``target``."""
    fs = _FileSystem(spark, target)
    out = []
    for name in fs.children():
        if name.startswith("shard="):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def _spread_by_shard(df: DataFrame, files_per_shard: int) -> DataFrame:
    """One partition, and so one task and one file, for each of the
    ``files_per_shard`` files of a shard; rows are dealt to them at random, so
    repeated lines spread too. Only the shard numbers come back to the driver."""
    shards = [r[0] for r in df.select("shard").distinct().collect()]
    if not shards:
        return df
    at = F.array_position(F.array(*[F.coalesce(F.lit(n), F.lit(-1)) for n in shards]), F.coalesce("shard", F.lit(-1))) - 1
    part = at * files_per_shard + (F.floor(F.rand(0) * files_per_shard) if files_per_shard > 1 else 0)
    return df.repartitionById(len(shards) * files_per_shard, part.cast("int"))


def _name_files(fs: _FileSystem, folder: list[str], prefix: str, ext: str) -> None:
    """Names the part files of one shard folder by shard number."""
    shard = int(folder[-1].split("=", 1)[1])
    for i, part in enumerate(sorted(f for f in fs.children(*folder) if f.startswith("part-"))):
        named = f"{prefix}_{shard:02d}{f'_{i}' if i else ''}.{ext}"
        if not fs.rename(fs.path(*folder, part), fs.path(*folder, named)):
            raise OSError(f"could not rename {part} to {named}")


def write_per_shard(
    df: DataFrame,
    target: str,
    fmt: str,
    options: dict[str, str] | None = None,
    resume: bool = False,
    files_per_shard: int | None = 1,
    name: tuple[str, str] | None = None,
) -> list[int]:
    """Write ``df`` (which has a ``shard`` column) as one folder per shard.

    Without ``resume`` an existing target is refused. With ``resume`` shards
    already published are left alone and filtered out before the write. Each
    shard becomes one file, whatever its size, or ``files_per_shard`` files written
    by as many tasks. With None rows are written by the tasks that read them, without a
    shuffle: for rows that come from files by shard already. With ``name`` = (prefix, extension) a file is called
    ``<prefix>_<NN>.<extension>``, and further ones of a shard ``<prefix>_<NN>_<i>``.
    Returns the shards written.
    """
    spark = df.sparkSession
    fs = _FileSystem(spark, target)
    done: list[int] = []
    if fs.exists():
        if not resume:
            raise FileExistsError(f"output folder already exists: {target}")
        done = published_shards(spark, target)
    todo = df.where(~F.col("shard").isin(done)) if done else df
    if files_per_shard is not None:
        todo = _spread_by_shard(todo, files_per_shard)
    run = f"{STAGING}/{uuid.uuid4().hex}"
    stage_path = f"{target.rstrip('/')}/{run}"
    writer = todo.write.mode("errorifexists").partitionBy("shard").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(stage_path)
    written = []
    for folder in fs.children(*run.split("/")):
        if not folder.startswith("shard="):
            continue
        if name:
            _name_files(fs, [*run.split("/"), folder], *name)
        dst = fs.path(folder)
        if fs.fs.exists(dst):
            raise FileExistsError(f"shard already published: {target}/{folder}")
        if not fs.rename(fs.path(*run.split("/"), folder), dst):
            raise OSError(f"could not publish {folder} into {target}")
        written.append(int(folder.split("=", 1)[1]))
    fs.delete(fs.path(*run.split("/")))
    return sorted(written)


def write_posts_tsv(
    posts: DataFrame, target: str, resume: bool = False, files_per_shard: int | None = 1
) -> list[int]:
    """Post text, ID and creation time as tab-separated files with a header,
    one folder and file (``posts_NN.tsv``) per shard. Any text
    survives: tabs, line feeds, CRLF, quotes, backslashes and outer spaces."""
    df = posts.select("shard", "full_text", "id_str", "created_at")
    return write_per_shard(df, target, "csv", TSV_OPTIONS, resume, files_per_shard, ("posts", "tsv"))


def write_id_text(
    ids: DataFrame, target: str, resume: bool = False, files_per_shard: int = 1
) -> list[int]:
    """One string column ``value`` as text lines, one folder and file
    (``ids_NN.txt``) per shard."""
    df = ids.select("shard", "value")
    return write_per_shard(df, target, "text", None, resume, files_per_shard, ("ids", "txt"))


def append_id_text(ids: DataFrame, target: str, files_per_shard: int = 1) -> None:
    """Append ``value`` lines to the per-shard text output under ``target``,
    keeping what is already there (appending twice doubles every line)."""
    df = _spread_by_shard(ids.select("shard", "value"), files_per_shard)
    df.write.mode("append").partitionBy("shard").text(target)
