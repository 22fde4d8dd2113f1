"""Shared working folders for jobs that write files, models or checkpoints.

Everything lives under the cluster's shared checkpoint folder, read from the
session (``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``), so
it survives the loss of any executor. Only a ``local[...]`` session without that
setting uses a temporary folder, on the one machine that it runs on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT = "postpulse"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when
    only the setting is present. A ``local[...]`` session, whose one machine is
    the whole cluster, gets a fresh folder on that machine when neither is set;
    any other master must name a shared folder."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf and sc.master.startswith("local"):
            conf = tempfile.mkdtemp(prefix="postpulse-checkpoints-")
        if not conf:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...)")
        sc.setCheckpointDir(conf)
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root; ``fresh`` adds a unique
    run suffix so concurrent or repeated runs never collide."""
    names = list(parts) + ([uuid.uuid4().hex] if fresh else [])
    return "/".join([checkpoint_root(spark), ROOT, *names])
