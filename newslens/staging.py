"""Where jobs write intermediate tables.

Staged tables and streaming state live under the shared folder the cluster
names as its checkpoint directory (``spark.checkpoint.dir``), so every
executor can read them and they survive the loss of any one machine. On a
cluster the setting is required. Only a local-mode session (one machine,
where every path is shared) falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    Raises on a cluster when none is configured; a local-mode session gets a
    fresh temporary folder instead.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint directory is configured: set spark.checkpoint.dir "
                "to a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="newslens-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared directory."""
    return f"{shared_dir(spark)}/newslens/{name}-{uuid.uuid4().hex[:12]}"
