"""Shared folders for materialised intermediate results.

Jobs that must cut lineage (surrogate keys, iterative graph jobs) or that
write layers as a side effect need a folder every executor can reach.  On a
cluster that is the folder named by ``spark.checkpoint.dir``; this module
reads it from the session and only creates a private one in local mode,
where the driver and the executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Folders given out by this process.
_given: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first in local mode if absent."""
    sc = spark.sparkContext
    # Spark names a local folder by its address; callers also write there with plain paths.
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() or "").removeprefix("file:")
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="feedstar-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    _given.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`scratch_path` gave out in this process and that no later step reads; an error for any other."""
    _given.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
