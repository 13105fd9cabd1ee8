"""Small control files, renames and folder checks in whatever file system Spark writes to.

Only names and short texts pass through here; data is read and written by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def open_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path there."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), there


def exists(spark: SparkSession, path: str) -> bool:
    fs, there = open_path(spark, path)
    return fs.exists(there)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names directly in a folder of control files, sorted; none if it doesn't exist."""
    fs, there = open_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(there)) if fs.exists(there) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``; an error if something is there already or the file system refuses."""
    fs, there = open_path(spark, target)
    if fs.exists(there):
        raise FileExistsError(f"{target} exists, {source} stays where it is")
    fs.mkdirs(there.getParent())
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source), there):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the file at ``path``, which appears with its whole text or not at all; an error if it exists."""
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, there = open_path(spark, draft)
    out = fs.create(there)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    try:
        move(spark, draft, path)
    except OSError:
        fs.delete(there, False)
        raise


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a control file."""
    fs, there = open_path(spark, path)
    stream = fs.open(there)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()
