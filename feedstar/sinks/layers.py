"""Writers for the bronze, silver and gold layers.

Every writer replaces its target completely (static overwrite), so a rerun
on the same input gives the same folder.  Partitioned writes first apply a
``rebalance`` hint on the partition columns: adaptive execution then sizes
the write tasks evenly, so a hot partition value is split over several
tasks instead of one, and small partitions are not spread into many tiny
files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

#: Stands for an empty text in folder names, where Spark cannot tell it from NULL.
EMPTY_TEXT = "\u0001"


def save_layer(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
               max_records: int | None = None, format: str = "parquet",
               mode: str = "overwrite", options: dict[str, str] | None = None) -> StructType:
    """Write ``df`` to ``path`` as :func:`write_layer` does, without counting its rows; returns the schema as stored."""
    out = df
    if partition_by:
        texts = [c for c in partition_by if df.schema[c].dataType.simpleString() == "string"]
        out = out.withColumns({c: F.when(F.col(c) == "", EMPTY_TEXT).otherwise(F.col(c)) for c in texts})
        out = out.hint("rebalance", *partition_by)
    writer = out.write.format(format).mode(mode)
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    if format == "delta":
        writer = writer.option("overwriteSchema", "true")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return out.schema


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                max_records: int | None = None, format: str = "parquet",
                mode: str = "overwrite", options: dict[str, str] | None = None) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    ``partition_by`` gives one folder per value combination (NULL values go
    to Spark's default-partition folder and read back as NULL, and empty
    texts come back if :func:`read_layer` is told the columns);
    ``max_records`` caps the rows of every data file.  The row count is
    read back from the written files; for Parquet that touches only the
    file footers.
    """
    schema = save_layer(df, path, partition_by, max_records, format, mode, options)
    rows = spark_count(df.sparkSession, path, format, schema if mode == "overwrite" else None)
    log.info("wrote %d rows to %s", rows, path)
    return rows


def spark_count(spark, path: str, format: str = "parquet", schema=None) -> int:
    """Rows stored at ``path``; for Parquet a known ``schema`` saves looking into the files for it."""
    reader = spark.read.format(format)
    if schema is not None and format == "parquet":
        reader = reader.schema(schema)
    return int(reader.load(path).count())


def write_by_month(df: DataFrame, path: str, date_col: str, max_records: int | None = 50_000,
                   format: str = "parquet") -> int:
    """Derive ``ano`` and ``mes`` from ``date_col`` and partition the layer by both."""
    with_parts = df.withColumns({"ano": F.year(date_col), "mes": F.month(date_col)})
    return write_layer(with_parts, path, partition_by=["ano", "mes"], max_records=max_records, format=format)


def write_snapshot(df: DataFrame, path: str, format: str = "parquet",
                   partition_by: Sequence[str] | None = None, max_records: int | None = None) -> int:
    """Replace both the rows and the schema stored at ``path``.

    The table format is passed through by name; for a transactional format
    such as Delta the schema replacement is requested explicitly.  A plain
    Parquet overwrite replaces the folder but is not atomic for concurrent
    readers.
    """
    return write_layer(df, path, partition_by=partition_by, max_records=max_records, format=format)


def read_layer(spark, path: str, format: str = "parquet", schema=None, text_partitions: Sequence[str] = ()) -> DataFrame:
    """Read a layer back, restoring partition columns from folder names; ``text_partitions`` may hold empty texts."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in text_partitions})
