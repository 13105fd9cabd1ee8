"""Text staging tables: every column stored as text, rows appended.

Staging keeps deliveries exactly as they were parsed, before any typing.
The target is either a relational table reached over JDBC (created with
text columns when absent; JDBC appends commit per partition, so a retried
task can append its rows twice) or a Parquet folder in the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_text(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Project ``{staging_name: source_column}`` with every value cast to text."""
    return df.select(*[F.col(src).cast("string").alias(name) for name, src in columns.items()])


def stage_as_text(df: DataFrame, columns: dict[str, str], target: str, url: str | None = None,
                  width: int | None = 255, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` as text to a staging table.

    With ``url``, ``target`` is a JDBC table name; when it does not exist it is
    created with ``VARCHAR(width)`` columns (or the driver's default text type
    when ``width`` is None).  Without ``url``, ``target`` is a Parquet folder.
    """
    text = as_text(df, columns)
    if url is None:
        text.write.mode("append").parquet(target)
        return
    writer = text.write.format("jdbc").option("url", url).option("dbtable", target).mode("append")
    if width:
        writer = writer.option("createTableColumnTypes",
                               ", ".join(f"{name} VARCHAR({int(width)})" for name in columns))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark, url: str, table: str, partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole relational table, split into parallel slices on ``partition_column``.

    Bounds only decide the slice boundaries: rows outside them, and rows
    whose slicing column is NULL, land in the first or last slice.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions or 1))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
