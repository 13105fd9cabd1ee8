"""Layer writes exercised on the raw tables: overwrite, partitioning, file caps, snapshots.

Each job writes into a fresh folder under the session's checkpoint root and
returns what reading that folder back gives, so the result shows what a
downstream reader of the layer would see.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.lines import repeated_lines
from ..sinks.layers import read_layer, save_layer, write_by_month, write_layer, write_snapshot
from ..sources.tables import read_table
from ..workspace import scratch_path
from . import sql_text as S
from .isolation import clean_isolation, municipality_dimension_from

FEED_TABLES = ["isolation_feed", "capacity_feed", "case_records"]
FILE_ROW_CAP = 50_000
SNAPSHOT_DATE = _dt.date(2022, 2, 11)  # date stamped on the replacing snapshot


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A repeatable first page: the first ``n`` feed rows by file name and line number.

    A top-k, planned as a distributed take-ordered (each task keeps its own
    first ``n``); both copies of a repeated line may appear.
    """
    feed = read_table(spark, tables_dir, "isolation_feed")
    return feed.orderBy("nm_arquivo", "nr_linha").limit(n)


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines loaded more than once, per raw feed table."""
    parts = [repeated_lines(read_table(spark, tables_dir, t).select("nm_arquivo", "nr_linha"), t) for t in FEED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written by year and month of the reading date; rows per partition read back."""
    silver = clean_isolation(read_table(spark, tables_dir, "isolation_feed"))
    path = scratch_path(spark, "silver-by-month")
    write_by_month(silver.drop("ano", "mes"), path, "dt_pesquisa", max_records=FILE_ROW_CAP)
    back = read_layer(spark, path)
    return back.groupBy("ano", "mes").agg(F.count(F.lit(1)).alias("qt_linhas"))


def partition_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze written with one folder per municipality name; rows per name read back.

    The read passes the schema, so names come back as text exactly as
    written (no type inference on folder values); a NULL name is stored in
    Spark's default partition and reads back as NULL.
    """
    feed = read_table(spark, tables_dir, "isolation_feed")
    path = scratch_path(spark, "bronze-by-municipality")
    save_layer(feed, path, partition_by=["ds_municipio"])
    schema = T.StructType([f for f in feed.schema.fields if f.name != "ds_municipio"]
                          + [T.StructField("ds_municipio", T.StringType())])
    back = read_layer(spark, path, schema=schema, text_partitions=["ds_municipio"])
    return back.groupBy("ds_municipio").agg(F.count(F.lit(1)).alias("qt_linhas"))


def capped_file_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written with at most 50,000 rows per file; rows read back and a cap check.

    The check counts rows per data file from the file-path metadata of the
    read, so it covers every file actually written.
    """
    silver = clean_isolation(read_table(spark, tables_dir, "isolation_feed"))
    path = scratch_path(spark, "silver-capped")
    write_by_month(silver.drop("ano", "mes"), path, "dt_pesquisa", max_records=FILE_ROW_CAP)
    per_file = read_layer(spark, path).groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_file.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("qt_linhas"),
                        F.coalesce(F.max("n") <= FILE_ROW_CAP, F.lit(True)).alias("dentro_do_limite"))


def parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest report written, then overwritten by all rows; what reading it back gives."""
    feed = read_table(spark, tables_dir, "capacity_feed").select(
        "nm_arquivo", "nr_linha", "nm_laboratorio", "vl_capacidade_nominal", "ts_recebimento")
    earliest = feed.select(F.min("ts_recebimento")).scalar()
    path = scratch_path(spark, "capacity-layer")
    cols = ["nm_arquivo", "nr_linha", "nm_laboratorio", "vl_capacidade_nominal"]
    write_layer(feed.where(F.col("ts_recebimento") == earliest).select(*cols), path)
    write_layer(feed.select(*cols), path)
    return read_layer(spark, path).select(*cols)


def snapshot_replace(spark: SparkSession, tables_dir: str, snapshot_date: _dt.date = SNAPSHOT_DATE,
                     format: str = "parquet") -> DataFrame:
    """The dimension written, then replaced by a snapshot with other columns; the second read back."""
    dim = municipality_dimension_from(clean_isolation(read_table(spark, tables_dir, "isolation_feed")))
    path = scratch_path(spark, "dimension-snapshot")
    write_snapshot(dim, path, format=format)
    second = dim.select("cd_municipio_ibge", "ds_municipio", "ds_uf", "sk_municipio",
                        F.lit(snapshot_date).alias("dt_snapshot"))
    write_snapshot(second, path, format=format)
    return read_layer(spark, path, format=format)


# --- reference SQL (DuckDB, raw tables as views) --------------------------

PREVIEW_ROWS_SQL = "SELECT * FROM isolation_feed ORDER BY nm_arquivo, nr_linha LIMIT 10"

DUPLICATE_LINE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, nm_arquivo, nr_linha, count(*) AS qt_ocorrencias FROM {t} "
    f"GROUP BY nm_arquivo, nr_linha HAVING count(*) > 1" for t in FEED_TABLES)

PARTITION_BY_MONTH_SQL = (
    f"SELECT ano, mes, count(*) AS qt_linhas FROM ({S.isolation_silver()}) GROUP BY ano, mes")

PARTITION_BY_MUNICIPALITY_SQL = (
    "SELECT ds_municipio, count(*) AS qt_linhas FROM isolation_feed GROUP BY ds_municipio")

CAPPED_FILE_WRITE_SQL = "SELECT count(*) AS qt_linhas, true AS dentro_do_limite FROM isolation_feed"

PARQUET_OVERWRITE_SQL = "SELECT nm_arquivo, nr_linha, nm_laboratorio, vl_capacidade_nominal FROM capacity_feed"

SNAPSHOT_REPLACE_SQL = (
    f"SELECT cd_municipio_ibge, ds_municipio, ds_uf, sk_municipio, DATE '{SNAPSHOT_DATE.isoformat()}' AS dt_snapshot "
    f"FROM ({S.municipality_dimension()})")
