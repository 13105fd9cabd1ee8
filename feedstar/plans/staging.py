"""Staging the downloaded deliveries as text tables.

Recent downloads are picked by modification time, archives are read in
place, and the isolation CSV files they hold (plain or inside ZIPs, in any
folder) are parsed into text rows with their origin; capacity workbooks
are reduced to their laboratory rows.  Both are appended to text staging
tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.staging import stage_as_text
from ..sources.archives import archive_text_lines, parse_delimited_lines
from ..sources.files import list_files, number_lines, read_files, text_splits
from ..sources.tables import read_table
from ..streaming.ingest import folder_exists, watch_folder
from ..workspace import scratch_path
from .downloads import ISOLATION_FIELDS, recent, with_suffix, workbook_rows

ISOLATION_STAGING = {"ds_municipio": "ds_municipio", "cd_municipio_ibge": "cd_municipio_ibge",
                     "populacao_estimada_2020": "populacao_estimada_2020", "ds_uf": "ds_uf", "data": "data",
                     "media_indice_isolamento": "media_indice_isolamento"}
CAPACITY_STAGING = {"Laboratorio": "laboratorio", "Capacidade_Nominal": "capacidade_nominal"}
STAGED_COLUMNS = ["source_path", "member_path", "line_no", *ISOLATION_FIELDS]


def parse_plain_files(splits: DataFrame) -> DataFrame:
    """Text rows of plain CSV files, given as :func:`feedstar.sources.files.text_splits`."""
    return parse_delimited_lines(number_lines(splits), ISOLATION_FIELDS).select(
        F.col("path").alias("source_path"), F.lit(None).cast("string").alias("member_path"), "line_no", *ISOLATION_FIELDS)


def parse_archives(files: DataFrame) -> DataFrame:
    """Text rows of the ``.csv`` members of the ``.zip`` files in ``files``."""
    lines = archive_text_lines(with_suffix(files, ".zip").select("path", "content"))
    return parse_delimited_lines(lines, ISOLATION_FIELDS).select(F.col("archive").alias("source_path"), "member_path", "line_no", *ISOLATION_FIELDS)


def stage_deliveries(spark: SparkSession, folder: str, staging: str, as_of: _dt.datetime | F.Column | None = None,
                     seconds: int = 600) -> DataFrame:
    """Stage the recent deliveries of a download folder; returns the staged isolation rows.

    Files are selected when modified strictly after ``as_of - seconds``
    (default moment: the folder's latest modification time, empty files
    included).  Empty files give no rows.
    """
    files = read_files(spark, folder)
    moment = as_of if as_of is not None else list_files(spark, folder).select(F.max("modification_time")).scalar()
    picked = recent(files, moment, seconds)
    plain = text_splits(spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder))
    rows = parse_plain_files(recent(plain, moment, seconds)).unionByName(parse_archives(picked))
    stage_as_text(rows, ISOLATION_STAGING, f"{staging}/RAW_INDICE_ISOLAMENTO")
    stage_as_text(workbook_rows(picked.select("path", "content")), CAPACITY_STAGING,
                  f"{staging}/RAW_CAPACIDADE_TESTAGEM")
    return rows


def watch_deliveries(spark: SparkSession, folder: str, staging: str, checkpoint: str) -> DataFrame:
    """Stage the isolation rows of the files that appeared in ``folder`` since the last run; returns all rows staged so far."""
    watch_folder(spark, folder, f"{staging}/kind=csv", f"{checkpoint}/csv", parse_plain_files, suffix=".csv", as_text=True)
    watch_folder(spark, folder, f"{staging}/kind=zip", f"{checkpoint}/zip", parse_archives, suffix=".zip")
    schema = ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in STAGED_COLUMNS)
    if not folder_exists(spark, staging):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(staging).select(*STAGED_COLUMNS)


def capacity_workbook_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laboratory rows of every capacity workbook download, staged as text and returned."""
    rows = workbook_rows(read_table(spark, tables_dir, "downloads").select("path", "content"))
    staging = scratch_path(spark, "staging")
    stage_as_text(rows, CAPACITY_STAGING, f"{staging}/RAW_CAPACIDADE_TESTAGEM")
    return rows
