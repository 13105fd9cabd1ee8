"""The download folder's isolation files, carried through staging into the isolation star.

A load stages the files that no earlier load has staged, plain or packed, and
builds the star anew from all staged lines.  A file is known by its path, length
and modification time, so a folder without new files is left at that without
reading any contents, and a load that stopped is completed by the next run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import date_from_arrival, percent_to_int
from ..sinks.catalog import ensure_database, parquet_at, register_view
from ..sinks.journal import Facts, LoadJournal
from ..sinks.layers import read_layer, write_layer
from ..sinks.versions import current_version, read_version
from ..sources.archives import archive_states, archive_text_lines, parse_delimited_lines, plain_text_lines
from ..sources.tables import read_table
from ..workspace import scratch_path
from .downloads import ISOLATION_FIELDS, with_suffix
from .isolation import FACT_COLUMNS, municipality_dimension_from
from .pipelines import LoadReport, publish_star

log = logging.getLogger(__name__)

DOWNLOADS_DATABASE = "LH_Gold_Downloads"
FACT = "pct_indice_isolamento int, dt_pesquisa date, ano int, mes int, sk_municipio bigint, sk_isolamento bigint"
IDENTITY = ["path", "length", "modification_time"]


def plain_integer(text: str) -> Column:
    """A 32-bit integer written with digits and at most a minus sign; NULL for any other text."""
    return F.when(F.col(text).rlike(r"^-?[0-9]+\z"), F.col(text).try_cast("int"))


def type_staged_readings(staged: DataFrame) -> DataFrame:
    """Typed readings of staged text lines, each dated by the day its file was downloaded (``dt_recebimento``)."""
    dated = staged.withColumn("dt_pesquisa", date_from_arrival("data", F.to_date("dt_recebimento")))
    return dated.select(
        plain_integer("cd_municipio_ibge").alias("cd_municipio_ibge"), plain_integer("populacao_estimada_2020").alias("qtd_populacao_estimada"),
        "ds_uf", "ds_municipio", "dt_pesquisa", percent_to_int("media_indice_isolamento").alias("pct_indice_isolamento"),
        F.year("dt_pesquisa").alias("ano"), F.month("dt_pesquisa").alias("mes"))


def run_downloads(spark: SparkSession, files: DataFrame, lake: str, database: str = DOWNLOADS_DATABASE,
                  progress: Callable[[int, str], None] | None = None) -> LoadReport:
    """Stage the new ``.csv`` and ``.zip`` files among ``files`` and publish the star of all staged lines.

    ``files`` has the columns ``path``, ``length``, ``modification_time`` and
    ``content``, as :func:`feedstar.sources.files.read_files` gives them, and each
    path once.  A file that was replaced since is staged as a further delivery.
    Archives that are damaged anywhere give no lines; they and empty ones are
    listed in the view ``arquivos_para_revisao`` of ``database``.  ``progress`` is
    told each step that is done.
    """
    lake = lake.rstrip("/")
    listed, states, staging = (f"{lake}/staging/{name}" for name in ("arquivos", "situacao_arquivos", "RAW_INDICE_ISOLAMENTO"))
    silver, dim_table, fact_table = f"{lake}/silver/isolamento", f"{lake}/gold/dim_municipio", f"{lake}/gold/fato_isolamento"
    report = LoadReport(paths={"staging": staging})
    files = files.where(F.col("path").endswith(".csv") | F.col("path").endswith(".zip"))

    def claim(load: int, facts: Facts) -> dict | None:
        new = files.select(*IDENTITY)
        if load > 1:
            new = new.join(read_layer(spark, listed).where(F.col("carga") < load), IDENTITY, "left_anti")
        if new.isEmpty():
            return None
        return {"files": write_layer(new, f"{listed}/carga={load}")}

    def claimed(load: int) -> DataFrame:
        """The load's files with their contents; the time bound lets the scan skip older files."""
        new = read_layer(spark, f"{listed}/carga={load}")
        since = new.agg(F.min("modification_time").cast("string")).first()[0]
        bound = F.lit(since).cast(files.schema["modification_time"].dataType)
        return files.where(F.col("modification_time") >= bound).join(new, IDENTITY, "left_semi")

    def check(load: int, facts: Facts) -> dict:
        write_layer(archive_states(with_suffix(claimed(load), ".zip")), f"{states}/carga={load}")
        return {}

    def stage(load: int, facts: Facts) -> dict:
        new = claimed(load)
        readable = read_layer(spark, f"{states}/carga={load}").where("situacao = 'legivel'")
        lines = plain_text_lines(with_suffix(new, ".csv")).unionByName(
            archive_text_lines(with_suffix(new, ".zip").join(readable, "path", "left_semi")))
        arrival = read_layer(spark, f"{listed}/carga={load}").select(
            F.col("path").alias("archive"), F.to_date("modification_time").cast("string").alias("dt_recebimento"))
        rows = parse_delimited_lines(lines, ISOLATION_FIELDS).join(arrival, "archive").select(
            F.col("archive").alias("source_path"), "member_path", F.col("line_no").cast("string").alias("line_no"), "dt_recebimento", *ISOLATION_FIELDS)
        return {"rows": write_layer(rows, f"{staging}/carga={load}")}

    def add_silver(load: int, facts: Facts) -> dict:
        return {"rows": write_layer(type_staged_readings(read_layer(spark, f"{staging}/carga={load}")), f"{silver}/carga={load}")}

    def publish(load: int, facts: Facts) -> dict:
        readings = read_layer(spark, silver).where(F.col("carga") <= load)
        if readings.isEmpty():
            return {}
        publish_star(readings, municipality_dimension_from(readings), dim_table, fact_table, database, report, load)
        return {}

    def review(load: int, facts: Facts) -> dict:
        ensure_database(spark, database)
        register_view(spark, database, "arquivos_para_revisao",
                      f"SELECT path, situacao, carga FROM {parquet_at(states)} WHERE situacao <> 'legivel' AND carga <= {load}")
        return {}

    steps = [("claim", claim), ("check", check), ("review", review), ("stage", stage), ("silver", add_silver), ("publish", publish)]
    done = LoadJournal(spark, f"{lake}/journal/downloads").run(steps, progress)
    if done is None:
        log.info("download load: no new files")
    else:
        report.rows["staging"] = done[1]["stage"]["rows"]
        log.info("download load: %s", report.rows)
    return report


def read_readings(spark: SparkSession, lake: str) -> DataFrame:
    """The published fact; without rows if no file has given any yet."""
    table = f"{lake.rstrip('/')}/gold/fato_isolamento"
    if current_version(spark, table) is None:
        return spark.createDataFrame([], FACT)
    return read_version(spark, table).select(*FACT_COLUMNS)


def download_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The isolation fact of all isolation files in the download folder, each distinct reading once."""
    lake = scratch_path(spark, "lake-downloads")
    run_downloads(spark, read_table(spark, tables_dir, "downloads"), lake)
    return read_readings(spark, lake)
