"""The current isolation readings, published as a whole new version each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.catalog import ensure_database
from ..sinks.versions import publish_version, read_version, read_versions
from ..sources.tables import read_table
from ..workspace import remove_scratch, scratch_path
from . import sql_text as S
from .readings import LATEST_COLUMNS, latest_readings

PUBLICATIONS_DATABASE = "LH_Gold_Publicacoes"
_KEY = ["cd_municipio_ibge", "dt_leitura"]
_ARRIVAL_MONTH = "mes_recebimento"


def _month(c: str) -> Column:
    return F.year(c) * 100 + F.month(c)


def publish_month(received: DataFrame, table: str, version: int, name: str | None = None, days: list[dt.date] | None = None) -> int:
    """Publish the readings that are current once a month's own, ``received``, are merged into the version before.

    ``received`` has the month's :func:`latest_readings`, each of which arrived
    later than any in that version and takes the place of the one it has for the
    same municipality and day.  Only readings of the days that occur in ``received``
    can be replaced, so the others are copied to the new version without a shuffle;
    ``days`` names them, if the caller knows them.
    Repeating a month that is published changes nothing.
    """
    new = received.select(*LATEST_COLUMNS)
    if version > 1:
        before = read_version(received.sparkSession, table, version - 1, schema=new.schema)
        if days is None:
            days = [r[0] for r in new.select("dt_leitura").distinct().collect()]  # as many as the calendar has
        touched = F.col("dt_leitura").isin(days)
        kept = before.where(touched).join(new.select(*_KEY), _KEY, "left_anti").select(*LATEST_COLUMNS)
        new = before.where(~touched).unionByName(kept).unionByName(new)
    return publish_version(new, table, version, name=name)


def version_changes(versions: DataFrame, months: DataFrame) -> DataFrame:
    """How many readings each version has, and how many of them are new or corrected since the one before.

    ``versions`` has the rows of all versions and ``months`` the month that each
    published, as ``(versao, ano, mes)``.  A version differs from the one before
    in the readings received in its month, so these alone are compared.
    """
    sizes = versions.groupBy("versao").agg(F.count(F.lit(1)).alias("qt_leituras"))
    received = versions.join(F.broadcast(months), "versao").where(_month("ts_recebimento") == F.col("ano") * 100 + F.col("mes"))
    earlier = Window.partitionBy(*_KEY).orderBy("versao")
    compared = received.select("versao", F.lag("versao").over(earlier).alias("known"), "pct_indice_isolamento",
                               F.lag("pct_indice_isolamento").over(earlier).alias("before"))
    changes = compared.groupBy("versao").agg(
        F.count_if(F.isnull("known")).alias("qt_novas"),
        F.count_if(F.isnotnull("known") & ~F.col("before").eqNullSafe(F.col("pct_indice_isolamento"))).alias("qt_corrigidas"))
    counts = ["qt_leituras", "qt_novas", "qt_corrigidas"]
    return (months.join(sizes, "versao", "left").join(changes, "versao", "left")
            .select("versao", "ano", "mes", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def isolation_publication_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's publication of the current readings, with what changed in it."""
    feed, table = read_table(spark, tables_dir, "isolation_feed"), scratch_path(spark, "publications")
    months = [r[0] for r in feed.select(_month("ts_recebimento").alias("month")).distinct().orderBy("month").collect()]  # as many as the calendar has
    # The texts of all months are read in one pass, which leaves only merges to the publications.
    readings, by_month = latest_readings(feed, {_ARRIVAL_MONTH: _month("ts_recebimento")}), scratch_path(spark, "received-readings")
    readings.hint("rebalance", _ARRIVAL_MONTH).write.partitionBy(_ARRIVAL_MONTH).parquet(by_month)
    received = spark.read.schema(readings.schema).parquet(by_month)
    days = dict(received.groupBy(_ARRIVAL_MONTH).agg(F.collect_set("dt_leitura")).collect())
    ensure_database(spark, PUBLICATIONS_DATABASE)
    for version, month in enumerate(months, 1):
        publish_month(received.where(F.col(_ARRIVAL_MONTH) == month), table, version, f"{PUBLICATIONS_DATABASE}.leituras_correntes", days.get(month, []))
    remove_scratch(spark, by_month)
    published = spark.createDataFrame([(version, *divmod(month, 100)) for version, month in enumerate(months, 1)], "versao int, ano int, mes int")
    return version_changes(read_versions(spark, table, received.select(*LATEST_COLUMNS).schema), published)


# --- reference SQL (DuckDB, raw tables as views) --------------------------

ISOLATION_PUBLICATION_VERSIONS_SQL = f"""
WITH months AS (
    SELECT m, row_number() OVER (ORDER BY m) AS v FROM (SELECT DISTINCT date_trunc('month', ts_recebimento) AS m FROM isolation_feed)),
readings AS (
    SELECT v, cd_municipio_ibge AS code, dt_leitura AS day, pct FROM ({S.dated_readings()}) r JOIN months ON date_trunc('month', r.ts_recebimento) <= m
    WHERE cd_municipio_ibge IS NOT NULL AND dt_leitura IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v, code, day ORDER BY ts_recebimento DESC, nm_arquivo DESC, nr_linha DESC) = 1)
SELECT CAST(months.v AS INTEGER) AS versao, CAST(year(m) AS INTEGER) AS ano, CAST(month(m) AS INTEGER) AS mes, count(r.v) AS qt_leituras,
       count(r.v) FILTER (WHERE b.v IS NULL) AS qt_novas, count(r.v) FILTER (WHERE b.v IS NOT NULL AND r.pct IS DISTINCT FROM b.pct) AS qt_corrigidas
FROM months LEFT JOIN readings r ON r.v = months.v LEFT JOIN readings b ON b.v = r.v - 1 AND b.code = r.code AND b.day = r.day
GROUP BY months.v, m
"""
