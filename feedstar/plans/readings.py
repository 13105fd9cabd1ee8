"""Isolation readings dated by their delivery, and the analyses built on them.

The fixed-year silver layer misdates every reading outside that year.  Here a
reading's year comes from the day its file arrived (see
:func:`feedstar.functions.with_date_from_arrival`), which makes it possible to
measure lateness, resolve corrections between deliveries, and keep a
history of each municipality's attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import complete_date, percent_to_int, with_date_from_arrival, trim_space, weekday_name, written_weekday
from ..operators.lines import distinct_lines, latest_by
from ..sources.tables import read_table
from . import sql_text as S
from .isolation import YEAR

LATEST_COLUMNS = ["cd_municipio_ibge", "dt_leitura", "pct_indice_isolamento", "ds_municipio",
                  "qtd_populacao_estimada", "nm_arquivo", "nr_linha", "ts_recebimento"]
ARRIVAL_ORDER = ["ts_recebimento", "nm_arquivo", "nr_linha"]


def dated_readings(feed: DataFrame) -> DataFrame:
    """Feed rows with ``dt_recebimento``, ``dt_leitura`` and ``pct`` added."""
    with_arrival = feed.withColumns({"dt_recebimento": F.to_date("ts_recebimento"),
                                     "pct": percent_to_int("media_indice_isolamento")})
    return with_date_from_arrival(with_arrival, "data", "dt_recebimento", "dt_leitura")


def latest_readings(feed: DataFrame, within: dict[str, Column] | None = None) -> DataFrame:
    """Per municipality code and reading day, the values of the last delivered row.

    "Last" is by arrival time, then file name, then line number; the winning
    row is kept even when its index is NULL.  ``within`` names expressions over
    the feed; each of their values has a last row of its own.
    """
    within = within or {}
    rows = (dated_readings(feed)
            .where(F.col("cd_municipio_ibge").isNotNull() & F.col("dt_leitura").isNotNull())
            .select("cd_municipio_ibge", "dt_leitura", F.col("pct").alias("pct_indice_isolamento"),
                    "ds_municipio", F.col("populacao_estimada_2020").alias("qtd_populacao_estimada"),
                    *ARRIVAL_ORDER, *[value.alias(name) for name, value in within.items()]))
    latest = latest_by(rows, ["cd_municipio_ibge", "dt_leitura", *within], ARRIVAL_ORDER,
                       ["pct_indice_isolamento", "ds_municipio", "qtd_populacao_estimada", *ARRIVAL_ORDER])
    return latest.select(*LATEST_COLUMNS, *within)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "isolation_feed")


def reading_date_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (day text, arrival date) with the reading date it resolves to."""
    pairs = _feed(spark, tables_dir).select("data", F.to_date("ts_recebimento").alias("dt_recebimento")).distinct()
    return with_date_from_arrival(pairs, "data", "dt_recebimento", "dt_leitura")


def isolation_conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality-days whose delivered lines disagree on the index.

    Aggregated in two steps, first per (municipality, day, value) and then
    per (municipality, day), so each shuffle carries partial counts only.
    """
    lines = distinct_lines(dated_readings(_feed(spark, tables_dir))
                           .where(F.col("cd_municipio_ibge").isNotNull() & F.col("dt_leitura").isNotNull()
                                  & F.col("pct").isNotNull())
                           .select("nm_arquivo", "nr_linha", "cd_municipio_ibge", "dt_leitura", "pct"))
    per_value = lines.groupBy("cd_municipio_ibge", "dt_leitura", "pct").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_value.groupBy("cd_municipio_ibge", "dt_leitura").agg(
        F.sum("n").alias("qt_leituras"), F.count(F.lit(1)).alias("qt_valores"),
        F.min("pct").alias("pct_min"), F.max("pct").alias("pct_max"))
    return per_day.where(F.col("qt_valores") >= 2).select(
        "cd_municipio_ibge", "dt_leitura", F.col("qt_leituras").cast("bigint"), "qt_valores", "pct_min", "pct_max")


def isolation_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of delivered lines per delay in days between reading and arrival."""
    lines = distinct_lines(dated_readings(_feed(spark, tables_dir)).where(F.col("dt_leitura").isNotNull())
                           .select("nm_arquivo", "nr_linha", "dt_leitura", "dt_recebimento"))
    return (lines.groupBy(F.datediff("dt_recebimento", "dt_leitura").cast("int").alias("dias_atraso"))
            .agg(F.count(F.lit(1)).alias("qt_linhas")))


def approx_reporting_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting municipalities per month (HyperLogLog++, 1% error)."""
    rows = dated_readings(_feed(spark, tables_dir)).where(
        F.col("cd_municipio_ibge").isNotNull() & F.col("dt_leitura").isNotNull())
    return rows.groupBy(F.year("dt_leitura").alias("ano"), F.month("dt_leitura").alias("mes")).agg(
        F.approx_count_distinct("cd_municipio_ibge", rsd=0.01).alias("qt_municipios_aprox"))


def approx_isolation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the index per month, with exact counts."""
    rows = dated_readings(_feed(spark, tables_dir)).where(F.col("dt_leitura").isNotNull() & F.col("pct").isNotNull())
    q = F.percentile_approx("pct", [0.5, 0.9], 10_000)
    agg = rows.groupBy(F.year("dt_leitura").alias("ano"), F.month("dt_leitura").alias("mes")).agg(
        F.count(F.lit(1)).alias("qt_leituras"), q.alias("q"))
    return agg.select("ano", "mes", "qt_leituras", F.col("q")[0].alias("pct_p50"), F.col("q")[1].alias("pct_p90"))


def isolation_weekday_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day texts whose written weekday disagrees with the date they resolve to."""
    pairs = _feed(spark, tables_dir).select("data", F.to_date("ts_recebimento").alias("dt_recebimento")).distinct()
    dated = with_date_from_arrival(pairs, "data", "dt_recebimento", "dt_leitura") \
        .withColumn("dia_informado", written_weekday("data"))
    dated = dated.withColumn("dia_real", weekday_name("dt_leitura"))
    return dated.where(F.col("dia_informado").isNotNull() & F.col("dt_leitura").isNotNull()
                       & (F.col("dia_informado") != F.col("dia_real")))


def isolation_load_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, how many lines reach the fixed-year gold star damaged, by kind of damage."""
    lines = distinct_lines(dated_readings(_feed(spark, tables_dir)).withColumn("dt_pesquisa", complete_date("data", YEAR)))
    attrs = ["cd_municipio_ibge", "ds_municipio", "ds_uf", "populacao_estimada_2020"]
    faults = {
        "qt_sem_data": F.col("dt_pesquisa").isNull(),
        "qt_ano_errado": F.coalesce(F.col("dt_pesquisa") != F.col("dt_leitura"), F.lit(False)),
        "qt_sem_indice": F.col("pct").isNull(),
        "qt_indice_impossivel": F.coalesce(~F.col("pct").between(0, 100), F.lit(False)),
        "qt_sem_chave": F.exists(F.array(*[F.isnull(c) for c in attrs]), lambda missing: missing),
    }
    marked = lines.select("nm_arquivo", *[fault.alias(name) for name, fault in faults.items()])
    whole = ~F.exists(F.array(*faults), lambda fault: fault)
    return marked.groupBy("nm_arquivo").agg(F.count(F.lit(1)).alias("qt_linhas"), *[F.count_if(name).alias(name) for name in faults],
                                            F.count_if(whole).alias("qt_integras"))


def attribute_lines(feed: DataFrame) -> DataFrame:
    """Lines with a code, a reading day and all of a municipality's attributes, these in the struct ``attrs``."""
    attrs = {"ds_municipio": F.upper(trim_space("ds_municipio")), "ds_uf": F.upper(trim_space("ds_uf")),
             "qtd_populacao_estimada": F.col("populacao_estimada_2020")}
    complete = dated_readings(feed).dropna(subset=["cd_municipio_ibge", "dt_leitura", "ds_municipio", "ds_uf", "populacao_estimada_2020"])
    return complete.select(
        "cd_municipio_ibge", "dt_leitura", *ARRIVAL_ORDER, F.struct(*[value.alias(name) for name, value in attrs.items()]).alias("attrs"))


def version_starts(lines: DataFrame, group: list[str]) -> DataFrame:
    """Where attributes change in the :func:`attribute_lines` of each ``group``, by reading date, then arrival order.

    Changes are found without a window over a whole municipality, whose rows
    can be a large share of the feed:

    1. within each reading day a window marks rows whose attributes differ from
       the previous row of that day; a day holds few rows;
    2. one summary row per day carries the day's first and last attributes; a
       window over a group's days (bounded by the calendar, not by the data
       volume) tells whether a day's first row continues the day before.
    """
    order_key = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    in_day = Window.partitionBy(*group, "dt_leitura").orderBy(*ARRIVAL_ORDER)
    rows = lines.withColumn("prev", F.lag("attrs").over(in_day))
    days = rows.groupBy(*group, "dt_leitura").agg(
        F.min_by("attrs", order_key).alias("attrs"), F.max_by("attrs", order_key).alias("last_attrs"), F.min(order_key).alias("key"))
    days = days.withColumn("prev_day_last", F.lag("last_attrs").over(Window.partitionBy(*group).orderBy("dt_leitura")))
    columns = [*group, "dt_leitura", "attrs", "key"]
    day_starts = days.where(F.col("prev_day_last").isNull() | (F.col("attrs") != F.col("prev_day_last"))).select(*columns)
    inner_starts = rows.where(F.col("prev").isNotNull() & (F.col("attrs") != F.col("prev"))).withColumn("key", order_key)
    return day_starts.unionByName(inner_starts.select(*columns))


def validity_periods(starts: DataFrame) -> DataFrame:
    """Type-2 history from the changes of each municipality: a version ends the day before the next one starts."""
    nxt = F.lead("dt_leitura").over(Window.partitionBy("cd_municipio_ibge").orderBy("dt_leitura", "key"))
    return starts.select("cd_municipio_ibge", "attrs.*", F.col("dt_leitura").alias("valido_de"),
                         F.date_sub(nxt, 1).alias("valido_ate"), nxt.isNull().alias("atual"))


# --- reference SQL (DuckDB, raw tables as views) --------------------------

READING_DATE_BY_ARRIVAL_SQL = (
    f"SELECT data, dt_recebimento, {S.arrival_date('data', 'dt_recebimento')} AS dt_leitura "
    f"FROM (SELECT DISTINCT data, CAST(ts_recebimento AS DATE) AS dt_recebimento FROM isolation_feed)")

ISOLATION_LATEST_READING_SQL = (
    f"SELECT cd_municipio_ibge, dt_leitura, pct AS pct_indice_isolamento, ds_municipio, "
    f"populacao_estimada_2020 AS qtd_populacao_estimada, nm_arquivo, nr_linha, ts_recebimento FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY cd_municipio_ibge, dt_leitura "
    f"ORDER BY ts_recebimento DESC, nm_arquivo DESC, nr_linha DESC) AS rn FROM ({S.dated_readings()}) "
    f"WHERE cd_municipio_ibge IS NOT NULL AND dt_leitura IS NOT NULL) WHERE rn = 1")

ISOLATION_CONFLICTING_READINGS_SQL = (
    f"SELECT cd_municipio_ibge, dt_leitura, count(*) AS qt_leituras, count(DISTINCT pct) AS qt_valores, "
    f"min(pct) AS pct_min, max(pct) AS pct_max FROM (SELECT DISTINCT * FROM ({S.dated_readings()})) "
    f"WHERE cd_municipio_ibge IS NOT NULL AND dt_leitura IS NOT NULL AND pct IS NOT NULL "
    f"GROUP BY cd_municipio_ibge, dt_leitura HAVING count(DISTINCT pct) >= 2")

ISOLATION_LATE_ARRIVALS_SQL = (
    f"SELECT CAST(date_diff('day', dt_leitura, dt_recebimento) AS INTEGER) AS dias_atraso, count(*) AS qt_linhas "
    f"FROM (SELECT DISTINCT * FROM ({S.dated_readings()})) WHERE dt_leitura IS NOT NULL GROUP BY 1")

ISOLATION_WEEKDAY_MISMATCH_SQL = (
    "WITH p AS (SELECT DISTINCT data, CAST(ts_recebimento AS DATE) AS dt_recebimento FROM isolation_feed), "
    f"d AS (SELECT data, dt_recebimento, {S.arrival_date('data', 'dt_recebimento')} AS dt_leitura, "
    f"{S.fold(S.first_word('data'))} AS w FROM p), "
    "n AS (SELECT * FROM (VALUES (0, 'domingo', 'DOMINGO'), (1, 'segunda-feira', 'SEGUNDA-FEIRA'), "
    "(2, 'terça-feira', 'TERCA-FEIRA'), (3, 'quarta-feira', 'QUARTA-FEIRA'), (4, 'quinta-feira', 'QUINTA-FEIRA'), "
    "(5, 'sexta-feira', 'SEXTA-FEIRA'), (6, 'sábado', 'SABADO')) v(dow, nome, chave)) "
    "SELECT d.data, d.dt_recebimento, d.dt_leitura, i.nome AS dia_informado, r.nome AS dia_real "
    "FROM d JOIN n i ON d.w = i.chave JOIN n r ON dayofweek(d.dt_leitura) = r.dow "
    "WHERE d.dt_leitura IS NOT NULL AND i.dow <> r.dow")

ISOLATION_LOAD_QUALITY_SQL = f"""
WITH l AS (SELECT *, {S.fixed_year_date('data')} AS fixed, cd_municipio_ibge IS NULL OR ds_municipio IS NULL OR ds_uf IS NULL
                  OR populacao_estimada_2020 IS NULL AS keyless FROM (SELECT DISTINCT * FROM ({S.dated_readings()})))
SELECT nm_arquivo, count(*) AS qt_linhas, count(*) FILTER (WHERE fixed IS NULL) AS qt_sem_data, count(*) FILTER (WHERE fixed <> dt_leitura) AS qt_ano_errado,
       count(*) FILTER (WHERE pct IS NULL) AS qt_sem_indice, count(*) FILTER (WHERE pct < 0 OR pct > 100) AS qt_indice_impossivel,
       count(*) FILTER (WHERE keyless) AS qt_sem_chave,
       count(*) FILTER (WHERE fixed IS NOT NULL AND (dt_leitura IS NULL OR fixed = dt_leitura) AND pct BETWEEN 0 AND 100 AND NOT keyless) AS qt_integras
FROM l GROUP BY nm_arquivo
"""

MUNICIPALITY_HISTORY_SQL = (
    f"WITH r AS (SELECT cd_municipio_ibge, dt_leitura, ts_recebimento, nm_arquivo, nr_linha, "
    f"upper({S.trim_ws('ds_municipio')}) AS ds_municipio, upper({S.trim_ws('ds_uf')}) AS ds_uf, "
    f"populacao_estimada_2020 AS qtd_populacao_estimada FROM ({S.dated_readings()}) "
    f"WHERE cd_municipio_ibge IS NOT NULL AND dt_leitura IS NOT NULL AND ds_municipio IS NOT NULL "
    f"AND ds_uf IS NOT NULL AND populacao_estimada_2020 IS NOT NULL), "
    f"c AS (SELECT *, lag(struct_pack(a := ds_municipio, b := ds_uf, c := qtd_populacao_estimada)) "
    f"OVER (PARTITION BY cd_municipio_ibge ORDER BY dt_leitura, ts_recebimento, nm_arquivo, nr_linha) AS prev "
    f"FROM r), s AS (SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM "
    f"struct_pack(a := ds_municipio, b := ds_uf, c := qtd_populacao_estimada)) "
    f"SELECT cd_municipio_ibge, ds_municipio, ds_uf, qtd_populacao_estimada, dt_leitura AS valido_de, "
    f"CAST(lead(dt_leitura) OVER w - INTERVAL 1 DAY AS DATE) AS valido_ate, lead(dt_leitura) OVER w IS NULL AS atual "
    f"FROM s WINDOW w AS (PARTITION BY cd_municipio_ibge ORDER BY dt_leitura, ts_recebimento, nm_arquivo, nr_linha)")
