"""Testing capacity: laboratory identities, latest values, report totals and changes.

Each capacity report lists laboratories with their nominal daily RT-PCR
capacity.  Names vary between reports in case, accents and spacing, and
sometimes by a typo; the jobs here normalise them, resolve typo variants
into one identity, and follow each laboratory's capacity across reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import normal_name
from ..operators.components import connected_components, one_edit_links
from ..operators.lines import distinct_lines
from ..sources.tables import read_table
from . import sql_text as S
from .cases import type_cases

REPORT_ORDER = ["ts_recebimento", "nm_arquivo", "nr_linha"]


def with_laboratory(feed: DataFrame) -> DataFrame:
    """Rows with a normalised ``laboratorio``; NULL or empty names are left out."""
    lab = normal_name("nm_laboratorio")
    return feed.withColumn("laboratorio", lab).where(F.col("laboratorio").isNotNull() & (F.col("laboratorio") != ""))


def latest_capacity(feed: DataFrame) -> DataFrame:
    """Per laboratory, the last reported capacity and the number of reports listing it.

    One aggregation: the latest row is ``max`` over a struct led by the
    report order (partial aggregation before the shuffle), the report count
    a distinct count of file names.
    """
    labs = with_laboratory(feed)
    packed = F.struct(*[F.col(c) for c in REPORT_ORDER], F.col("vl_capacidade_nominal"))
    agg = labs.groupBy("laboratorio").agg(F.max(packed).alias("last"),
                                          F.count_distinct("nm_arquivo").alias("qt_relatorios"))
    return agg.select("laboratorio", F.col("last.vl_capacidade_nominal").alias("vl_capacidade_nominal"),
                      F.col("last.ts_recebimento").alias("ts_recebimento"), "qt_relatorios")


def capacity_per_report(feed: DataFrame) -> DataFrame:
    """Per report and laboratory, the largest capacity listed (NULL if all are NULL)."""
    return with_laboratory(feed).groupBy("nm_arquivo", "laboratorio").agg(
        F.max("ts_recebimento").alias("ts_recebimento"), F.max("vl_capacidade_nominal").alias("vl"))


def capacity_latest_by_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each laboratory's most recently reported capacity, spelling variants merged."""
    return latest_capacity(read_table(spark, tables_dir, "capacity_feed"))


def capacity_report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network capacity per delivered report, counting each laboratory once."""
    per_lab = capacity_per_report(read_table(spark, tables_dir, "capacity_feed"))
    return per_lab.groupBy("nm_arquivo").agg(
        F.max("ts_recebimento").alias("ts_recebimento"),
        F.count(F.lit(1)).alias("qt_laboratorios"),
        F.coalesce(F.sum(F.when(F.col("vl") > 0, F.col("vl"))), F.lit(0)).cast("bigint").alias("capacidade_total"),
        F.count(F.when(F.col("vl").isNull() | (F.col("vl") <= 0), 1)).alias("qt_sem_capacidade"))


def capacity_in_force(feed: DataFrame) -> DataFrame:
    """``(dia, capacidade, qt_laboratorios)`` for each day on which a report changed the network's capacity.

    A laboratory keeps its last reported capacity until a later report lists
    it again; only positive capacities count.  Each report is turned into the
    difference it makes, so the running sum goes over days, not laboratories.
    """
    packed = F.struct(*[F.col(c) for c in REPORT_ORDER], F.col("vl_capacidade_nominal"))
    daily = with_laboratory(feed).groupBy("laboratorio", F.to_date("ts_recebimento").alias("dia")).agg(F.max(packed).alias("last"))
    value = F.greatest(F.coalesce("last.vl_capacidade_nominal", F.lit(0)), F.lit(0)).cast("bigint")
    before = F.coalesce(F.lag("vl").over(Window.partitionBy("laboratorio").orderBy("dia")), F.lit(0))
    steps = daily.select("laboratorio", "dia", value.alias("vl")).select(
        "dia", (F.col("vl") - before).alias("mais"), ((F.col("vl") > 0).cast("int") - (before > 0).cast("int")).alias("labs"))
    changes = steps.groupBy("dia").agg(F.sum("mais").alias("mais"), F.sum("labs").alias("labs"))
    until = Window.orderBy("dia")  # one row per day
    return changes.select("dia", F.sum("mais").over(until).alias("capacidade"), F.sum("labs").over(until).alias("qt_laboratorios"))


def testing_capacity_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases that begin each day next to the testing capacity in force on that day."""
    typed = type_cases(read_table(spark, tables_dir, "case_records")).where(F.col("dt_inicio_sintomas").isNotNull())
    cases = distinct_lines(typed).groupBy(F.col("dt_inicio_sintomas").alias("dia")).agg(F.count(F.lit(1)).alias("qt_casos"))
    days = cases.join(capacity_in_force(read_table(spark, tables_dir, "capacity_feed")), "dia", "full")
    until = Window.orderBy("dia")  # one row per day
    force = lambda c: F.coalesce(F.last(c, ignorenulls=True).over(until), F.lit(0)).cast("bigint").alias(c)
    filled = days.select("dia", "qt_casos", force("capacidade"), force("qt_laboratorios")).where(F.col("qt_casos").isNotNull())
    return filled.select(F.col("dia").alias("dt_inicio_sintomas"), "qt_casos", "capacidade", "qt_laboratorios",
                         F.when(F.col("capacidade") > 0, F.col("qt_casos") / F.col("capacidade")).alias("uso"))


def capacity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a laboratory's capacity against its previous non-NULL report.

    The window holds one row per report listing the laboratory, so its size
    is bounded by the number of reports, not by the data volume.
    """
    per_lab = capacity_per_report(read_table(spark, tables_dir, "capacity_feed"))
    before = (Window.partitionBy("laboratorio").orderBy("ts_recebimento", "nm_arquivo")
              .rowsBetween(Window.unboundedPreceding, -1))
    with_prev = per_lab.withColumn("vl_anterior", F.last("vl", ignorenulls=True).over(before))
    return with_prev.where(F.col("vl").isNotNull() & F.col("vl_anterior").isNotNull()
                           & (F.col("vl") != F.col("vl_anterior"))).select(
        "laboratorio", "nm_arquivo", "ts_recebimento", "vl_anterior", F.col("vl").alias("vl_atual"))


def resolve_laboratories(feed: DataFrame) -> DataFrame:
    """Map raw laboratory names to a normal form and a typo-tolerant group.

    Normal forms within edit distance one are linked, links chain, and each
    group is named by its smallest normal form.
    """
    raw = feed.select("nm_laboratorio", normal_name("nm_laboratorio").alias("laboratorio")) \
        .where(F.col("laboratorio").isNotNull() & (F.col("laboratorio") != "")).distinct()
    vertices, edges = one_edit_links(raw.select(F.col("laboratorio").alias("name")))
    groups = connected_components(vertices, edges)
    return raw.join(groups.select(F.col("id").alias("laboratorio"), F.col("component").alias("grupo")),
                    "laboratorio").select("nm_laboratorio", "laboratorio", "grupo")


def lab_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw laboratory spelling with its normal form and resolved identity."""
    return resolve_laboratories(read_table(spark, tables_dir, "capacity_feed"))


# --- reference SQL (DuckDB, raw tables as views) --------------------------

CAPACITY_LATEST_BY_LAB_SQL = (
    f"WITH l AS ({S.laboratories()}) "
    f"SELECT x.laboratorio, x.vl_capacidade_nominal, x.ts_recebimento, c.qt_relatorios FROM ("
    f"SELECT laboratorio, vl_capacidade_nominal, ts_recebimento, row_number() OVER (PARTITION BY laboratorio "
    f"ORDER BY ts_recebimento DESC, nm_arquivo DESC, nr_linha DESC) AS rn FROM l) x "
    f"JOIN (SELECT laboratorio, count(DISTINCT nm_arquivo) AS qt_relatorios FROM l GROUP BY laboratorio) c "
    f"ON x.laboratorio = c.laboratorio WHERE x.rn = 1")

_PER_REPORT_SQL = (f"SELECT nm_arquivo, laboratorio, max(ts_recebimento) AS ts_recebimento, "
                   f"max(vl_capacidade_nominal) AS vl FROM ({S.laboratories()}) GROUP BY nm_arquivo, laboratorio")

CAPACITY_REPORT_TOTALS_SQL = (
    f"SELECT nm_arquivo, max(ts_recebimento) AS ts_recebimento, count(*) AS qt_laboratorios, "
    f"CAST(coalesce(sum(vl) FILTER (WHERE vl > 0), 0) AS BIGINT) AS capacidade_total, "
    f"count(*) FILTER (WHERE vl IS NULL OR vl <= 0) AS qt_sem_capacidade FROM ({_PER_REPORT_SQL}) GROUP BY nm_arquivo")

CAPACITY_CHANGES_SQL = (
    f"SELECT laboratorio, nm_arquivo, ts_recebimento, vl_anterior, vl AS vl_atual FROM ("
    f"SELECT *, last_value(vl IGNORE NULLS) OVER (PARTITION BY laboratorio ORDER BY ts_recebimento, nm_arquivo "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vl_anterior FROM ({_PER_REPORT_SQL})) "
    f"WHERE vl IS NOT NULL AND vl_anterior IS NOT NULL AND vl <> vl_anterior")

LAB_NAME_RESOLUTION_SQL = (
    f"WITH RECURSIVE raw AS (SELECT DISTINCT nm_laboratorio, laboratorio FROM ({S.laboratories()})), "
    f"n AS (SELECT DISTINCT laboratorio AS name FROM raw), "
    f"e AS (SELECT a.name AS s, b.name AS d FROM n a JOIN n b ON levenshtein(a.name, b.name) <= 1), "
    f"r(s, d) AS (SELECT s, d FROM e UNION SELECT r.s, e.d FROM r JOIN e ON r.d = e.s) "
    f"SELECT raw.nm_laboratorio, raw.laboratorio, g.grupo FROM raw JOIN "
    f"(SELECT s, min(d) AS grupo FROM r GROUP BY s) g ON raw.laboratorio = g.s")

TESTING_CAPACITY_PRESSURE_SQL = (
    f"WITH days AS (SELECT dt_inicio_sintomas, count(*) AS qt_casos FROM ({S.distinct_typed_cases()}) "
    f"WHERE dt_inicio_sintomas IS NOT NULL GROUP BY 1), "
    f"force AS (SELECT dt_inicio_sintomas, laboratorio, arg_max(struct_pack(v := vl_capacidade_nominal), "
    f"(ts_recebimento, nm_arquivo, nr_linha)).v AS vl FROM days JOIN ({S.laboratories()}) "
    f"ON CAST(ts_recebimento AS DATE) <= dt_inicio_sintomas GROUP BY 1, 2), "
    f"total AS (SELECT dt_inicio_sintomas, sum(vl) AS capacidade, count(*) AS labs FROM force WHERE vl > 0 GROUP BY 1) "
    f"SELECT dt_inicio_sintomas, qt_casos, CAST(coalesce(capacidade, 0) AS BIGINT) AS capacidade, "
    f"coalesce(labs, 0) AS qt_laboratorios, qt_casos / capacidade AS uso FROM days LEFT JOIN total USING (dt_inicio_sintomas)")
