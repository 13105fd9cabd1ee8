"""Social-isolation index: silver layer, municipality dimension and fact.

The feed delivers one line per municipality and day with the index as text
(``45%``) and the day as yearless text (``segunda-feira, 03/01``).  The
jobs here clean it into a typed silver layer, build a municipality
dimension with deterministic keys and an isolation fact keyed on it, and
derive the analyses the star is queried for.

Each ``job`` function takes ``(spark, tables_dir)`` and reads the raw tables
from that folder; the transforms take and return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import complete_date, percent_to_int
from ..operators.star import build_dimension, build_fact
from ..sinks.layers import read_layer, write_by_month, write_snapshot
from ..sources.tables import read_table
from ..workspace import scratch_path
from . import sql_text as S

YEAR = 2022  # year the original load appends to every yearless reading day

MUNICIPALITY_ATTRS = ["cd_municipio_ibge", "ds_municipio", "ds_uf", "qtd_populacao_estimada"]
SILVER_COLUMNS = ["cd_municipio_ibge", "qtd_populacao_estimada", "ds_uf", "ds_municipio",
                  "dt_pesquisa", "pct_indice_isolamento", "ano", "mes"]
FACT_COLUMNS = ["pct_indice_isolamento", "dt_pesquisa", "ano", "mes", "sk_municipio", "sk_isolamento"]
FACT_ORDER = ["sk_municipio", "dt_pesquisa", "pct_indice_isolamento"]


# --- transforms -----------------------------------------------------------

def clean_isolation(feed: DataFrame, year: int = YEAR) -> DataFrame:
    """Silver rows: typed measures and dates, lineage and raw text dropped.

    One row per delivered line; nothing is filtered, so a reading with a bad
    date or index reaches silver with NULLs.  Text attributes are kept as
    delivered.
    """
    dt = complete_date("data", year)
    return feed.select(
        F.col("cd_municipio_ibge").try_cast("int").alias("cd_municipio_ibge"),
        F.col("populacao_estimada_2020").try_cast("int").alias("qtd_populacao_estimada"),
        "ds_uf", "ds_municipio",
        dt.alias("dt_pesquisa"),
        percent_to_int("media_indice_isolamento").alias("pct_indice_isolamento"),
        F.year(dt).alias("ano"), F.month(dt).alias("mes"),
    )


def municipality_dimension_from(silver: DataFrame) -> DataFrame:
    """Distinct municipality tuples keyed 1..n by code, name, state, population."""
    dim = build_dimension(silver, MUNICIPALITY_ATTRS, "sk_municipio")
    return dim.select(*MUNICIPALITY_ATTRS, "sk_municipio")


def isolation_fact_from(silver: DataFrame, dim: DataFrame, null_safe: bool = False) -> DataFrame:
    """Distinct silver rows with the municipality key looked up and a fact key added."""
    fact = build_fact(silver.select(*SILVER_COLUMNS), dim, MUNICIPALITY_ATTRS, "sk_isolamento",
                      "sk_municipio", FACT_ORDER, null_safe=null_safe)
    return fact.select(*FACT_COLUMNS)


def star_view(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The fact with its municipality attributes; facts without a key keep NULLs."""
    f, d = fact.alias("f"), dim.alias("d")
    return (f.join(d, F.col("f.sk_municipio") == F.col("d.sk_municipio"), "left")
            .select("d.cd_municipio_ibge", "d.ds_municipio", "d.ds_uf", "d.qtd_populacao_estimada",
                    "f.dt_pesquisa", "f.ano", "f.mes", "f.pct_indice_isolamento"))


def _star(spark: SparkSession, tables_dir: str, null_safe: bool = False) -> tuple[DataFrame, DataFrame]:
    silver = clean_isolation(read_table(spark, tables_dir, "isolation_feed"))
    dim = municipality_dimension_from(silver)
    return isolation_fact_from(silver, dim, null_safe=null_safe), dim


# --- jobs -----------------------------------------------------------------

def reading_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct day text with the reading date it resolves to under the fixed year."""
    days = read_table(spark, tables_dir, "isolation_feed").select("data").distinct()
    dt = complete_date("data", YEAR)
    return days.select("data", dt.alias("dt_pesquisa"), F.year(dt).alias("ano"), F.month(dt).alias("mes"))


def isolation_percent_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct index text with its whole-number percentage."""
    values = read_table(spark, tables_dir, "isolation_feed").select("media_indice_isolamento").distinct()
    return values.select("media_indice_isolamento",
                         percent_to_int("media_indice_isolamento").alias("pct_indice_isolamento"))


def isolation_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver layer written by year and month (files capped at 50,000 rows) and read back."""
    silver = clean_isolation(read_table(spark, tables_dir, "isolation_feed"))
    path = scratch_path(spark, "isolation-silver")
    write_by_month(silver.drop("ano", "mes"), path, "dt_pesquisa", max_records=50_000)
    return read_layer(spark, path).select(*SILVER_COLUMNS)


def municipality_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipality dimension with deterministic surrogate keys, written as a snapshot and read back."""
    silver = clean_isolation(read_table(spark, tables_dir, "isolation_feed"))
    path = scratch_path(spark, "dim-municipio")
    write_snapshot(municipality_dimension_from(silver), path)
    return read_layer(spark, path)


def isolation_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The isolation fact with plain-equality key lookup (NULL attributes give NULL keys)."""
    return _star(spark, tables_dir)[0]


def null_safe_dimension_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The isolation fact with a NULL-safe key lookup, so every row keeps its municipality."""
    return _star(spark, tables_dir, null_safe=True)[0]


def isolation_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with the attributes of their municipality, as analysts read the star."""
    fact, dim = _star(spark, tables_dir)
    return star_view(fact, dim)


def _keyed_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows that have a municipality key, a date and an index.

    Every attribute tuple is in the dimension, so with plain-equality lookup
    a fact row has a key exactly when its four attributes are non-NULL, and
    the key's attributes are the row's own.  The analyses below therefore
    aggregate the distinct silver rows directly and skip the join.
    """
    silver = clean_isolation(read_table(spark, tables_dir, "isolation_feed"))
    present = [F.col(c).isNotNull() for c in MUNICIPALITY_ATTRS + ["dt_pesquisa", "pct_indice_isolamento"]]
    cond = present[0]
    for p in present[1:]:
        cond = cond & p
    return silver.where(cond).dropDuplicates()


def isolation_monthly_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, reading days and mean index per municipality code and month."""
    rows = _keyed_fact_rows(spark, tables_dir)
    return rows.groupBy("cd_municipio_ibge", "ano", "mes").agg(
        F.count(F.lit(1)).alias("qt_leituras"),
        F.count_distinct("dt_pesquisa").alias("qt_dias"),
        F.avg("pct_indice_isolamento").alias("media_pct"))


def isolation_daily_weighted_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted index of the whole state per reading day."""
    rows = _keyed_fact_rows(spark, tables_dir).where(F.col("qtd_populacao_estimada") > 0)
    pop = F.col("qtd_populacao_estimada").cast("double")
    return rows.groupBy("dt_pesquisa").agg(
        (F.sum(F.col("pct_indice_isolamento") * pop) / F.sum(pop)).alias("media_ponderada"),
        F.count_distinct("cd_municipio_ibge").alias("qt_municipios"))


# --- reference SQL (DuckDB, raw tables as views) --------------------------

READING_DATE_PARSE_SQL = (
    f"SELECT data, {S.fixed_year_date('data')} AS dt_pesquisa, "
    f"CAST(year({S.fixed_year_date('data')}) AS INTEGER) AS ano, "
    f"CAST(month({S.fixed_year_date('data')}) AS INTEGER) AS mes "
    f"FROM (SELECT DISTINCT data FROM isolation_feed)")

ISOLATION_PERCENT_PARSE_SQL = (
    f"SELECT media_indice_isolamento, {S.percent('media_indice_isolamento')} AS pct_indice_isolamento "
    f"FROM (SELECT DISTINCT media_indice_isolamento FROM isolation_feed)")

ISOLATION_SILVER_SQL = S.isolation_silver()

MUNICIPALITY_DIMENSION_SQL = S.municipality_dimension()

ISOLATION_FACT_BUILD_SQL = S.isolation_fact()

NULL_SAFE_DIMENSION_LOOKUP_SQL = S.isolation_fact(null_safe=True)

ISOLATION_STAR_VIEW_SQL = (
    f"SELECT d.cd_municipio_ibge, d.ds_municipio, d.ds_uf, d.qtd_populacao_estimada, "
    f"f.dt_pesquisa, f.ano, f.mes, f.pct_indice_isolamento "
    f"FROM ({S.isolation_fact()}) f LEFT JOIN ({S.municipality_dimension()}) d ON f.sk_municipio = d.sk_municipio")

ISOLATION_MONTHLY_BY_MUNICIPALITY_SQL = (
    f"SELECT d.cd_municipio_ibge, f.ano, f.mes, count(*) AS qt_leituras, "
    f"count(DISTINCT f.dt_pesquisa) AS qt_dias, avg(f.pct_indice_isolamento) AS media_pct "
    f"FROM ({S.isolation_fact()}) f JOIN ({S.municipality_dimension()}) d ON f.sk_municipio = d.sk_municipio "
    f"WHERE f.dt_pesquisa IS NOT NULL AND f.pct_indice_isolamento IS NOT NULL AND d.cd_municipio_ibge IS NOT NULL "
    f"GROUP BY d.cd_municipio_ibge, f.ano, f.mes")

ISOLATION_DAILY_WEIGHTED_MEAN_SQL = (
    f"SELECT f.dt_pesquisa, "
    f"sum(f.pct_indice_isolamento * CAST(d.qtd_populacao_estimada AS DOUBLE)) "
    f"/ sum(CAST(d.qtd_populacao_estimada AS DOUBLE)) AS media_ponderada, "
    f"count(DISTINCT d.cd_municipio_ibge) AS qt_municipios "
    f"FROM ({S.isolation_fact()}) f JOIN ({S.municipality_dimension()}) d ON f.sk_municipio = d.sk_municipio "
    f"WHERE f.dt_pesquisa IS NOT NULL AND f.pct_indice_isolamento IS NOT NULL AND d.qtd_populacao_estimada > 0 "
    f"GROUP BY f.dt_pesquisa")
