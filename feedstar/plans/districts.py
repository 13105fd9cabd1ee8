"""Severe respiratory syndrome (SRAG) totals per district of the capital.

The report writes numbers the Brazilian way (``1.234,5``) and repeats some
districts under another spelling.  The parsed table merges the variants;
the ranking job answers which districts had the highest death rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import br_number, normal_name
from ..sources.tables import read_table
from . import sql_text as S

COUNTS = ["total_casos_srag", "total_obitos"]
RATES = ["total_casos_srag_1mil_hab", "total_obitos_srag_1mil_hab", "densidade_pop_km2"]
PARSED_COLUMNS = ["distrito", "total_casos_srag", "total_casos_srag_1mil_hab", "total_obitos",
                  "total_obitos_srag_1mil_hab", "densidade_pop_km2"]


def parse_districts(report: DataFrame) -> DataFrame:
    """One row per normalised district, numbers parsed, variants merged by maximum."""
    typed = report.select(
        normal_name("distrito").alias("distrito"),
        *[br_number(c, "bigint").alias(c) for c in COUNTS],
        *[br_number(c, "double").alias(c) for c in RATES])
    return typed.groupBy("distrito").agg(*[F.max(c).alias(c) for c in PARSED_COLUMNS[1:]]).select(*PARSED_COLUMNS)


def srag_districts_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SRAG-by-district report with numbers parsed and spelling variants merged."""
    return parse_districts(read_table(spark, tables_dir, "srag_districts"))


def district_death_rate_rank(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten districts with the highest SRAG death rate per million residents.

    A top-k: ``orderBy().limit()`` plans a distributed take-ordered, and the
    positions are numbered over those ten rows only.
    """
    parsed = parse_districts(read_table(spark, tables_dir, "srag_districts"))
    ranked = (parsed.where((F.col("distrito") != "IGNORADO") & F.col("total_obitos_srag_1mil_hab").isNotNull())
              .orderBy(F.col("total_obitos_srag_1mil_hab").desc(), F.col("distrito").asc())
              .limit(top))
    pos = F.row_number().over(Window.orderBy(F.col("total_obitos_srag_1mil_hab").desc(), F.col("distrito").asc()))
    return ranked.select(pos.cast("int").alias("posicao"), "distrito", "total_obitos_srag_1mil_hab", "total_obitos")


# --- reference SQL (DuckDB, raw tables as views) --------------------------

def _br_number_sql(x: str, type_: str) -> str:
    t = f"replace(replace({S.trim_ws(x)}, '.', ''), ',', '.')"
    pat = r"'^[+-]?[0-9]+(\.[0-9]+)?$'" if type_ == "DOUBLE" else r"'^[+-]?[0-9]+$'"
    return f"CASE WHEN regexp_matches({t}, {pat}) THEN try_cast({t} AS {type_}) END"


_PARSED_SQL = (
    f"SELECT distrito, max(total_casos_srag) AS total_casos_srag, max(total_casos_srag_1mil_hab) AS "
    f"total_casos_srag_1mil_hab, max(total_obitos) AS total_obitos, max(total_obitos_srag_1mil_hab) AS "
    f"total_obitos_srag_1mil_hab, max(densidade_pop_km2) AS densidade_pop_km2 FROM ("
    f"SELECT {S.normal_name('distrito')} AS distrito, "
    f"{_br_number_sql('total_casos_srag', 'BIGINT')} AS total_casos_srag, "
    f"{_br_number_sql('total_casos_srag_1mil_hab', 'DOUBLE')} AS total_casos_srag_1mil_hab, "
    f"{_br_number_sql('total_obitos', 'BIGINT')} AS total_obitos, "
    f"{_br_number_sql('total_obitos_srag_1mil_hab', 'DOUBLE')} AS total_obitos_srag_1mil_hab, "
    f"{_br_number_sql('densidade_pop_km2', 'DOUBLE')} AS densidade_pop_km2 FROM srag_districts) GROUP BY distrito")

SRAG_DISTRICTS_PARSED_SQL = _PARSED_SQL

DISTRICT_DEATH_RATE_RANK_SQL = (
    f"SELECT CAST(posicao AS INTEGER) AS posicao, distrito, total_obitos_srag_1mil_hab, total_obitos FROM ("
    f"SELECT *, row_number() OVER (ORDER BY total_obitos_srag_1mil_hab DESC, distrito ASC) AS posicao "
    f"FROM ({_PARSED_SQL}) WHERE distrito <> 'IGNORADO' AND total_obitos_srag_1mil_hab IS NOT NULL) "
    f"WHERE posicao <= 10")
