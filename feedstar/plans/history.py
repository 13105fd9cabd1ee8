"""Merging isolation deliveries into a stored type-2 history of municipality attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import trim_space
from ..operators.keys import with_surrogate_key
from ..sinks.layers import read_layer, write_snapshot
from ..sources.tables import read_table
from ..workspace import scratch_path
from . import sql_text as S
from .readings import ARRIVAL_ORDER, ISOLATION_LATEST_READING_SQL, dated_readings, latest_readings

HISTORY_COLUMNS = ["cd_municipio_ibge", "ds_municipio", "ds_uf", "qtd_populacao_estimada", "valido_de", "valido_ate", "atual"]
_ATTRS = ["ds_municipio", "ds_uf", "qtd_populacao_estimada"]


def daily_attributes(feed: DataFrame) -> DataFrame:
    """Per code and arrival day, the attributes of the line with the last reading; incomplete lines are skipped."""
    rows = dated_readings(feed).select(
        F.col("cd_municipio_ibge").cast("bigint").alias("cd_municipio_ibge"), "dt_recebimento", "dt_leitura", *ARRIVAL_ORDER,
        F.upper(trim_space("ds_municipio")).alias("ds_municipio"), F.upper(trim_space("ds_uf")).alias("ds_uf"),
        F.col("populacao_estimada_2020").alias("qtd_populacao_estimada")).dropna()
    last = F.max(F.struct("dt_leitura", *ARRIVAL_ORDER, *_ATTRS)).alias("last")
    return rows.groupBy("cd_municipio_ibge", "dt_recebimento").agg(last).select(
        "cd_municipio_ibge", "dt_recebimento", F.col("last.dt_leitura").alias("valido_de"), *[f"last.{a}" for a in _ATTRS])


def merge_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """The history after the deliveries in ``feed``, taken one arrival day after another.

    A changed name, state or population that is read after the latest version
    began closes that version and opens a new one.  Whether a day opens a
    version depends on the days before it, so each code's days are folded in
    order, one small row per day, however many lines a day delivers.  Merging
    a feed in parts gives the same history as merging it whole, and merging
    the latest day again changes nothing.  Repeated versions count once.
    """
    stored = history.select(*HISTORY_COLUMNS).distinct()
    version = F.struct("valido_de", *_ATTRS)
    latest = stored.groupBy("cd_municipio_ibge").agg(F.max(version).alias("latest"))
    days = daily_attributes(feed).groupBy("cd_municipio_ibge").agg(
        F.array_sort(F.collect_list(F.struct("dt_recebimento", version.alias("version")))).alias("days"))

    def changed(old: Column, new: Column) -> Column:
        same = [F.upper(trim_space(old[a])).eqNullSafe(new[a]) for a in _ATTRS[:2]] + [old[_ATTRS[2]].eqNullSafe(new[_ATTRS[2]])]
        return ~(same[0] & same[1] & same[2]) & (new["valido_de"] > old["valido_de"])

    known = F.filter(F.array("latest"), lambda v: v.isNotNull())
    chain = F.aggregate("days", known, lambda versions, day: F.when(
        (F.size(versions) == 0) | changed(F.try_element_at(versions, F.lit(-1)), day["version"]),
        F.concat(versions, F.array(day["version"]))).otherwise(versions))
    # One row per version of the chain; its first may be the stored one, which only gets an end.
    merged = days.join(latest, "cd_municipio_ibge", "left").select("cd_municipio_ibge", "latest", chain.alias("chain")).select(
        "cd_municipio_ibge", F.col("latest.valido_de").alias("stored_de"), "chain", F.posexplode("chain").alias("i", "version"))
    following = F.date_sub(F.get("chain", F.col("i") + 1)["valido_de"], 1)
    merged = merged.select("cd_municipio_ibge", "version.*", following.alias("end"),
                           ((F.col("i") == 0) & F.col("stored_de").isNotNull()).alias("is_stored"))
    ended = merged.where(F.col("is_stored") & F.col("end").isNotNull()).select("cd_municipio_ibge", "valido_de", "end")
    kept = stored.join(ended, ["cd_municipio_ibge", "valido_de"], "left").select(
        *HISTORY_COLUMNS[:5], F.coalesce("end", "valido_ate").alias("valido_ate"), (F.col("end").isNull() & F.col("atual")).alias("atual"))
    opened = merged.where(~F.col("is_stored")).select(
        *HISTORY_COLUMNS[:5], F.col("end").alias("valido_ate"), F.col("end").isNull().alias("atual"))
    return kept.unionByName(opened)


def isolation_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored municipality history after all deliveries, written as a new snapshot."""
    merged = merge_history(read_table(spark, tables_dir, "municipality_versions"), read_table(spark, tables_dir, "isolation_feed"))
    path = scratch_path(spark, "municipality-history")
    write_snapshot(merged, path)
    return read_layer(spark, path)


def key_by_version(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Readings with the key ``sk_versao`` of their municipality's version on their day; NULL if there is none.

    Where periods overlap, the version that began last counts.  A code has few
    versions, so joining by code does not multiply the readings much.
    """
    r, v = readings.alias("r"), versions.alias("v")
    on = ((F.col("r.cd_municipio_ibge") == F.col("v.cd_municipio_ibge")) & (F.col("r.dt_leitura") >= F.col("v.valido_de"))
          & (F.col("v.valido_ate").isNull() | (F.col("r.dt_leitura") <= F.col("v.valido_ate"))))
    found = r.join(v, on, "left").groupBy("r.cd_municipio_ibge", "r.dt_leitura", "r.pct_indice_isolamento").agg(
        F.max_by("v.sk_versao", F.struct("v.valido_de", "v.sk_versao")).alias("sk_versao"))
    return found.select("cd_municipio_ibge", "dt_leitura", F.year("dt_leitura").alias("ano"), F.month("dt_leitura").alias("mes"), "pct_indice_isolamento", "sk_versao")


def isolation_history_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current readings keyed to the municipality version of their day, next to the stored versions they refer to."""
    feed, lake = read_table(spark, tables_dir, "isolation_feed"), scratch_path(spark, "history-star")
    merged = merge_history(read_table(spark, tables_dir, "municipality_versions"), feed)
    write_snapshot(with_surrogate_key(merged, "sk_versao", ["cd_municipio_ibge", "valido_de"]), f"{lake}/gold/dim_municipio_versao")
    fact = key_by_version(latest_readings(feed), read_layer(spark, f"{lake}/gold/dim_municipio_versao"))
    write_snapshot(fact, f"{lake}/gold/fato_leitura", partition_by=["ano", "mes"], max_records=50_000)
    return read_layer(spark, f"{lake}/gold/fato_leitura").select(*fact.columns)


# --- reference SQL (DuckDB, raw tables as views) --------------------------

ISOLATION_HISTORY_MERGE_SQL = f"""
WITH RECURSIVE lines AS (
    SELECT CAST(cd_municipio_ibge AS BIGINT) AS code, dt_recebimento, dt_leitura, ts_recebimento, nm_arquivo, nr_linha,
           upper({S.trim_ws('ds_municipio')}) AS nome, upper({S.trim_ws('ds_uf')}) AS uf, populacao_estimada_2020 AS pop
    FROM ({S.dated_readings()}) WHERE cd_municipio_ibge IS NOT NULL AND ds_municipio IS NOT NULL AND ds_uf IS NOT NULL
      AND populacao_estimada_2020 IS NOT NULL AND dt_leitura IS NOT NULL),
candidates AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY dt_recebimento) AS k FROM (
        SELECT * FROM lines QUALIFY row_number() OVER (
            PARTITION BY code, dt_recebimento ORDER BY dt_leitura DESC, ts_recebimento DESC, nm_arquivo DESC, nr_linha DESC) = 1)),
stored AS (SELECT DISTINCT * FROM municipality_versions),
steps AS (
    SELECT c.code, CAST(0 AS BIGINT) AS k, s.ds_municipio AS nome, s.ds_uf AS uf, s.qtd_populacao_estimada AS pop,
           s.valido_de AS de, false AS opened
    FROM (SELECT DISTINCT code FROM candidates) c LEFT JOIN (
        SELECT * FROM stored QUALIFY row_number() OVER (PARTITION BY cd_municipio_ibge ORDER BY valido_de DESC) = 1) s
      ON c.code = s.cd_municipio_ibge
    UNION ALL
    SELECT code, k, CASE WHEN opens THEN n_nome ELSE nome END, CASE WHEN opens THEN n_uf ELSE uf END,
           CASE WHEN opens THEN n_pop ELSE pop END, CASE WHEN opens THEN n_de ELSE de END, opens
    FROM (SELECT s.code, c.k, s.nome, s.uf, s.pop, s.de, c.nome AS n_nome, c.uf AS n_uf, c.pop AS n_pop, c.dt_leitura AS n_de,
                 s.de IS NULL OR (c.dt_leitura > s.de AND (upper({S.trim_ws('s.nome')}), upper({S.trim_ws('s.uf')}), s.pop)
                                  IS DISTINCT FROM (c.nome, c.uf, c.pop)) AS opens
          FROM steps s JOIN candidates c ON s.code = c.code AND c.k = s.k + 1)),
opened AS (SELECT code, nome, uf, pop, de, lead(de) OVER (PARTITION BY code ORDER BY k) AS nxt FROM steps WHERE opened),
ends AS (SELECT code, min(de) AS nxt FROM opened GROUP BY code)
SELECT s.cd_municipio_ibge, s.ds_municipio, s.ds_uf, s.qtd_populacao_estimada, s.valido_de,
       CASE WHEN is_last AND e.nxt IS NOT NULL THEN e.nxt - 1 ELSE s.valido_ate END AS valido_ate,
       CASE WHEN is_last AND e.nxt IS NOT NULL THEN false ELSE s.atual END AS atual
FROM (SELECT *, valido_de = max(valido_de) OVER (PARTITION BY cd_municipio_ibge) AS is_last FROM stored) s
LEFT JOIN ends e ON s.cd_municipio_ibge = e.code
UNION ALL
SELECT code, nome, uf, pop, de, nxt - 1, nxt IS NULL FROM opened
"""

ISOLATION_HISTORY_STAR_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (ORDER BY cd_municipio_ibge, valido_de) AS sk FROM ({ISOLATION_HISTORY_MERGE_SQL}))
SELECT cd_municipio_ibge, dt_leitura, CAST(year(dt_leitura) AS INTEGER) AS ano, CAST(month(dt_leitura) AS INTEGER) AS mes, pct_indice_isolamento,
       (SELECT arg_max(sk, valido_de) FROM v WHERE v.cd_municipio_ibge = r.cd_municipio_ibge AND r.dt_leitura >= valido_de
        AND r.dt_leitura <= coalesce(valido_ate, DATE '9999-12-31')) AS sk_versao
FROM ({ISOLATION_LATEST_READING_SQL}) r
"""
