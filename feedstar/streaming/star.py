"""An isolation star that grows with the deliveries and never renumbers a row.

Every batch adds its new municipalities and readings under keys that follow
the stored ones.  A batch has its own folders, which a repeated batch replaces,
and it looks only at what earlier batches stored, so a run that was stopped can
start again.

The fact is stored by month, and a batch reads back only the months of its own
readings.  The last key given is noted with each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import with_surrogate_key
from ..plans.isolation import FACT_COLUMNS, MUNICIPALITY_ATTRS
from ..plans.readings import dated_readings
from .ingest import folder_exists

DIMENSION_SCHEMA = ("cd_municipio_ibge int, ds_municipio string, ds_uf string, qtd_populacao_estimada int, "
                    "chave_municipio bigint, lote int")
FACT_SCHEMA = ("pct_indice_isolamento int, dt_pesquisa date, chave_municipio bigint, sk_municipio bigint, sk_isolamento bigint, "
               "lote int, ano int, mes int")
LAST_KEYS_SCHEMA = "tabela string, chave bigint, lote int"
_FIRST = ["first.since", "first.nm_arquivo", "first.nr_linha"]


def _stored(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder)
    return rows if before is None else rows.where(F.col("lote") < before)


def _new_rows(rows: DataFrame, stored: DataFrame, identity: list[str]) -> DataFrame:
    """Rows whose ``identity``, NULLs included, is not stored."""
    n, s = rows.alias("n"), stored.alias("s")
    return n.join(s, [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in identity], "left_anti")


def _add_rows(new: DataFrame, key: str, target: str, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store a batch's new rows of ``table``, numbered by their first line after the rows of earlier batches."""
    spark, keys, path = new.sparkSession, f"{target}/ultimas_chaves/{table}", f"{target}/{table}/lote={batch_id}"
    last = _stored(spark, keys, LAST_KEYS_SCHEMA, batch_id).agg(F.coalesce(F.max("chave"), F.lit(0))).first()[0]
    flat = new.select("*", *[F.col(c).alias(f"o{i}") for i, c in enumerate(_FIRST)]).drop("first")
    keyed = with_surrogate_key(flat, key, ["o0", "o1", "o2"]).drop("o0", "o1", "o2").withColumn(key, F.col(key) + last)
    given = keyed.agg(F.lit(table).alias("tabela"), F.coalesce(F.max(key), F.lit(last)).cast("bigint").alias("chave"))
    if partition_by:
        keyed = keyed.hint("rebalance", *partition_by)
    keyed.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    given.coalesce(1).write.mode("overwrite").parquet(f"{keys}/lote={batch_id}")


def extend_star(batch: DataFrame, batch_id: int, target: str) -> None:
    """Add the new municipalities and readings of a batch of whole files to the star at ``target``.

    A municipality is a distinct combination of code, name, state and
    population, NULL being a value; a reading is one of municipality, day and
    index.  Files count in the order of their earliest arrival, then by name.
    """
    spark, dim_path, fact_path = batch.sparkSession, f"{target}/dim_municipio", f"{target}/fato_isolamento"
    files = batch.groupBy("nm_arquivo").agg(F.min("ts_recebimento").alias("since"))
    lines = dated_readings(batch).join(files, "nm_arquivo").withColumnsRenamed(
        {"populacao_estimada_2020": "qtd_populacao_estimada", "dt_leitura": "dt_pesquisa", "pct": "pct_indice_isolamento"})
    readings = lines.groupBy(*MUNICIPALITY_ATTRS, "dt_pesquisa", "pct_indice_isolamento").agg(
        F.min(F.struct("since", "nm_arquivo", "nr_linha")).alias("first"))

    places = readings.groupBy(*MUNICIPALITY_ATTRS).agg(F.min("first").alias("first"))
    _add_rows(_new_rows(places, _stored(spark, dim_path, DIMENSION_SCHEMA, batch_id), MUNICIPALITY_ATTRS), "chave_municipio", target, "dim_municipio", batch_id)

    r, d = readings.alias("r"), _stored(spark, dim_path, DIMENSION_SCHEMA, batch_id + 1).alias("d")
    complete = F.forall(F.array(*[F.col(f"r.{c}").isNotNull() for c in MUNICIPALITY_ATTRS]), lambda known: known)
    keyed = r.join(d, [F.col(f"r.{c}").eqNullSafe(F.col(f"d.{c}")) for c in MUNICIPALITY_ATTRS]).select(
        "pct_indice_isolamento", "dt_pesquisa", F.year("dt_pesquisa").alias("ano"), F.month("dt_pesquisa").alias("mes"),
        "chave_municipio", F.when(complete, F.col("chave_municipio")).alias("sk_municipio"), "first")
    month = F.coalesce(F.col("ano") * 100 + F.col("mes"), F.lit(0))
    months = [r[0] for r in keyed.select(month).distinct().collect()]  # as many as the calendar has
    stored = _stored(spark, fact_path, FACT_SCHEMA, batch_id).where(month.isin(months))
    new = _new_rows(keyed, stored, ["ano", "mes", "chave_municipio", "dt_pesquisa", "pct_indice_isolamento"])
    _add_rows(new, "sk_isolamento", target, "fato_isolamento", batch_id, ["ano", "mes"])


def stream_star(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Extend the star at ``target`` by the files that arrived since the last run, then stop."""
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: extend_star(batch, batch_id, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_star_fact(spark: SparkSession, target: str) -> DataFrame:
    """The fact; a reading whose municipality lacks an attribute has no ``sk_municipio``."""
    return _stored(spark, f"{target}/fato_isolamento", FACT_SCHEMA).select(*FACT_COLUMNS)
