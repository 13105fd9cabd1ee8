"""Tables kept current by :func:`feedstar.streaming.ingest.stream_merge`.

For each table there is a function that turns a batch into rows to store, one
that reduces stored and new rows to those that count, and, where the published
columns differ from the stored ones, a view.  Merging a batch twice, or
splitting the files into other batches, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lines import distinct_lines, latest_by
from ..plans.capacity import latest_capacity, with_laboratory
from ..plans.readings import ARRIVAL_ORDER, LATEST_COLUMNS, dated_readings, latest_readings
from .ingest import MONTH

ON_TIME_DAYS = 30


def month_of(c: str) -> Column:
    return (F.year(c) * 100 + F.month(c)).alias(MONTH)


def current_readings(batch: DataFrame) -> DataFrame:
    """The last delivered reading per municipality and day of a batch."""
    return latest_readings(batch).select(*LATEST_COLUMNS, month_of("dt_leitura"))


def keep_latest_readings(rows: DataFrame) -> DataFrame:
    """One reading per municipality and day, later deliveries replacing earlier ones."""
    keys = [MONTH, "cd_municipio_ibge", "dt_leitura"]
    values = [c for c in LATEST_COLUMNS if c not in keys]
    return latest_by(rows, keys, ARRIVAL_ORDER, values).select(*LATEST_COLUMNS, MONTH)


def reported_capacities(batch: DataFrame) -> DataFrame:
    """Capacity lines of a batch by normalised laboratory."""
    return with_laboratory(batch).select("laboratorio", *ARRIVAL_ORDER, "vl_capacidade_nominal", month_of("ts_recebimento"))


def keep_last_of_report(rows: DataFrame) -> DataFrame:
    """The last line per laboratory and report."""
    last = latest_by(rows, [MONTH, "laboratorio", "nm_arquivo"], ["ts_recebimento", "nr_linha"],
                     ["ts_recebimento", "nr_linha", "vl_capacidade_nominal"])
    return last.select(*rows.columns)


def capacity_latest_view(rows: DataFrame) -> DataFrame:
    """Each laboratory's latest capacity and the number of reports that list it."""
    return latest_capacity(rows.withColumnRenamed("laboratorio", "nm_laboratorio"))


def _with_timeliness(batch: DataFrame) -> DataFrame:
    on_time = F.datediff("dt_recebimento", "dt_leitura") <= ON_TIME_DAYS
    return distinct_lines(dated_readings(batch)).withColumn("no_prazo", on_time)


def late_lines(batch: DataFrame) -> DataFrame:
    """Lines that arrived more than 30 days after their reading."""
    return _with_timeliness(batch).where(~F.col("no_prazo")).drop("no_prazo")


def on_time_lines(batch: DataFrame) -> DataFrame:
    """Lines with an index that arrived at most 30 days after their reading.

    Once deliveries are 30 days past a day, none can add to it, so its month
    is not rewritten any more.
    """
    return _with_timeliness(batch).where(F.col("no_prazo") & F.col("pct").isNotNull()).select(
        "dt_leitura", "nm_arquivo", "nr_linha", "pct", month_of("dt_leitura"))


def daily_mean_view(lines: DataFrame) -> DataFrame:
    """Number and mean of the on-time readings of each day."""
    return lines.groupBy("dt_leitura").agg(F.count(F.lit(1)).alias("qt_leituras"), F.avg("pct").alias("media_pct"))
