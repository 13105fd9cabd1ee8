"""Alerts for municipalities that stop sending readings, raised while deliveries stream in.

The days on which a municipality reports are all that counts.  For each
municipality the state is its last reporting day and the days that the stream has
not passed yet.  An event-time timer ends a silence that grows too long, so an
alert is written once the stream has passed the last day allowed, without
waiting for a return.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..sinks.storage import exists

SILENT_DAYS = 7
EVENTS = "cd_municipio_ibge int, dt_ultimo date, dt_retorno date"
_EPOCH = dt.date(1970, 1, 1)


def watch_silences(days: DataFrame, target: str, checkpoint: str, silent_days: int = SILENT_DAYS) -> None:
    """Write an event for every silence that begins or ends in the files that arrived since the last run; then stop.

    ``days`` is a stream with ``cd_municipio_ibge`` and ``ts_recebimento``, files
    in order of arrival.  An alert has no ``dt_retorno``; when readings resume, a
    second event with the day follows.  A repeated batch replaces its events.
    """
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, alerted = state.get if state.exists else (None, False)
        events = []
        if state.hasTimedOut:
            events.append((key[0], last, None))
            alerted = True
        else:
            for day in sorted({int(day) for frame in frames for day in frame["day"]}):
                if last is not None and day - last > silent_days:
                    if not alerted:
                        events.append((key[0], last, None))
                    events.append((key[0], last, day))
                if last is None or day > last:
                    last, alerted = day, False
        state.update((last, alerted))
        if not alerted:
            # The timer fires when the stream has reached the day after the last one allowed; the watermark is a second behind.
            state.setTimeoutTimestamp(max((last + silent_days + 1) * 86_400_000 - 1001, state.getCurrentWatermarkMs() + 1))
        as_date = lambda day: None if day is None else _EPOCH + dt.timedelta(days=day)
        yield pd.DataFrame([(code, as_date(since), as_date(back)) for code, since, back in events], columns=["cd_municipio_ibge", "dt_ultimo", "dt_retorno"])

    # Files of the same moment may come in two batches, so the watermark stays a little behind.
    arrived = days.select("cd_municipio_ibge", F.col("ts_recebimento").cast("timestamp").alias("at")).withWatermark("at", "1 second")
    reports = arrived.withColumn("day", F.unix_date(F.to_date("at")))
    events = reports.groupBy("cd_municipio_ibge").applyInPandasWithState(
        follow, EVENTS, "last int, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.where("cd_municipio_ibge IS NOT NULL").write.mode("overwrite").parquet(f"{target.rstrip('/')}/lote={batch_id}")

    (events.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_silences(spark: SparkSession, target: str) -> DataFrame:
    """One row per silence, with the day of return once it is over."""
    if not exists(spark, target):
        return spark.createDataFrame([], EVENTS)
    events = spark.read.schema(f"{EVENTS}, lote int").parquet(target)
    return events.groupBy("cd_municipio_ibge", "dt_ultimo").agg(F.min("dt_retorno").alias("dt_retorno"))
