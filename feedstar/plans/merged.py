"""Tables of the isolation feed that are merged as deliveries arrive, late and corrected readings included.

A merge reads and replaces only the months whose readings a delivery holds, and
repeating one changes nothing.  Merging the deliveries one by one, in any order,
gives the same table as computing it from all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..streaming.ingest import MONTH, merge_months
from ..streaming.merges import current_readings, keep_latest_readings, month_of
from ..workspace import scratch_path
from .readings import LATEST_COLUMNS, attribute_lines, validity_periods, version_starts

_CODE = "cd_municipio_ibge"


def merge_municipalities(deliveries: DataFrame, table: str, delivery: str) -> None:
    """Merge feed rows into the municipality history at ``table``; ``delivery`` names them, also when they are merged again.

    The table keeps the lines with a municipality's attributes and, for each
    month by itself, where they change.  A late line can therefore split a
    period, or join two, by changing its own month alone.
    """
    spark, lines, starts = deliveries.sparkSession, f"{table}/linhas", f"{table}/inicios"
    new = attribute_lines(deliveries).select("*", month_of("dt_leitura"))
    merge_months(new, DataFrame.distinct, lines, delivery)
    months = [r[0] for r in new.select(MONTH).distinct().collect()]  # as many as the calendar has
    stored = spark.read.schema(new.schema).parquet(lines).where(F.col(MONTH).isin(months))
    (version_starts(stored, [_CODE, MONTH]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(starts))


def read_municipalities(spark: SparkSession, table: str) -> DataFrame:
    """The validity periods in the history at ``table``; a month that begins as the one before it ended opens none."""
    starts = spark.read.parquet(f"{table}/inicios")
    before = F.lag("attrs").over(Window.partitionBy(_CODE).orderBy("dt_leitura", "key"))
    changes = starts.withColumn("before", before).where(F.isnull("before") | (F.col("attrs") != F.col("before")))
    return validity_periods(changes)


def _by_year(feed: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """The feed's rows by the year of their arrival."""
    year = F.year("ts_recebimento")
    for own in feed.select(year.alias("year")).distinct().dropna().orderBy("year").collect():
        yield str(own.year), feed.where(year == own.year)


def municipality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of each municipality's name, state and population, merged year by year."""
    table = scratch_path(spark, "municipalities")
    for year, deliveries in _by_year(read_table(spark, tables_dir, "isolation_feed")):
        merge_municipalities(deliveries, table, year)
    return read_municipalities(spark, table)


def isolation_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current reading per municipality and day, later arrivals replacing earlier ones year by year."""
    table = scratch_path(spark, "latest-readings")
    for year, deliveries in _by_year(read_table(spark, tables_dir, "isolation_feed")):
        merge_months(current_readings(deliveries), keep_latest_readings, table, year)
    return spark.read.parquet(table).select(*LATEST_COLUMNS)
