"""Operators over delivered lines, identified by file name and line number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_ID = ("nm_arquivo", "nr_linha")


def distinct_lines(df: DataFrame, line_id: Sequence[str] = LINE_ID) -> DataFrame:
    """Keep one copy of every delivered line.

    A line loaded twice appears as identical rows with the same file name and
    line number, so deduplicating on the line identity is enough.  The
    shuffle is keyed on the identity, which spreads evenly: no identity has
    more than a handful of copies.
    """
    return df.dropDuplicates(list(line_id))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              values: Sequence[str]) -> DataFrame:
    """Per key, the ``values`` of the row that comes last by ``order``.

    Implemented as ``max`` over a struct whose leading fields are the
    ordering columns: a single aggregation with a map-side partial
    step, so a key holding a large share of the rows is reduced on every
    executor before the shuffle instead of being gathered into one task.
    Ties on ``order`` are broken by the values themselves.
    """
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"v_{c}") for c in values])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    return latest.select(*keys, *[F.col(f"__latest.v_{c}").alias(c) for c in values])


def repeated_lines(df: DataFrame, table: str, line_id: Sequence[str] = LINE_ID) -> DataFrame:
    """Line identities that occur more than once, with their number of occurrences."""
    return (df.groupBy(*line_id).agg(F.count(F.lit(1)).alias("qt_ocorrencias"))
            .where(F.col("qt_ocorrencias") > 1)
            .select(F.lit(table.lower()).alias("tabela"), *line_id, "qt_ocorrencias"))
