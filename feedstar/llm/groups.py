"""Whole groups out of the sorted batches a task reads."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what a task makes of a large batch is not held at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups, with the row at which each group starts and the number of rows last.

    ``batches`` are sorted by ``keys``, whole numbers without NULLs.  A group
    cut by the end of a batch is completed from the next one, so a task holds
    one batch and one group at a time.
    """
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        starts = _starts(table, keys)
        if waiting and any(waiting[-1][k][-1] != table[k][0] for k in keys):
            yield _with_starts(waiting, keys)
            waiting = []
        if len(starts) > 1:
            waiting.append(table.slice(0, starts[-1]))
            yield _with_starts(waiting, keys)
            waiting = []
        waiting.append(table.slice(starts[-1]))
    if waiting:
        yield _with_starts(waiting, keys)


def _starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _with_starts(tables: list[pa.Table], keys: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.concat_tables(tables)
    return table, np.append(_starts(table, keys), table.num_rows)
