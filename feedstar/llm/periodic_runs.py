"""Periodic runs: stretches of text that repeat the same few words over and over.

A run is a longest stretch of words in which words ``period`` apart are equal.
It is found from the suffixes of a text.  If two suffixes ``d`` words apart
share ``d`` words or more, the text between them repeats at once.

The pairs to look at come from a Kruskal-like union: neighbours in suffix order
are united by decreasing common prefix, and each class keeps its positions in
text order.  When two classes meet, positions that become neighbours in the
text are the nearest pair with exactly that common prefix, so each run shows up
once, at its first word and with its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def shared_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in an order that keeps equal beginnings together, and what each shares with the one before it.

    Prefixes are told apart by doubling: the class of twice as many words is that of its two halves.
    """
    n, size = len(words), 1
    classes = [np.unique(words, return_inverse=True)[1]]
    while size < n and classes[-1].max() < n - 1:
        second = np.zeros(n, np.int64)
        second[:n - size] = classes[-1][size:] + 1
        # A suffix that ends before its second half is a class of its own.
        classes.append(np.unique(classes[-1] * (n + 1) + second, return_inverse=True)[1])
        size *= 2
    order = np.argsort(classes[-1], kind="stable")
    before, after, shared = order[:-1], order[1:], np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(classes) - 1, -1, -1):
        a, b = before + shared, after + shared
        inside = np.flatnonzero((a < n) & (b < n))
        alike = inside[classes[level][a[inside]] == classes[level][b[inside]]]
        shared[alike] += 1 << level
    return order, np.r_[0, shared] if n else shared


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs with at least ``min_words`` words and ``min_periods`` (2 or more) periods, in order.

    ``words`` has a number for each word, the same for equal words.
    """
    if len(words) < min_words:
        return []
    # Suffixes one period apart share the run's length without one period.
    least = min(max(min_words - period, (min_periods - 1) * period) for period in range(1, min_words + 1))
    order, shared = shared_prefixes(words)
    links = np.flatnonzero(shared >= max(least, 1))
    links = links[np.argsort(-shared[links], kind="stable")]
    above: dict[int, int] = {}
    places: dict[int, list[int]] = {}

    def class_of(place: int) -> int:
        top = place
        while (up := above.get(top, top)) != top:
            top = up
        while place != top:
            above[place], place = top, above[place]
        return top

    runs = []
    for before, after, common in zip(order[links - 1].tolist(), order[links].tolist(), shared[links].tolist()):
        a, b = class_of(before), class_of(after)
        large, small = places.pop(a, None) or [a], places.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        above[b], places[a] = a, large
        for place in small:
            insort(large, place)
        own = set(small)
        for place in small:
            at = bisect_left(large, place)
            for first, second in ((at - 1, at), (at, at + 1)):
                if first < 0 or second == len(large) or (large[first] in own) == (large[second] in own):
                    continue
                start, period = large[first], large[second] - large[first]
                length = period + common
                if length >= max(min_words, min_periods * period) and (start == 0 or words[start - 1] != words[start + period - 1]):
                    runs.append((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                       min_periods: int = MIN_PERIODS) -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for each row of ``docs``, under the name of ``id_col`` for the id.

    Words are runs of characters other than ASCII white space.  ``runs`` lists the
    periodic runs by start, then period, with the words numbered from 0.
    ``collapsed`` has the words that no run repeats, joined by a space: of each
    run its first period stays, unless another run drops it.  A text without
    words, NULL included, has no runs and is empty when collapsed.  Repeated
    rows stay repeated.  Other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, collapsed = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
                runs = periodic_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_words, min_periods)
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                    counts.append(len(kept))
                else:
                    counts.append(len(words))
                found.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
                collapsed.append(b" ".join(words).decode())
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind), pa.array(collapsed, pa.string())],
                                             ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(find, f"id {kind}, n_words bigint, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def strongest(runs: Column | str) -> Column:
    """The run with the most periods, compared exactly; of equal ones the first.  NULL without runs."""
    none = F.lit(None).cast(RUNS[len("array<"):-1])
    return F.aggregate(runs, none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text of :func:`find_periodic_runs`: the number of runs, the strongest one and digests of the runs and of the text left."""
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    best = found.select(id_col, "runs", "collapsed", strongest("runs").alias("best"))
    return best.select(id_col, F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                       F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                       F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
