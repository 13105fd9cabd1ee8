"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's 64-bit fingerprint sums up its word shingles.  Two fingerprints
are linked if they differ in at most ``max_bits`` bits.  Cut into
``max_bits + 1`` blocks, two such fingerprints agree in at least one whole
block, so comparing within buckets of equal blocks misses no link.  In a
bucket, fingerprints are ordered by their number of set bits and cut into
tiles.  Tiles are compared with exclusive-or and bit counts, and pairs of
tiles whose set-bit counts lie further apart than ``max_bits`` are skipped.

Equal fingerprints are one row from the start.  A bucket passes on a spanning
forest of its links, never all pairs.  A bucket too large for one task is
split, each pair of its parts being a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..sources.tables import read_table
from ..workspace import scratch_path
from .groups import whole_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints in one tile, and in one part of a large bucket.
TILE = 1024
PART = 16 * TILE


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of ``text`` as a signed 64-bit number; 0 if it has no words.

    Words are runs without white space, with A-Z in lower case.  A bit is set
    if more than half of the shingles' hashes have it.  A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes, ones = map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.zeros(64, np.int64)
    for done in range(0, n, 1 << 16):
        part = np.fromiter(hashes, np.uint64, min(1 << 16, n - done))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, print)``: the id and :func:`simhash` of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(text.as_py(), shingle_words) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "print"])

    return docs.select(id_col, text_col).mapInArrow(hashed, f"id {docs.schema[id_col].dataType.simpleString()}, print bigint")


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each item's smallest linked item) after linking items ``a`` with items ``b``."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        if not (high != low).any():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def linked(prints: np.ndarray, max_bits: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the position of one that stands for all those linked with it, directly or not."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones, n = prints[order], ones[order].astype(np.int64), len(prints)
    root = np.arange(n)
    for i in range(0, n, tile):
        for j in range(i, n, tile):
            if ones[j] - ones[min(i + tile, n) - 1] > max_bits:
                break
            apart = np.bitwise_count(prints[i:i + tile, None] ^ prints[None, j:j + tile])
            a, b = np.nonzero(apart <= max_bits)
            root = _joined(root, a + i, b + j)
    out = np.empty(n, np.int64)
    out[order] = order[root]
    return out


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, part: int = PART) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one column ``print`` of distinct 64-bit numbers.
    """
    blocks, edges = max_bits + 1, [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    block = F.array(*[F.shiftrightunsigned("print", lo).bitwiseAND((1 << (hi - lo)) - 1 if hi - lo < 64 else -1)
                      for lo, hi in zip(edges, edges[1:])])
    keyed = prints.select("print", F.posexplode(block).alias("block", "value"))
    sizes = keyed.groupBy("block", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / part).cast("int")
    mine = F.pmod(F.xxhash64("print"), parts).cast("int")
    dealt = (keyed.join(sizes, ["block", "value"]).withColumns({"parts": parts, "mine": mine})
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("block", "value", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), "print"))
    keys = ["block", "value", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys):
            values = table["print"].to_numpy().view(np.uint64)
            src, dst = [], []
            for lo, hi in zip(starts, starts[1:]):
                own = values[lo:hi]
                root = linked(own, max_bits)
                tied = root != np.arange(hi - lo)
                src.append(own[tied])
                dst.append(own[root[tied]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (src, dst)], ["src", "dst"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component)`` per row of ``docs``, under the name of ``id_col`` for the id.

    ``component`` is the smallest id among all documents reachable over links
    of at most ``max_bits`` differing bits.  Texts without words, NULL
    included, have fingerprint 0 and link like any other.  Repeated rows stay
    repeated; a row without an id takes part but never names a component
    unless no linked row has an id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = marked.groupBy("print").agg(F.min("id").alias("first"))
    roots = component_roots(similar_fingerprints(prints.select("print"), max_bits))
    grouped = prints.join(roots, prints["print"] == roots["id"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    named = grouped.join(smallest, "root").select("print", "component")
    return marked.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, named by its smallest document id."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
