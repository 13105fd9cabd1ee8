"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by fast Hadamard transforms with random signs.  The axis that
a turned vector lies closest to, with its direction, is its hash.  Three such
hashes name a bucket; each vector enters the likeliest few buckets of several
tables, those of the axes it nearly chose included.  Only vectors that share a
bucket are compared, by their exact cosine.

Equal vectors are one row from the start.  Two vectors may share many buckets,
but their link counts in the first of them alone, so link counts are exact
without a list of links.  A bucket passes on its counts and the first vector that
each one reaches over its links, never all pairs.  One too large for a task is split, each pair of its
parts being a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..sources.tables import read_table
from ..workspace import scratch_path
from .groups import whole_groups

COSINE = 0.93
#: Hashes that name a bucket.  In 64 dimensions a table has two million buckets, so that few unlike vectors meet.
HASHES = 3
#: Of pairs with a cosine of 0.93 in 64 dimensions, these find 99.7%; of closer ones more.
TABLES = 6
PROBES = 4
#: Vectors that are hashed at once; few enough to stay in the processor's cache.
BLOCK = 512
#: Vectors in one tile, and in one part of a large bucket.
TILE = 1024
PART = 4 * TILE
#: Linked pairs whose buckets are looked through at once.
PAIRS = 1 << 15


def _turned(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The columns of ``vectors`` after three rounds of random signs and a Hadamard transform; their length is a power of two."""
    width, columns = vectors.shape
    for sign in signs:
        vectors, step = vectors * sign[:, None], 1
        while step < width:
            halves, both = vectors.reshape(-1, 2, step, columns), np.empty((width // (2 * step), 2, step, columns))
            np.add(halves[:, 0], halves[:, 1], out=both[:, 0])
            np.subtract(halves[:, 0], halves[:, 1], out=both[:, 1])
            vectors, step = both.reshape(width, columns), 2 * step
    return vectors / width ** 1.5


def _largest(values: np.ndarray, count: int) -> np.ndarray:
    """The rows of the ``count`` largest values of each column, in order; of equal ones the first."""
    values, columns, found = values.copy(), np.arange(values.shape[1]), np.empty((count, values.shape[1]), np.int64)
    for i in range(count):
        found[i] = values.argmax(axis=0)
        values[found[i], columns] = -np.inf
    return found


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The ``probes`` likeliest buckets of each unit vector in each table, as numbers that differ between tables."""
    if len(vectors) > BLOCK:
        return np.concatenate([buckets(vectors[i:i + BLOCK], tables, probes) for i in range(0, len(vectors), BLOCK)])
    rows, size = vectors.shape
    width = max(2, 1 << (size - 1).bit_length())
    vectors = np.pad(vectors, ((0, 0), (0, width - size))).T
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (tables, HASHES, 3, width))
    found = np.empty((rows, tables, probes), np.int64)
    for table in range(tables):
        names, cost = np.zeros((1, rows), np.int64), np.zeros((1, rows))
        for turn in range(HASHES):
            turned = _turned(vectors, signs[table, turn])
            axis = _largest(np.abs(turned), min(probes, width))
            chosen = np.take_along_axis(turned, axis, axis=0)
            # A bucket is the less likely, the further its axes are from the ones chosen first.
            missed = (np.abs(chosen[:1]) - np.abs(chosen)) ** 2
            names = (names[:, None] * 2 * width + 2 * axis + (chosen < 0)).reshape(-1, rows)
            cost = (cost[:, None] + missed).reshape(-1, rows)
            best = _largest(-cost, min(probes, len(cost)))
            names, cost = np.take_along_axis(names, best, axis=0), np.take_along_axis(cost, best, axis=0)
        # Short vectors can have fewer buckets than probes; the last one then stands for the rest.
        found[:, table] = np.pad(names, ((0, probes - len(names)), (0, 0)), mode="edge").T + table * (2 * width) ** HASHES
    return found


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lists scaled to length 1 in double precision, one after the other, and where each begins and the last ends."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    edges = np.r_[0, np.cumsum(column.value_lengths().to_numpy())].astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values):
        values /= np.repeat(np.maximum.reduceat(np.abs(values), edges[:-1]), np.diff(edges))
        values /= np.repeat(np.sqrt(np.add.reduceat(values * values, edges[:-1])), np.diff(edges))
    return values, edges


def listed_buckets(column: pa.ChunkedArray | pa.Array, tables: int = TABLES, probes: int = PROBES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`unit_vectors` of a column and their :func:`buckets`, whatever their lengths."""
    values, edges = unit_vectors(column)
    sizes, found = np.diff(edges), np.empty((len(column), tables, probes), np.int64)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        found[own] = buckets(values[edges[own][:, None] + np.arange(size)], tables, probes)
    return values, edges, found


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of each link from ``a`` to ``b``, and all that they were joined with before, the smallest of their ``roots``."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def compare(vectors: np.ndarray, own: np.ndarray, copies: np.ndarray, parts: np.ndarray, bucket: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector of a bucket, how many vectors it links with here first, and the place of the first one that it reaches over links.

    Each row stands for ``copies`` vectors and enters the buckets in ``own``.  If there are two ``parts``, only
    pairs across them are looked at.
    """
    n, across = len(vectors), parts.min() != parts.max()
    links, roots = np.zeros(n, np.int64), np.arange(n)
    for i in range(0, n, TILE):
        for j in range(i, n, TILE):
            near = vectors[i:i + TILE] @ vectors[j:j + TILE].T >= cosine
            if across:
                near &= parts[i:i + TILE, None] != parts[None, j:j + TILE]
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            a, b = a[a < b], b[a < b]
            _join(roots, a, b)
            for done in range(0, len(a), PAIRS):
                x, y = a[done:done + PAIRS], b[done:done + PAIRS]
                shared = own[x][:, :, :, None] == own[y][:, :, None, :]
                first = np.where(shared.any(axis=3), own[x], np.iinfo(np.int64).max).min(axis=(1, 2)) == bucket
                np.add.at(links, x[first], copies[y[first]])
                np.add.at(links, y[first], copies[x[first]])
    return links, roots


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = COSINE, tables: int = TABLES, probes: int = PROBES, part: int = PART) -> DataFrame:
    """``(id, n_links, component)`` for each row of ``vectors``, under the name of ``id_col`` for the id.

    Two vectors link if they have the same label and length and a cosine of at
    least ``cosine``.  ``n_links`` counts the others that a vector links with,
    ``component`` is the smallest id among all that it reaches over links.
    Repeated rows are vectors of their own.  A row links with nothing if it lacks
    an id or a label, or if its vector is NULL, empty, all zeros or holds a NULL or
    a number that is not finite.  Other columns are ignored.

    The work for a group of near copies grows with its square, as every link of
    every vector counts.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    path = scratch_path(spark, "vectors")
    (rows.where(usable).groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
     .withColumn("vector_no", F.monotonically_increasing_id()).write.parquet(path))
    distinct = spark.read.parquet(path)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, edges, found = listed_buckets(batch["vector"], tables, probes)
            starts = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * (tables * probes))
            yield pa.RecordBatch.from_arrays([batch["vector_no"], batch["label"], pa.array(np.diff(edges), pa.int32()),
                                              pa.ListArray.from_arrays(starts, pa.array(found.ravel()))], ["vector_no", "label", "size", "buckets"])

    label_kind = vectors.schema[label_col].dataType.simpleString()
    placed = (distinct.select("vector_no", "label", "vector").mapInArrow(place, f"vector_no bigint, label {label_kind}, size int, buckets array<bigint>")
              .select("vector_no", "label", "size", F.explode(F.array_distinct("buckets")).alias("bucket")))
    keys = ["label", "size", "bucket"]
    crowded = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("group", F.monotonically_increasing_id())
    crowded_path = scratch_path(spark, "crowded-buckets")
    crowded.write.parquet(crowded_path)
    parts = F.ceil(F.col("n") / part).cast("int")
    dealt = (placed.join(spark.read.parquet(crowded_path), keys).withColumns({"parts": parts, "mine": F.pmod(F.xxhash64("vector_no"), parts).cast("int")})
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("group", "bucket", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), "mine", "vector_no"))
    grouped = ["group", "one", "two"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, grouped):
            numbers, copies, mine, bucket = (table[c].to_numpy() for c in ("vector_no", "copies", "mine", "bucket"))
            (values, edges, own), found = listed_buckets(table["vector"], tables, probes), []
            for lo, hi in zip(starts, starts[1:]):
                vectors = values[edges[lo]:edges[hi]].reshape(hi - lo, -1)
                links, roots = compare(vectors, own[lo:hi], copies[lo:hi], mine[lo:hi], bucket[lo], cosine)
                tied = np.flatnonzero((links > 0) | (roots != np.arange(hi - lo)))
                if len(tied):
                    found.append((numbers[lo:hi][tied], links[tied], numbers[lo:hi][roots[tied]]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["vector_no", "links", "root"])

    linked_path = scratch_path(spark, "vector-links")
    (dealt.join(distinct.select("vector_no", "vector", "copies"), "vector_no").repartition(*grouped).sortWithinPartitions(*grouped)
     .mapInArrow(link, "vector_no bigint, links bigint, root bigint").write.parquet(linked_path))
    linked = spark.read.parquet(linked_path)
    counts = linked.groupBy("vector_no").agg(F.sum("links").alias("links"))
    roots = component_roots(linked.select(F.col("vector_no").alias("src"), F.col("root").alias("dst"))).withColumnRenamed("id", "vector_no")
    named = distinct.join(roots, "vector_no", "left").withColumn("root", F.coalesce("root", "vector_no"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    found = (named.join(smallest, "root").join(counts, "vector_no", "left")
             .select("label", "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    marked = rows.withColumn("usable", usable)
    same = (marked["label"] == found["label"]) & (marked["vector"] == found["vector"]) & marked["usable"]
    return marked.join(found, same, "left").select(
        marked["id"].alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", marked["id"]).alias("component"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near copies each embedding has under its label, and whether it is the one that stays."""
    found = similar_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))
