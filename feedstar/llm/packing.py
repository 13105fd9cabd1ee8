"""Packing of tokenised documents into training sequences of a fixed length.

Tasks tokenise documents and cut only those longer than a sequence.  Where the
pieces go is planned on the number of pieces of each length, so the plan's size
depends on the sequence length and not on the corpus:

1. pieces over a third of a sequence fit at most twice, and are matched
   greedily, the longest with the longest partner that still fits;
2. shorter pieces, from the longest down, go into the tightest gap left.

A piece then finds its place by its length and its number among the pieces of
that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from ..sources.tables import read_table
from ..workspace import scratch_path

CAPACITY = 1024
END_OF_TEXT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs between spaces whose token ids a task remembers.
REMEMBERED = 500_000
#: Pieces that a task hands on at once, which bounds the memory that their ids take.
PIECES_AT_ONCE = 4096


class TextEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    The tokenizer never joins a space to the visible character before it, so a
    text may be cut there and each distinct run encoded once, by the ranks of
    the same vocabulary, which takes a third of the time on short strings.
    Texts with special tokens or with white space before a space are encoded
    whole by the tokenizer.
    """

    def __init__(self, definition: str, ranks: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = tiktoken.Encoding("runs", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())})
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.runs: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if " " not in text:
            return self.whole(text)
        first, *rest = text.split(" ")
        if (not first or first[-1].isspace() or any(not run or run[-1].isspace() for run in rest[:-1])
                or any(token in text for token in self.special)):
            return self.whole(text)
        known = self.runs
        try:
            ids = list(map(known.__getitem__, rest))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for run in set(rest).difference(known):
                known[run] = np.array(self.merges.encode_ordinary(f" {run}"), "<u4").tobytes()
            ids = list(map(known.__getitem__, rest))
        return self.whole(first) + b"".join(ids)


def token_pieces(docs: DataFrame, tokenizer_path: str, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_OF_TEXT, with_ids: bool = True) -> DataFrame:
    """Every document's tokens and an end token, cut into pieces of at most ``capacity`` tokens.

    ``tokenizer_path`` and ``ranks_path`` hold one vocabulary, as a tokenizer's
    definition and as ranks.  The driver reads both and sends them to the tasks.
    Only the first piece of a document may be shorter.  A NULL text is empty and
    gives its end token alone.  Columns: the id, ``piece`` (from 0), ``start``,
    ``length``, ``ids_crc32`` and, with ``with_ids``, ``ids``: the token ids as
    little-endian unsigned 32-bit numbers, of which the checksum is taken.
    ``task`` and ``nth`` number the pieces of one length within a task.
    Repeated rows give repeated pieces; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as definition, open(ranks_path, encoding="ascii") as ranks:
        vocabulary = docs.sparkSession.sparkContext.broadcast((definition.read(), ranks.read()))
    fields = [T.StructField("id", docs.schema[id_col].dataType)] + [T.StructField(n, T.LongType()) for n in
              ("piece", "start", "length", "ids_crc32", "task", "nth")]
    if with_ids:
        fields.append(T.StructField("ids", T.BinaryType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = TextEncoder(*vocabulary.value), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, places, ids = [], [], []
            for place, text in enumerate(batch.column(1)):
                data = encode(text.as_py() or "") + end
                n = len(data) // 4
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity)
                    own = data[4 * start:4 * stop]
                    rows.append((piece, start, stop - start, zlib.crc32(own), task, seen[stop - start]))
                    seen[stop - start] += 1
                    places.append(place)
                    if with_ids:
                        ids.append(own)
                if len(rows) >= PIECES_AT_ONCE or place + 1 == batch.num_rows:
                    columns = [batch.column(0).take(pa.array(places))] + [pa.array(c, pa.int64()) for c in zip(*rows)]
                    yield pa.RecordBatch.from_arrays(columns + ([pa.array(ids, pa.binary())] if with_ids else []),
                                                     [f.name for f in fields])
                    rows, places, ids = [], [], []

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, T.StructType(fields)).withColumnRenamed("id", id_col)


def packing_plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: rows of ``(length, first, n, sequence, offset)``.

    The ``n`` pieces of that length from number ``first`` on go to the sequences
    from ``sequence`` on, one each, at ``offset``.  ``counts`` has the number of
    pieces of each length; the steps depend on the lengths, not on the numbers.
    """
    left = {length: n for length, n in counts.items() if n}
    total, plan, sequences = dict(left), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        plan.append((length, total[length] - left[length], n, sequence, offset))
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            gaps.setdefault(gap, []).append((sequence, n))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= min(length, capacity - length) and left[p] > (p == length)), None)
            if partner is None:
                n = left[length]
            elif partner == length:
                n = left[length] // 2
            else:
                n = min(left[length], left[partner])
            place(length, n, sequences, 0)
            if partner:
                place(partner, n, sequences, length)
            leave(capacity - length - (partner or 0), sequences, n)
            sequences += n
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                n = -(-left[length] // (capacity // length))
                gap, first, sequences = capacity, sequences, sequences + n
            else:
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
            each = min(gap // length, left[length])
            filled = min(n, left[length] // each)
            for k in range(each):
                place(length, filled, first, capacity - gap + k * length)
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, n - filled)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` of :func:`token_pieces` with ``sequence_id`` and ``offset`` in place of ``task`` and ``nth``.

    The pieces are written to the session's checkpoint folder first, so that a
    task that runs again cannot number them otherwise.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Spark knows the size of a written table, and does not shuffle the pieces to join them with a small one.
    path = scratch_path(spark, "piece-counts")
    counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).write.parquet(path)
    counts = spark.read.parquet(path)
    plan = packing_plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    lengths, firsts, _, sequences, offsets = np.array(sorted(plan), np.int64).reshape(-1, 5).T

    @pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        found = np.zeros(len(length), np.int64)
        for own in length.unique():
            lo, hi = np.searchsorted(lengths, own), np.searchsorted(lengths, own, "right")
            rows = (length == own).to_numpy()
            found[rows] = lo + np.searchsorted(firsts[lo:hi], number[rows].to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[found] + number.to_numpy() - firsts[found], "offset": offsets[found]})

    placed = pieces.join(counts.drop("n"), ["length", "task"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth")], "place.*")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids, training sequence and place of every piece of every document, with as few sequences as the plan finds."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, RANKS_FILE)]
    return pack(token_pieces(read_table(spark, tables_dir, "documents"), *paths))
