"""Removal of long byte strings that occur more than once in a corpus.

Each string of ``length`` bytes is assigned to an anchor: of the short grams
inside it, the one with the smallest hash.  Equal strings have equal anchors at
equal distances, so only strings with the same anchor need comparing, and one
row for each anchor replaces one for each byte.

An anchor's strings overlap in one region of text.  Regions that occur twice
as a whole repeat everywhere.  Others can repeat in part.  The text on either
side of their anchors is put in suffix order.  Shared prefixes in that order
tell which strings around an anchor occur elsewhere.

Suffix order needs all regions around one gram in one task.  A gram that stands
in too many different regions, such as part of a common phrase, is left out of
it: the strings around it are hashed and counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import remove_scratch, scratch_path
from .groups import pieces, whole_groups
from .suffixes import suffix_order

LENGTH = 200
GRAM = 32
#: Different regions around one gram that a task puts in order.
MOST_REGIONS = 10_000
#: Texts cut at once; a batch can hold thousands, and what is kept of them takes as much memory again.
TEXTS_AT_ONCE = 64
_MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_BYTES = np.random.default_rng(8).integers(0, 1 << 63, 256, dtype=np.uint64)

ANCHORS = "begin int, before int, more int, gram bigint, region bigint"


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MULTIPLIERS[14]
    return hashes ^ (hashes >> np.uint64(29))


def _gram_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> dict[int, np.ndarray]:
    """A hash of the grams that begin at each byte, for sizes that are powers of two."""
    hashes, size, found = _BYTES[data], 1, {}
    while size <= max(sizes):
        if size in sizes:
            found[size] = hashes
        if len(hashes) > size:
            hashes = hashes[:-size] * _MULTIPLIERS[size.bit_length()] + hashes[size:]
        size *= 2
    return found


def anchors(text: bytes, length: int = LENGTH) -> np.ndarray:
    """One column for each anchor of ``text``: rows ``begin``, ``before``, ``more``, ``gram`` and ``region``.

    The anchor is ``before`` bytes after ``begin``.  Its strings start at ``begin``
    and the ``more`` bytes after it.  ``gram`` and ``region`` are hashes of the
    anchor and of the text that the strings cover.
    """
    strings = len(text) - length + 1
    if strings < 1:
        return np.empty((5, 0), np.int64)
    half = 1 << (length - 1).bit_length() - 1
    hashes = _gram_hashes(np.frombuffer(text, np.uint8), (GRAM, half))
    grams, halves = _mixed(hashes[GRAM]), hashes[half]
    # The smallest hash, and the first of equal ones, by the position in the low bits.
    lowest, reach, width = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[begin[1:], strings] - 1
    before, more, region = at[begin] - begin, last - begin, np.zeros(len(begin), np.uint64)
    for part in (halves[begin], halves[begin + length - half], halves[last], halves[last + length - half], before.astype(np.uint64), more.astype(np.uint64)):
        region = _mixed(region * _MULTIPLIERS[13] + part)
    return np.stack([begin, before, more, grams[at[begin]].view(np.int64), region.view(np.int64)])


def repeated_strings(texts: list[bytes], before: np.ndarray, more: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> list[list[dict]]:
    """Which bytes of each region lie in strings that another region of its group has too, as merged spans.

    The regions of a group have the same gram, ``before`` bytes after their
    begin.  ``starts`` has the first region of each group and their number last.
    """
    n = len(texts)
    right, right_shared = suffix_order([t[b:] for t, b in zip(texts, before)], starts)
    left, left_shared = suffix_order([t[:b][::-1] for t, b in zip(texts, before)], starts)
    edges = np.zeros((n, int(max(more, default=0)) + length + 2), np.int32)
    after_class, before_class = np.empty(n, np.int64), np.empty(n, np.int64)
    for back in range(length - GRAM + 1):
        rows = np.flatnonzero((before - more <= back) & (back <= before))
        # Strings that begin ``back`` bytes before the anchor are equal if both sides of it are.
        after_class[right] = np.cumsum(right_shared < length - back)
        before_class[left] = np.cumsum(left_shared < back)
        _, same, count = np.unique(after_class[rows] * (n + 1) + before_class[rows], return_inverse=True, return_counts=True)
        twice = rows[count[same] > 1]
        edges[twice, before[twice] - back] += 1
        edges[twice, before[twice] - back + length] -= 1
    covered = np.cumsum(edges, axis=1, out=edges) > 0
    change = np.diff(covered.astype(np.int8), axis=1, prepend=0)
    spans: list[list[dict]] = [[] for _ in range(n)]
    for (row, start), (_, end) in zip(np.argwhere(change > 0), np.argwhere(change < 0)):
        spans[row].append({"start": int(start), "end": int(end)})
    return spans


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                         most_regions: int = MOST_REGIONS) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for each row of ``docs``, under the name of ``id_col`` for the id.

    Every byte in a string of ``length`` UTF-8 bytes that begins anywhere else too,
    in the same text or another, is removed; ``kept`` has the others.  All copies
    go, the first included, and repeated rows are copies.  A NULL text is empty.
    ``length`` is at least twice the gram's.  Other columns are ignored.
    ``most_regions`` bounds what one task compares and does not change the result.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text.as_py(), length) for text in batch["text"]]
            places = pa.array(np.repeat(np.arange(len(found)), [f.shape[1] for f in found]))
            values = np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)
            columns = [pa.array(v, pa.int32() if i < 3 else pa.int64()) for i, v in enumerate(values)]
            yield pa.RecordBatch.from_arrays([batch["id"].take(places), batch["version"].take(places), *columns],
                                             ["id", "version", "begin", "before", "more", "gram", "region"])

    def stored(table: DataFrame, label: str) -> tuple[DataFrame, str]:
        path = scratch_path(spark, label)
        table.write.parquet(path)
        return spark.read.parquet(path), path

    # Counts are stored before they meet the anchors again, in joins whose hot keys Spark can split.
    anchored, anchors_path = stored(rows.mapInArrow(find, f"id {kind}, version bigint, {ANCHORS}"), "anchors")
    place = F.xxhash64("id", "version", "begin")
    regions, regions_path = stored(anchored.groupBy("gram", "region").agg(F.count(F.lit(1)).alias("alike"), F.min(place).alias("first")), "regions")
    grams, grams_path = stored(regions.groupBy("gram").agg(F.sum("alike").alias("n"), F.count(F.lit(1)).alias("kinds")).where("n > 1")
                               .select("gram", (F.col("kinds") > 1).alias("mixed")), "grams")
    kinds, kinds_path = stored(regions.join(grams, "gram").where("mixed OR alike > 1"), "shared-regions")
    shared, _ = stored(anchored.join(kinds, ["gram", "region"])
                       .select("id", "version", "begin", "before", "more", "gram", "alike", (F.col("mixed") & (place == F.col("first"))).alias("opens")), "shared-anchors")
    for path in (anchors_path, regions_path, grams_path, kinds_path):
        remove_scratch(spark, path)
    # A region that occurs twice repeats everywhere.
    whole = shared.where("alike > 1").select("id", "version", F.col("begin").alias("start"), (F.col("begin") + F.col("more") + length).alias("end"))
    # One region of each kind stands for all; a kind that occurs once is the one to be judged.
    opened = shared.where("opens").drop("opens")
    common, _ = stored(opened.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_regions).select("gram"), "common-grams")
    same_row = lambda other: rows["id"].eqNullSafe(other["id"]) & (rows["version"] == other["version"])

    def with_text(chosen: DataFrame) -> DataFrame:
        listed = chosen.groupBy("id", "version").agg(F.collect_list(F.struct("begin", "before", "more", "gram", "alike")).alias("regions"))
        return (rows.join(listed, same_row(listed)).select(rows["id"], rows["version"], "text", F.explode("regions").alias("r"))
                .select("id", "version", "r.*", F.substring("text", F.col("r.begin") + 1, F.col("r.more") + length).alias("text"))
                .dropDuplicates(["id", "version", "begin"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["gram"]):
            before, more = (table[c].to_numpy().astype(np.int64) for c in ("before", "more"))
            spans = repeated_strings(table["text"].to_pylist(), before, more, starts, length)
            single = table["alike"].to_numpy() == 1
            found = [(i, s["start"], s["end"]) for i in np.flatnonzero(single) for s in spans[i]]
            places, start, end = np.array(found, np.int64).reshape(-1, 3).T
            own = table.select(["id", "version"]).take(pa.array(places)).combine_chunks()
            begin = table["begin"].to_numpy()[places]
            yield from pa.table([own["id"], own["version"], pa.array(begin + start, pa.int32()), pa.array(begin + end, pa.int32())],
                                ["id", "version", "start", "end"]).combine_chunks().to_batches()

    partly = (with_text(opened.join(common, "gram", "left_anti")).repartition("gram").sortWithinPartitions("gram")
              .mapInArrow(compare, f"id {kind}, version bigint, start int, end int"))
    if not common.isEmpty():
        around, _ = stored(with_text(opened.join(common, "gram", "left_semi")), "common-regions")
        strings = around.withColumn("at", F.explode(F.sequence(F.lit(0), "more"))).select(
            "id", "version", "alike", "gram", (F.col("begin") + F.col("at")).alias("start"),
            F.xxhash64(F.substring("text", F.col("at") + 1, F.lit(length))).alias("string"))
        twice, _ = stored(strings.groupBy("gram", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "common-strings")
        partly = partly.unionByName(strings.where("alike = 1").join(twice, ["gram", "string"])
                                    .select("id", "version", "start", (F.col("start") + length).alias("end")))
    spans = whole.unionByName(partly).groupBy("id", "version").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, TEXTS_AT_ONCE):
            results = []
            for text, own in zip(batch["text"], batch["spans"]):
                text, kept, n_spans, done = text.as_py(), [], 0, 0
                for span in own.as_py() or []:
                    if span["start"] > done or not n_spans:
                        kept.append(text[done:span["start"]])
                        n_spans += 1
                    done = max(done, span["end"])
                kept = b"".join([*kept, text[done:]])
                results.append((len(text), len(text) - len(kept), n_spans, kept))
            columns = list(zip(*results)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["id"], *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = rows.join(spans, same_row(spans), "left").select(rows["id"], "text", "spans")
    return marked.mapInArrow(cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_col)


def document_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text that the corpus holds more than once, and what is left of it."""
    found = remove_repeated_text(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
