"""Benchmark passages in training documents, found through a positional inverted index.

The index is stored in segments, each over some documents: for every term the
ascending positions at which it occurs.  Passages are cut into windows of
consecutive words.  In each segment a window starts from the postings of its
rarest term, and the other terms' postings are intersected at their distance
from it, rarest first, so most windows end after one or two short lists.

The passages are the query set.  They are searched in blocks of bounded size,
each against the whole index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import scratch_path

WINDOW_WORDS = 10
#: Words by which a term may be off its place in a proximity match.
SLACK = 2
#: Words in one segment of the index, unless a single document has more.
SEGMENT_WORDS = 1 << 22
#: Characters of passages searched at once.
BLOCK_CHARS = 1 << 21

#: A-Z in lower case; digits, a-z and bytes of other alphabets as they are; the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_STRETCHES = "array<struct<start bigint, end bigint>>"
_SEGMENT = "first long, starts binary, terms binary, bounds binary, positions binary"


def terms(text: str | None) -> np.ndarray:
    """A 64-bit key for each word of ``text``."""
    words = (text or "").encode().translate(_WORD_BYTES).split(b" ")
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words if w), np.uint64)


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The positions of every term of every document, stored in the session's checkpoint folder.

    One row per segment.  ``ids`` are its documents, numbered from ``first``,
    and ``starts`` the position of each one's first word.  The occurrences of
    ``terms[i]`` are ``positions[bounds[i]:bounds[i + 1]]``.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            begin, parts, held = 0, [], 0
            for place, text in enumerate(batch.column(1), 1):
                parts.append(terms(text.as_py()))
                held += len(parts[-1])
                if held >= segment_words or place == batch.num_rows:
                    words = np.concatenate(parts)
                    positions = np.argsort(words, kind="stable").astype(np.uint32)
                    ordered = words[positions]
                    bounds = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
                    arrays = (np.cumsum([0, *map(len, parts)], dtype=np.int64), ordered[bounds],
                              np.append(bounds, len(ordered)).astype(np.uint32), positions)
                    ids = pa.array([batch.column(0).slice(begin, place - begin).to_pylist()], pa.list_(batch.column(0).type))
                    yield pa.RecordBatch.from_arrays([ids, pa.array([first])] + [pa.array([a.tobytes()]) for a in arrays],
                                                     ["ids", "first", "starts", "terms", "bounds", "positions"])
                    first, begin, parts, held = first + place - begin, place, [], 0

    path = scratch_path(docs.sparkSession, "positional-index")
    docs.select(id_col, text_col).mapInArrow(segments, f"ids array<{kind}>, {_SEGMENT}").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def passage_windows(passages: list[tuple[str, str | None]], window_words: int) -> list[tuple[np.ndarray, list[str]]]:
    """Each distinct window of the ``(id, text)`` passages with the ids that have it; a shorter text is one window."""
    owners: dict[bytes, set[str]] = defaultdict(set)
    for own, text in passages:
        words = terms(text)
        for i in range(max(len(words) - window_words + 1, min(len(words), 1))):
            owners[words[i:i + window_words].tobytes()].add(own)
    return [(np.frombuffer(window, np.uint64), sorted(own)) for window, own in owners.items()]


class Segment:
    """One segment of the index, open for searching."""

    def __init__(self, row: dict):
        self.ids, self.first = row["ids"], row["first"]
        self.starts = np.frombuffer(row["starts"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.bounds = np.frombuffer(row["bounds"], np.uint32)
        self.positions = np.frombuffer(row["positions"], np.uint32)

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.bounds[term]:self.bounds[term + 1]]

    def present(self, windows: list[np.ndarray]) -> list[np.ndarray | None]:
        """The place of each window's terms in ``terms``; None if one does not occur here."""
        if not len(self.terms):
            return [None] * len(windows)
        words, ends = np.concatenate(windows), np.cumsum([len(w) for w in windows])
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        missing = np.cumsum(np.r_[0, self.terms[place] != words])
        return [place[end - len(w):end] if missing[end] == missing[end - len(w)] else None for w, end in zip(windows, ends)]

    def matches(self, window: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the window's terms stand exactly, and where each is at most ``slack`` words off its place.

        Both are arrays of two rows, the positions of the first words and those
        after the last ones.  The places follow from the rarest term.  All
        terms lie in one document, though the window may reach over its edge if
        they moved inwards.
        """
        rare_first = np.argsort(self.bounds[window + 1] - self.bounds[window], kind="stable")
        rarest = self.postings(window[rare_first[0]]).astype(np.int64)
        document = np.searchsorted(self.starts, rarest, "right")
        start, low, high = rarest - rare_first[0], self.starts[document - 1], self.starts[document]
        first, last, exact = rarest, rarest, (start >= low) & (start + len(window) <= high)
        for place in rare_first[1:]:
            if not len(start):
                break
            found = self.postings(window[place]).astype(np.int64)
            nearest = lambda wanted: found[np.minimum(np.searchsorted(found, wanted), len(found) - 1)]
            want = start + place
            in_place = exact & (nearest(want) == want)
            at = np.where(in_place, want, nearest(np.maximum(want - slack, low)))
            near = (np.abs(at - want) <= slack) & (at >= low) & (at < high)
            start, low, high, exact = start[near], low[near], high[near], in_place[near]
            first, last = np.minimum(first[near], at[near]), np.maximum(last[near], at[near])
        spans = np.stack([first, last + 1])
        return spans[:, exact], spans[:, ~exact]


def phrase_matches(index: DataFrame, passages: DataFrame, id_col: str = "item_id", text_col: str = "text",
                   window_words: int = WINDOW_WORDS, slack: int = SLACK, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where the indexed documents repeat the passages; one row per document.

    Columns: ``id``, ``n_words``, ``n_hit`` (words inside an occurrence of a
    window), ``items`` (ids of the passages with an occurring window, as sorted
    strings), ``near_items`` (those with terms at most ``slack`` words off
    their places) and the stretches of words that either kind covers, ``hits``
    and ``near_hits``, by the number of their first word and of the one after
    their last.  Stretches of passages from different blocks may overlap.

    NULL texts have no words.  A passage without an id is listed as an empty
    string.  Without passages nothing is hit.  Other columns are ignored.
    """
    passages = passages.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("own"), F.col(text_col).alias("text"))
    chars = passages.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = (f"number long, id {kind}, n_words long, hits {_STRETCHES}, near_hits {_STRETCHES}, "
              "items array<string>, near_items array<string>")
    found = None
    for block in range(blocks):
        own = [tuple(r) for r in passages.where(F.pmod(F.xxhash64("own", "text"), F.lit(blocks)) == block).collect()]
        windows = index.sparkSession.sparkContext.broadcast(passage_windows(own, window_words))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                yield _document_matches(Segment(row), windows.value, slack)

        part = index.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("number").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "near_hits", "items", "near_items")])
    hit = F.aggregate("hits", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("reach")), lambda seen, run: F.struct(
        (seen["n"] + F.greatest(run["end"] - F.greatest(run["start"], seen["reach"]), F.lit(0))).alias("n"),
        F.greatest(seen["reach"], run["end"]).alias("reach")))["n"]
    return merged.select("id", "n_words", hit.alias("n_hit"), "items", "near_items", "hits", "near_hits")


def _stretches(spans: list[np.ndarray], starts: np.ndarray) -> list[list[dict]]:
    """For each document, the stretches of words inside any of ``spans``."""
    edges, found = np.zeros(starts[-1] + 1, np.int64), [[] for _ in starts[1:]]
    for first, after in spans:
        np.add.at(edges, first, 1)
        np.add.at(edges, after, -1)
    # A stretch ends with its document, where the next one may begin.
    hit = np.cumsum(edges[:-1]) > 0
    first = np.flatnonzero(hit & (np.r_[True, ~hit[:-1]] | np.isin(np.arange(len(hit)), starts)))
    after = np.flatnonzero(hit & (np.r_[~hit[1:], True] | np.isin(np.arange(1, len(hit) + 1), starts))) + 1
    for start, end, document in zip(first, after, np.searchsorted(starts, first, "right") - 1):
        found[document].append({"start": start - starts[document], "end": end - starts[document]})
    return found


def _document_matches(segment: Segment, windows: list[tuple[np.ndarray, list[str]]], slack: int) -> pa.RecordBatch:
    n, starts = len(segment.ids), segment.starts
    items: tuple[list[set[str]], list[set[str]]] = [set() for _ in range(n)], [set() for _ in range(n)]
    spans: tuple[list[np.ndarray], list[np.ndarray]] = [], []
    places = segment.present([window for window, _ in windows]) if windows else []
    for place, (_, own) in zip(places, windows):
        if place is None:
            continue
        for listed, covered, found in zip(items, spans, segment.matches(place, slack)):
            if found.size:
                covered.append(found)
            for document in np.unique(np.searchsorted(starts, found[0], "right") - 1):
                listed[document].update(own)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(segment.first, segment.first + n)), pa.array(segment.ids), pa.array(np.diff(starts)),
         *[pa.array(_stretches(covered, starts), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))) for covered in spans],
         *[pa.array([sorted(own) for own in listed], pa.list_(pa.string())) for listed in items]],
        ["number", "id", "n_words", "hits", "near_hits", "items", "near_items"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which ones."""
    found = phrase_matches(positional_index(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("bigint").alias("n_near_items"))
