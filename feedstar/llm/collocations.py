"""Word sequences that occur together far more often than their parts suggest.

Sequences are counted in passes, as a count is never above that of any part.  The
second pass counts pairs of frequent words only, the third the longer sequences
made of frequent pairs.  What is frequent is told to tasks by a bit filter of
fixed size: a false hit costs work and changes no count.

The counts then form streams that are sorted by their first words (prefix order)
and by their last words (suffix order).  Sequences are merged in lockstep with
the streams of shorter ones, which gives the counts of the left and right part
of every cut, and of every sequence's extensions by a word on either side.
These are sort-merge joins of Spark; no table of counts is held in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import scratch_path

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: A sequence goes if a longer one around it has this share of its occurrences, in percent.
ABSORBED = 100
NO_LANGUAGE = "und"
#: Bits of the filter that tasks get.
FILTER_BITS = 1 << 27
#: Bytes of text whose sequences a task counts at once.
CHUNK = 8 << 20
#: Partial lists that a language's best sequences are picked from.
SHARDS = 64

# Marks that end a piece become ".", which is therefore never part of a word.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_ENDS + bytes(range(65, 91)) + b"\t", b"." * len(_ENDS) + bytes(range(97, 123)) + b" ")
_MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)

COUNTS = "lang string, phrase string, n int, count bigint"


def _places(hashes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """The filter bit of sequences whose words have these hashes, the language's first."""
    mixed = np.zeros(len(hashes[-1]), np.uint64)
    for own, multiplier in zip(hashes, _MULTIPLIERS):
        mixed = (mixed ^ own) * multiplier
        mixed ^= mixed >> np.uint64(31)
    return (mixed % np.uint64(bits)).astype(np.int64)


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def count_sequences(lang: str, text: bytes, lengths: Sequence[int], known: tuple[int, np.ndarray] | None = None) -> Iterator[tuple[list[bytes], int, np.ndarray]]:
    """``(phrases, n, counts)`` for each of ``lengths`` words: the distinct sequences within pieces of ``text``.

    ``known`` has the number of words in the sequences that a filter tells, and
    the filter.  Sequences with a part that it rules out are left out.
    """
    words = text.translate(_PLAIN).replace(b".", b" . ").split()
    distinct = list(dict.fromkeys([b".", *words]))
    numbers = dict(zip(distinct, range(len(distinct))))
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    inside = ids > 0
    told = 1
    if known:
        told, bits = known
        hashes, own = _hashes(distinct), _hashes([lang.encode()])
        starts = max(len(ids) - told + 1, 0)
        place = _places([np.broadcast_to(own, starts), *[hashes[ids[i:starts + i]] for i in range(told)]], len(bits) * 8)
        hit = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
        for i in range(told):
            hit &= inside[i:starts + i]
        inside = hit
    # Sequences of each length by the place of their first word; ``kind`` tells equal ones of the length before.
    at, kind = np.flatnonzero(inside), None
    for n in range(told, max(lengths) + 1):
        if n > told:
            # A longer sequence needs its last ``told`` words inside, too.
            ahead = at + n - told
            longer = ahead < len(inside)
            longer[longer] = inside[ahead[longer]]
            at, kind = at[longer], kind[longer]
            key = kind * len(distinct) + ids[at + n - 1]
        else:
            key = ids[at]
            for i in range(1, n):
                key = np.unique(key, return_inverse=True)[1] * len(distinct) + ids[at + i]
        _, first, kind, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        if n in lengths:
            yield [b" ".join(words[i:i + n]) for i in at[first].tolist()], n, counts


def _partial_counts(texts: DataFrame, lengths: Sequence[int], known=None) -> DataFrame:
    """Counts of the sequences in chunks of text; ``known`` as in :func:`count_sequences`, the filter broadcast."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, sizes = defaultdict(list), defaultdict(int)

        def counted(lang: str) -> Iterator[pa.RecordBatch]:
            text = b".".join(waiting.pop(lang))
            sizes.pop(lang)
            for phrases, n, counts in count_sequences(lang, text, lengths, known and (known[0], known[1].value)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(phrases), n, np.int32)), pa.array(counts, pa.int64())], ["lang", "phrase", "n", "count"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py().encode()
                waiting[lang].append(text)
                sizes[lang] += len(text)
                if sizes[lang] >= CHUNK:
                    yield from counted(lang)
        for lang in list(waiting):
            yield from counted(lang)

    return texts.mapInArrow(count, COUNTS)


def _filter_of(frequent: DataFrame, bits: int) -> np.ndarray:
    """A filter with the bits of the given sequences set; the driver gets at most ``bits / 64`` numbers."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = [phrase.encode().split(b" ") for phrase in batch["phrase"].to_pylist()]
                langs = [lang.encode() for lang in batch["lang"].to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(_places([_hashes(langs), *map(_hashes, zip(*words))], bits))], ["place"])

    places = frequent.select("lang", "phrase").mapInArrow(place, "place bigint")
    by_word = places.groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("set")).toArrow()
    packed = np.zeros(bits // 64, np.int64)
    packed[by_word["at"].to_numpy()] = by_word["set"].to_numpy()
    return packed.view(np.uint8)


def sequence_counts(texts: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, filter_bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n, count)`` of all sequences found ``min_count`` times or more, and ``(lang, words)``, the words of each language.

    ``texts`` has the columns ``lang`` and ``text`` without NULLs.
    """
    spark, folder = texts.sparkSession, scratch_path(texts.sparkSession, "sequence-counts")
    words = _partial_counts(texts, [1]).groupBy("lang", "phrase", "n").agg(F.sum("count").alias("count"))
    words.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    frequent = [words.where(F.col("count") >= min_count)]
    for told, lengths in ((1, [2]), (2, list(range(3, longest + 1)))):
        if longest > told:
            bits = spark.sparkContext.broadcast(_filter_of(frequent[-1], filter_bits))
            (_partial_counts(texts, lengths, (told, bits)).groupBy("lang", "phrase", "n").agg(F.sum("count").alias("count"))
             .where(F.col("count") >= min_count).write.parquet(f"{folder}/after-{told}"))
            frequent.append(spark.read.parquet(f"{folder}/after-{told}"))
            bits.destroy()
    counts = frequent[0]
    for more in frequent[1:]:
        counts = counts.unionByName(more)
    return counts, words.groupBy("lang").agg(F.sum("count").alias("words"))


def with_parts(counts: DataFrame) -> DataFrame:
    """Every cut of every sequence in two, with the counts of both parts as ``l`` and ``r``.

    The cuts are merged with the shorter sequences, first in prefix order, then in
    suffix order.
    """
    shorter = counts.select("lang", "phrase", "count")
    cuts = (counts.where("n > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("n") - 1)).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    for side, name in (("left", "l"), ("right", "r")):
        stream = shorter.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
        cuts = cuts.hint("merge").join(stream, ["lang", side])
    return cuts


def with_scores(cuts: DataFrame, totals: DataFrame) -> DataFrame:
    """``cuts`` with the words of their language and their score; decimals hold the products exactly."""
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    scored = cuts.join(totals, "lang").withColumns({"over": exact("count") * exact("words"), "under": exact("l") * exact("r")})
    return scored.withColumn("score", F.expr("(over * 1000BD) div under")).drop("over", "under")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, min_count: int = MIN_COUNT,
                 top: int = TOP, absorbed: int = ABSORBED, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` sequences of two to ``longest`` words in each language.

    Words are in lower case (A-Z only) and lie between spaces and tabs; punctuation
    and line ends part a text into pieces, and sequences stay within one.  ``a``
    counts a sequence's occurrences, at least ``min_count``, ``n`` all words of the
    language.  Cut in two parts found ``l`` and ``r`` times, a sequence scores 1000 a n
    / (l r), rounded down; its lowest cut counts, of equal ones the first.  Sequences
    that mostly occur within a longer one are left out (see :data:`ABSORBED`).
    Equal scores are ordered by ``a``, then by the sequence's bytes.

    A NULL text is empty and a NULL language ``und``.  Repeated rows count each
    time.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts, totals = sequence_counts(texts, longest, min_count, filter_bits)
    path = scratch_path(docs.sparkSession, "cuts")
    with_parts(counts).write.parquet(path)
    cuts = docs.sparkSession.read.parquet(path)

    lowest = with_scores(cuts, totals).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("count").alias("a"), F.first("words").alias("n"))
    # What lies further out than one word occurs no more often than the extension by one.
    extended = (cuts.where("k = n - 1").select("lang", F.col("left").alias("phrase"), "count")
                .unionByName(cuts.where("k = 1").select("lang", F.col("right").alias("phrase"), "count"))
                .groupBy("lang", "phrase").agg(F.max("count").alias("extended")))
    kept = (lowest.hint("merge").join(extended, ["lang", "phrase"], "left").where(F.expr(f"extended IS NULL OR extended * 100 < a * {int(absorbed)}"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    shard = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARDS))).orderBy(*best)
    ranked = (kept.withColumn("rank", F.row_number().over(shard)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).where(F.col("rank") <= top))
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
