"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns.  The last one returns the token ids of
every piece of every document and where they go in the training sequences.

``run(spark, tables_dir)`` applies all stages to the table ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.decontamination import phrase_matches, positional_index
from feedstar.llm.language import train
from feedstar.llm.line_dedup import drop_shared_lines
from feedstar.llm.near_duplicates import near_duplicate_groups
from feedstar.llm.packing import RANKS_FILE, TOKENIZER_FILE, pack, token_pieces
from feedstar.sources.tables import read_table
from feedstar.workspace import scratch_path


#: Least share of a text's visible characters that must be letters, each counted by how sure its language is.
#: Prose full of numbers, addresses or symbols has more than 0.1; tables of figures with a stray letter have less.
MIN_LANGUAGE = 0.1


def by_stored_row(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet files, as ``document`` under ``row``, which tells its file and its place there.

    Every scan of the files gives a row the same key, also where ids are missing or repeated.
    """
    file = docs.metadataColumn("_metadata")
    return docs.select(F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("nth")).alias("row"),
                       F.struct("*").alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are written in a language, by :data:`MIN_LANGUAGE`; NULL texts and texts without letters go.

    If no document has a language to learn from, every letter counts in full.
    """
    model = train(docs)
    size = lambda dropped: F.char_length(F.regexp_replace("text", dropped, ""))
    letters = F.try_divide(size(r"\P{L}+"), size(r"\s+"))
    written = docs.where(letters >= MIN_LANGUAGE)
    return written.where(model.predict(F.col("text"))["score"] * letters >= MIN_LANGUAGE) if model.labels else written


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that many share; ``n_chars`` follows the text."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    cleaned = drop_shared_lines(docs.select("doc_id", "text", others.alias("others")))
    length = F.char_length("text")
    return cleaned.select(*["text" if c == "text" else length.cast(kind).alias(c) if c == "n_chars" else F.col(f"others.`{c}`")
                            for c, kind in docs.dtypes])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or one without an id if none has any."""
    rows = by_stored_row(docs)
    key = F.struct(F.isnull("document.doc_id").alias("unnamed"), F.col("document.doc_id").alias("doc_id"), "row")
    groups = near_duplicate_groups(rows.select(key.alias("key"), "document.text"), "key")
    copies = groups.where(F.col("key") != F.col("component")).select("key.row")
    return rows.join(copies, "row", "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    rows = by_stored_row(docs)
    found = phrase_matches(positional_index(rows.select("row", "document.text"), "row"), read_table(spark, tables_dir, "benchmark"))
    return rows.join(found.where("n_hit > 0").select(F.col("id").alias("row")), "row", "left_anti").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids, training sequence and offset of every piece of every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, RANKS_FILE)]
    return pack(token_pieces(docs, *paths))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result before the next reads it."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
