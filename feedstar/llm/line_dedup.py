"""Removal of lines that many documents share, such as menus, notices and signatures.

Lines are exploded, normalised and hashed, and the documents of each hash
counted.  A line above the threshold is dropped everywhere but in one
document, and the other lines are put together again by position.  Only
hashes and positions are shuffled for this; a text moves once, to meet the
positions it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import scratch_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter unchanged."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines found in at least ``min_documents`` documents.

    Lines are compared by key: without white space at either end, A-Z in lower
    case.  Keys under ``min_chars`` characters are kept.  The document with the
    largest id keeps its copies of a shared line.  The rows keep all their
    columns; ``n_lines`` (before dropping) and ``n_dropped`` are added, or
    replace columns of those names.

    A NULL or empty text is one empty line and comes back empty.  Rows with the
    same id count as one document.  A row without an id counts for no line and
    loses none.
    """
    carried = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in carried if c != text_col] or [F.lit(None)]).alias("row"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    key = F.btrim("line", F.lit(WHITE_SPACE))
    lines = (rows.where(F.col("id").isNotNull())
             .select("id", "version", F.posexplode(F.split(lower_ascii(F.col("text")), "\n", -1)).alias("position", "line"))
             .select("id", "version", "position", key.alias("key")).where(F.char_length("key") >= min_chars)
             .select("id", "version", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = (lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
              .where(F.col("documents") >= min_documents).select("h1", "h2", "keeper"))
    # Read back from storage, the shared lines meet all lines in a join whose hot keys Spark can split.
    path = scratch_path(docs.sparkSession, "shared-lines")
    shared.write.parquet(path)
    dropped = (lines.join(docs.sparkSession.read.parquet(path), ["h1", "h2"]).where(F.col("id") != F.col("keeper"))
               .groupBy("id", "version").agg(F.collect_set("position").alias("dropped")))
    # The one-element array evaluates the split once, however many positions are looked up in it.
    kept = F.transform(F.array(F.split("text", "\n", -1)), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"), lambda i: all_lines[i]), "\n"))[0]
    cleaned = rows.join(dropped, ["id", "version"], "left").select(
        "row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(F.split("text", "\n", -1)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in carried],
                          "n_lines", "n_dropped")


def document_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because other documents have them too, and what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
