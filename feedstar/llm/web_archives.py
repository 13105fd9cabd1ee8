"""Web archives (WARC) written from pages and read back in parallel.

Pages with equal payloads are stored once: the one with the largest id is a
response, the others are revisits that refer to it.

An archive is read in splits at every occurrence of the version line that
begins a record.  A payload may contain that line too, so each occurrence is
only a candidate.  Tasks emit where each candidate begins and where, by its
stated length, the next record must begin.  Pointer jumping from the start of
the file then keeps the candidates on the chain of real boundaries.  Only then is it
known which stretches make up a payload that was cut, and these are put together
again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.storage import exists
from ..sources.tables import read_table
from ..workspace import scratch_path
from .groups import whole_groups

VERSION_LINE = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
#: Payloads of fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 0

RECORD = ("record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, "
          "stated_digest string")
#: A record with where its payload lies: the stretches it covers, and the bytes before it in the first.
PLACED = f"{RECORD}, skip long, parts array<long>"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, five digits of which are ten hexadecimal ones."""
    sha1 = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha1, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES, compression: str = "gzip") -> None:
    """Write one record for each row of ``pages`` to archive files under ``path``.

    Compressed files take a third of the space; uncompressed ones (``"none"``)
    can be read in several splits each.

    A NULL payload is empty.  Line breaks in addresses are escaped.  Rows
    that share both id and payload are all responses or all revisits; a row
    without an id is always a response.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumns({"bytes": F.octet_length("payload"), "digest": payload_digest(F.col("payload").cast("binary"))})
    shared = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("stored"), F.count("id").alias("n"))
              .where("n > 1").select("digest", "stored"))
    revisit = F.coalesce(F.col("id") != F.col("stored"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(BLANK))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    page = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(value).cast("string"), F.lit("")), F.lit(">"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(VERSION_LINE), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page("id")), line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                                 line("WARC-Refers-To", page("stored")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length("block"), F.lit(BLANK), "block")
    joined = rows.join(shared, "digest", "left").withColumn("block", block)
    joined.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", compression).text(path)


def _field(head: str, name: str) -> Column:
    return F.regexp_extract(head, rf"(?m)^{name}: *<?(?:urn:page:|sha1:)?([^>\r\n]*)", 1)


def reachable(begin: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Positions in ``begin`` (ascending) on the chain that starts at 0 and follows ``successor``."""
    n = len(begin)
    at = np.minimum(np.searchsorted(begin, successor), n - 1)
    jump = np.append(np.where((begin[at] == successor) & (successor > begin), at, n), n)
    kept = np.zeros(n + 1, bool)
    kept[:1] = begin[:1] == 0
    while (jump != n).any():
        kept[jump[kept]] = True
        jump = jump[jump]
    return np.flatnonzero(kept[:n])


def _stretches(spark: SparkSession, path: str) -> DataFrame:
    """What lies between version lines, numbered in the order of the scan."""
    return spark.read.option("lineSep", VERSION_LINE).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("nth"))


def _chained(stretches: DataFrame) -> DataFrame:
    """The records on each file's chain, in the columns of ``PLACED``; digests are measured where one stretch holds the payload."""
    found = stretches.withColumns({"size": F.octet_length("value").cast("bigint"), "head": F.substring_index("value", BLANK, 1)})
    found = found.withColumn("http", F.substring_index(F.substring_index("value", BLANK, 2), BLANK, -1)).withColumns({
        "stated": F.coalesce(_field("head", "Content-Length").try_cast("bigint"), F.lit(-1)),
        "before": (F.octet_length("head") + len(BLANK)).cast("bigint"), "http_size": F.octet_length("http") + len(BLANK)})
    whole = F.col("size") == F.col("before") + F.col("stated") + len(BLANK)
    payload = F.substring(F.col("value").cast("binary"), (F.col("before") + F.col("http_size") + 1).cast("int"),
                          (F.col("stated") - F.col("http_size")).cast("int"))
    revisit = _field("head", "WARC-Type") == "revisit"
    narrow = found.select(
        "file", "split", "nth", "size", "stated", "before", (F.col("before") + F.col("http_size")).alias("skip"),
        *[F.when(F.col("stated") >= 0, _field("head", name)).alias(c) for c, name in (
            ("record_id", "WARC-Record-ID"), ("url", "WARC-Target-URI"), ("record_type", "WARC-Type"), ("refers_to", "WARC-Refers-To"),
            ("stated_digest", "WARC-Payload-Digest"))],
        F.when(revisit, _field("http", "Content-Length").try_cast("bigint"))
        .otherwise(F.col("stated") - F.col("http_size")).alias("payload_bytes"),
        F.when(revisit, _field("head", "WARC-Payload-Digest")).when(whole, payload_digest(payload)).alias("payload_digest"))
    columns = [field.split()[0] for field in PLACED.split(", ")][:-1]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["file"]):
            for lo, hi in zip(starts, starts[1:]):
                own = table.slice(lo, hi - lo)
                size, stated, before, nth = (own[c].to_numpy() for c in ("size", "stated", "before", "nth"))
                # A candidate begins with the version line that ended the stretch before it.
                begin = np.cumsum(size + len(VERSION_LINE)) - size - 2 * len(VERSION_LINE)
                successor = np.where(stated >= 0, begin + len(VERSION_LINE) + before + stated + len(BLANK), -1)
                kept = reachable(begin[1:], successor[1:]) + 1
                until = np.searchsorted(begin, successor[kept])
                parts = pa.array([nth[i:j] for i, j in zip(kept, until)], pa.list_(pa.int64()))
                yield from own.take(pa.array(kept)).select(columns).append_column("parts", parts).to_batches()

    return narrow.repartition("file").sortWithinPartitions("file", "split", "nth").mapInArrow(chain, PLACED)


def _with_payloads(records: DataFrame, stretches: DataFrame) -> DataFrame:
    """``records`` with their ``payload``, put together from the stretches it covers.

    A scan that cuts the files otherwise than the one that numbered the
    stretches is an error.
    """
    parts = records.select(F.col("parts")[0].alias("first"), F.posexplode("parts").alias("place", "nth"))
    found = parts.join(stretches.select("nth", "value"), "nth").groupBy("first").agg(
        F.array_sort(F.collect_list(F.struct("place", "value"))).alias("found"))
    text = F.array_join(F.transform("found", lambda part: part["value"]), VERSION_LINE).cast("binary")
    joined = records.join(found, F.col("parts")[0] == F.col("first"), "left").withColumn(
        "payload", F.substring(text, (F.col("skip") + 1).cast("int"), F.col("payload_bytes").cast("int")))
    return joined.withColumn("payload", F.when(F.octet_length("payload") == F.col("payload_bytes"), F.col("payload")).otherwise(
        F.raise_error(F.lit("the archive was cut otherwise when it was read again")).cast("binary")))


def read_archive(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of the archive files under ``path``.

    Columns: ``record_id``, ``url``, ``record_type``, ``refers_to`` (of
    revisits), the full payload's ``payload_bytes`` and ``payload_digest``, the
    ``stated_digest`` of the record's header and, with ``with_payload``, the
    ``payload`` of responses.  The digest of a response is measured, so it
    differs from the stated one if the payload is damaged.  A revisit has no
    payload, and its digest is the stated one.

    One task chains the records of a file and holds their offsets, but no
    payloads.  The records are stored in the session's checkpoint folder.
    """
    stretches, table = _stretches(spark, path), scratch_path(spark, "records")
    _chained(stretches).withColumn("cut", F.isnull("payload_digest")).write.partitionBy("cut").parquet(table)

    def stored(part: str) -> DataFrame:
        found = exists(spark, f"{table}/{part}")
        rows = spark.read.schema(PLACED).parquet(f"{table}/{part}" if found else table)
        return rows if found else rows.where("false")

    # Few payloads contain version lines.  They are read by themselves, so that Spark knows their size and sends them to the stretches if it is small.
    whole = stored("cut=false")
    cut = _with_payloads(stored("cut=true"), stretches).withColumn("payload_digest", payload_digest(F.col("payload")))
    columns = [field.split()[0] for field in RECORD.split(", ")]
    if not with_payload:
        return whole.select(columns).unionByName(cut.select(columns))
    responses = _with_payloads(whole.where("record_type <> 'revisit'"), stretches)
    revisits = whole.where("record_type = 'revisit'").withColumn("payload", F.lit(None).cast("binary"))
    columns.append("payload")
    return responses.select(columns).unionByName(cut.select(columns)).unionByName(revisits.select(columns))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and return what it holds of each page."""
    path = scratch_path(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    page = lambda c: F.col(c).try_cast("bigint")
    return read_archive(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                            page("refers_to").alias("refers_to"))
