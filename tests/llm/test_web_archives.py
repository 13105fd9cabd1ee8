"""Pages written to archives and read back, with payloads that contain archives themselves."""

import base64
import hashlib

import numpy as np
import pytest

from feedstar.llm.web_archives import BLANK, VERSION_LINE, archived_pages, reachable, read_archive, write_archive

# A made-up record, whole in itself, to stand inside a page.
INNER = f"{VERSION_LINE}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello{BLANK}"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip_of_odd_pages(spark, tmp_path, compression):
    payloads = [None, "", "<p>é</p>", "<p>é</p>", INNER, INNER * 3 + "end", VERSION_LINE, f"a{VERSION_LINE}{VERSION_LINE}b", "WWARC/1.0\r",
                BLANK, "long " * 100_000 + INNER, "<p>é</p>", *[f"page {i} {INNER if i % 3 else ''}" for i in range(400)]]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nX: é", p, "x", 1) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string, digest string, bytes int")
    write_archive(pages.repartition(3), f"{tmp_path}/archive", compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_archive(spark, f"{tmp_path}/archive").collect()
        stored = read_archive(spark, f"{tmp_path}/archive", with_payload=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {int(r.record_id): (r.payload_bytes, r.payload_digest, r.record_type, int(r.refers_to) if r.refers_to else None) for r in rows}
    largest = {digest(p): i for i, p in enumerate(payloads)}
    assert got == {i: (len((p or "").encode()), digest(p), "response" if largest[digest(p)] == i else "revisit",
                       None if largest[digest(p)] == i else largest[digest(p)]) for i, p in enumerate(payloads)}


    assert {int(r.record_id): r.payload for r in stored} == {
        i: (p or "").encode() if largest[digest(p)] == i else None for i, p in enumerate(payloads)}


def test_damaged_payloads_are_found(spark, tmp_path):
    # made-up damage: one letter of a plain payload and one of a payload that holds a record itself
    pages = spark.createDataFrame([(1, "u", "plain text"), (2, "u", f"{INNER}inner text"), (3, "u", f"{INNER}sound")], "page_id long, url string, html string")
    write_archive(pages.coalesce(1), f"{tmp_path}/archive", compression="none")
    file, = (tmp_path / "archive").glob("part-*")
    (tmp_path / "damaged").write_bytes(file.read_bytes().replace(b"plain text", b"plain_text").replace(b"inner text", b"inner_text"))
    rows = read_archive(spark, f"{tmp_path}/damaged").collect()
    assert {r.record_id: r.payload_digest == r.stated_digest for r in rows} == {"1": False, "2": False, "3": True}
    assert {r.record_id: r.payload_digest for r in rows}["2"] == digest(f"{INNER}inner_text")


def test_repeated_rows_missing_ids_and_small_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "same"), (1, None, "same"), (None, "u", "same"), (2, "u", "tiny"), (3, "u", "tiny")],
                                  "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/archive", min_revisit_bytes=5)
    rows = read_archive(spark, f"{tmp_path}/archive").collect()
    assert sorted(r.record_id for r in rows) == ["", "1", "1", "2", "3"]
    assert {(r.record_type, r.refers_to, r.payload_bytes) for r in rows} == {("response", "", 4)}
    write_archive(pages.where("false"), f"{tmp_path}/empty")
    assert read_archive(spark, f"{tmp_path}/empty").count() == 0


def test_only_the_chain_from_the_start_is_reachable():
    begin, successor = np.array([0, 4, 10, 15, 20]), np.array([10, 20, 20, -1, 30])
    assert reachable(begin, successor).tolist() == [0, 2, 4]
    assert reachable(begin + 1, successor).tolist() == []


def test_pages_table(spark, tmp_path):
    spark.createDataFrame([(1, "u", "x"), (4, "v", "x")], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()) == [
        (1, 1, digest("x"), "revisit", 4), (4, 1, digest("x"), "response", None)]
