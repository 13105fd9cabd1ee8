"""Credential search against plain scans of the whole text. All credentials are made up for the tests."""

import hashlib
import re
import string

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedstar.llm import secret_scan
from feedstar.llm.secret_scan import ASSIGN, find_secrets, secret_spans, token_checksum

FRAGMENTS = ["password", "PassWd=", "token", "secret: ", "api_key", "ApiKey", '"', " ", ":", "=", "'", "AKIA", "AKIAABCDEFGH1234",
             "abcd1234", "0123456789abcdef", "f" * 17, "x", "é", "İ", "ſecret=abcdefghijk", "\n", "toKen=aaaaaaaaaa", "-", "Z9"]


def whole_scan(text):
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_matches_equal_a_scan_of_the_whole_text(text):
    assert secret_spans(text) == whole_scan(text)


def test_tokens_count_only_with_a_valid_checksum():
    body = (string.ascii_letters + string.digits)[:30]
    good = f"ghp_{body}{token_checksum(body)}"
    bad = f"npm_{body}{'0' if good[-1] != '0' else '1'}{token_checksum(body)[1:]}"
    assert secret_spans(f"see {good} and {bad}x") == [("github", 4, 4 + len(good))]


def test_null_empty_and_long_texts(spark):
    long = "and the words " * 40_000 + "token = abcdefgh12"
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, long, "c"), (3, long, "c")], "doc_id long, text string, found string")
    rows = docs.select("doc_id", find_secrets(F.col("text")).alias("spans")).collect()
    assert [len(r.spans) for r in sorted(rows)] == [0, 0, 1, 1]


def test_digest_columns(spark, tmp_path):
    text = "token=abcdefgh " + "0123456789abcdef" * 2
    spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = sorted(secret_scan.document_secrets(spark, str(tmp_path)).collect())
    assert (first.n_assign, first.n_access, first.n_hex, first.spans) == (1, 0, 1, "assign:0:14,hex:15:47")
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert (second.spans, second.base_sha256) == ("", hashlib.sha256(b"").hexdigest())
