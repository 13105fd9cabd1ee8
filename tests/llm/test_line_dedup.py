"""Removal of shared lines against a direct count over the same rows."""

import hashlib
from collections import defaultdict

from feedstar.llm.line_dedup import document_shared_lines, drop_shared_lines

NOTICE = "This line, long enough to count, is shared by many"
OWN = "This line is just as long but stands in only one or two texts"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))


def direct(rows, min_documents=5):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    shared = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= min_documents}
    return [(i, "\n".join(line for line in (text or "").split("\n") if shared.get(key(line), i) == i)) for i, text in rows]


def rows():
    texts = [f"{NOTICE}\nstart {i}\n  {NOTICE.upper()}\t\n\n{OWN if i < 2 else 'short'}" for i in range(6)]
    texts += [None, "", NOTICE, f"É{NOTICE}", f"é{NOTICE}", "\n".join([NOTICE] * 3000), "\n"]
    return list(enumerate(texts))


def test_lines_above_the_threshold_stay_in_one_document(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in drop_shared_lines(docs).collect())
    assert got == direct(rows())


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    table = [(1, NOTICE, "a", 5), (1, NOTICE, "a", 5), (1, f"{NOTICE}\nother", "b", 6), (None, NOTICE, "c", 7)]
    table += [(i, NOTICE, "d", 8) for i in (2, 3, 4)]
    docs = spark.createDataFrame(table, "doc_id long, text string, key string, N_Lines int")
    kept = drop_shared_lines(docs)
    assert kept.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert {r.n_dropped for r in kept.collect()} == {0}
    more = docs.union(spark.createDataFrame([(5, NOTICE, "e", 9)], docs.schema))
    texts = sorted((str(r.doc_id), r.text) for r in drop_shared_lines(more).collect())
    assert texts == [("1", ""), ("1", ""), ("1", "other"), ("2", ""), ("3", ""), ("4", ""), ("5", NOTICE), ("None", NOTICE)]


def test_digest_columns_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame(rows(), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_lines, r.kept_sha256) for r in document_shared_lines(spark, str(tmp_path)).collect()}
    assert got == {i: ((rows()[i][1] or "").count("\n") + 1, hashlib.sha256(t.encode()).hexdigest()) for i, t in direct(rows())}
    assert drop_shared_lines(docs.where("false")).count() == 0
