"""Every stage on a small table whose documents are each made for one decision."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import STAGES, run
from feedstar.llm.packing import TOKENIZER_FILE

NOTICE = "A notice of more than forty characters under every page"
PASSAGE = "this passage of the benchmark has more than ten words to be found by"


def prose(i):
    return " ".join(f"word{i}{'abcdefghij'[k % 10]}{k}" for k in range(40))


@pytest.fixture()
def tables(spark, tmp_path):
    texts = {i: f"{prose(i)}\n{NOTICE}" for i in range(1, 9)}
    texts |= {20: prose(20), 21: f"{prose(20)} ", 22: prose(20).upper(), 30: f"{prose(30)} {PASSAGE} {prose(31)}", 40: "12 34", 41: None,
              42: "17 4 || 25.1 x 99 || 12 % 8.5 || 3 0 1 || 77 61", 50: f"{prose(50)} " * 400}
    rows = [(i, t, "en" if i % 2 else "de", "src", len(t or ""), "x", i) for i, t in texts.items()]
    rows += [(None, t, None, None, None, None, None) for t in (prose(60), prose(60), f"{prose(20)}  ", f"{prose(32)} {PASSAGE}")]
    rows.append((1, f"{prose(33)} {PASSAGE}", "en", "src", None, None, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component string, n_lines int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, tables, tmp_path):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        kept[name] = docs.collect()
    ids = lambda name: sorted(r.doc_id or 0 for r in kept[name])
    clean = [0, *range(1, 9), 20, 50]
    assert ids("language") == ids("lines") == sorted(clean + [0, 0, 0, 1, 21, 22, 30])
    lines = {(r.doc_id, r.text): r for r in kept["lines"]}
    assert lines[1, prose(1)].n_chars == len(prose(1)) and lines[8, f"{prose(8)}\n{NOTICE}"].n_lines == 8
    # Copies and leaks without an id go, and a leak that shares its id with a clean document goes alone.
    assert ids("near_duplicates") == sorted(clean + [0, 1, 30])
    assert ids("decontamination") == clean
    assert prose(1) in {r.text for r in kept["decontamination"]}


def test_junk_goes_without_known_languages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in STAGES[0][1](spark, docs, tables).collect()} == {None, *range(1, 9), 20, 21, 22, 30, 50}


def test_run_packs_what_is_left(spark, tables):
    packed = run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(1, 9), 20, 50, None}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
    pieces = {(r.doc_id, r.piece): np.frombuffer(r.ids, "<u4") for r in packed.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    assert tokenizer.decode(pieces[1, 0][:-1].tolist()) == prose(1)


def test_empty_tables_pass_through(spark, tables, tmp_path_factory):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
