"""Suffix order against sorting, removed bytes against a direct search for every string."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedstar.llm.groups import pieces
from feedstar.llm.repeated_text import remove_repeated_text
from feedstar.llm.suffixes import common_prefix, deep_shallow_order, suffix_order


@settings(max_examples=500)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"\0", b"aaaaaaaaa", b"ab" * 5]), max_size=6).map(b"".join), max_size=25))
def test_order_equals_sorting(strings):
    order = deep_shallow_order(strings, shallow=3)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[i] for i in order] == sorted(strings)


def test_shared_prefixes_by_group():
    order, shared = suffix_order([b"abd", b"abc", b"abc", b"ab", b"b"], np.array([0, 2, 5]))
    assert order.tolist()[:2] == [1, 0] and shared.tolist() == [-1, 2, -1, 2, 0]
    assert common_prefix(b"\0\0a", b"\0\0b") == 2


def test_large_batches_are_taken_in_pieces():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(a, b))}) for a, b in ((0, 7), (7, 7), (7, 10))]
    assert [piece["n"].to_pylist() for piece in pieces(iter(batches), 3)] == [[0, 1, 2], [3, 4, 5], [6], [7, 8, 9]]


def direct(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = True
        starts = gone & ~np.r_[False, gone[:-1]]
        out.append((len(r), int(gone.sum()), int(starts.sum()), bytes(b for b, g in zip(r, gone) if not g)))
    return out


def made_texts(seed):
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [prose(n) for n in (150, 199, 200, 201, 260, 700)]
    texts = [None, "", prose(3000), "x" * 450, "ab" * 150, "é" * 100, "é" * 100]
    for _ in range(25):
        texts.append("".join(rng.choice([prose(rng.randint(0, 120)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 90):]]) for _ in range(4)))
    edited = list(texts[2])
    for at in range(150, 3000, 230):
        edited[at] = "#"
    return [*texts, "".join(edited), texts[2][500:], texts[9]]


@pytest.mark.parametrize("seed, most_regions", [(1, 10_000), (2, 10_000), (2, 2), (3, 0)])
def test_removed_bytes_equal_a_direct_search(spark, seed, most_regions):
    texts = made_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, gram string").repartition(3)
    got = sorted(remove_repeated_text(docs, most_regions=most_regions).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == direct(texts)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(400)) + "".join(chr(65 + i * 7 % 26 * (i % 5) % 26) for i in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "y" + text), (2, "short")], "doc_id long, text string")
    got = {(r.doc_id, bytes(r.kept)) for r in remove_repeated_text(docs).collect()}
    assert got == {(1, b""), (None, b"y"), (2, b"short")}
    assert remove_repeated_text(docs.where("false")).count() == 0
