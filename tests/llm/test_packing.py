"""Token ids against the tokenizer itself, and packed sequences for gaps, overlaps and number."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedstar.llm.packing import RANKS_FILE, TOKENIZER_FILE, TextEncoder, pack, packing_plan, token_pieces

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, RANKS_FILE)]


@pytest.fixture(scope="module")
def encoder():
    with open(PATHS[0], encoding="utf-8") as definition, open(PATHS[1], encoding="ascii") as ranks:
        return TextEncoder(definition.read(), ranks.read())


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(["word", " ", "  ", "\n", "\t", "don't", "é", "12", ", ", " ", " ", "\x1c", "\x85", "<|endoftext|>", "日本", "!", "\xa0", "\u2003", "²", "a\x85b", "a\xa0b", "a\x1cb", "_", "l'été", "🙂"]),
                max_size=12).map("".join))
def test_runs_encode_like_whole_texts(encoder, text):
    assert encoder(text) == encoder.whole(text)


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9), max_size=25))
def test_plan_places_every_piece_once_without_overlap(counts):
    places, numbers = defaultdict(list), defaultdict(list)
    for length, first, n, sequence, offset in packing_plan(counts, 60):
        numbers[length] += range(first, first + n)
        for i in range(n):
            places[sequence + i].append((offset, length))
    assert {k: sorted(v) for k, v in numbers.items()} == {k: list(range(n)) for k, n in counts.items()}
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 60
        assert sum(3 * length > 60 for _, length in own) <= 2


def test_plan_is_close_to_the_smallest_number_of_sequences():
    counts = {length: 50 for length in range(1, 1025)}
    used = {s + i for _, _, n, s, _ in packing_plan(counts) for i in range(n)}
    assert len(used) <= 1.01 * sum(k * n for k, n in counts.items()) / 1024


def test_pieces_of_odd_rows_pack_without_gaps(spark):
    long = "a long text, " * 3000
    rows = [(1, None), (2, ""), (3, long), (3, long), (None, "no id"), (4, "word " * 400), (5, "tie"), (6, "tie")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, length int, ids string").repartition(3)
    packed = pack(token_pieces(docs, *PATHS)).collect()
    tokenizer, texts = Tokenizer.from_file(PATHS[0]), {r[0]: r[1] for r in rows}
    places = defaultdict(list)
    for r in packed:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(r.ids)
        assert r.length == 1024 or r.piece == 0
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()
    assert sum(r.length for r in packed) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, *PATHS, with_ids=False)).count() == 0
