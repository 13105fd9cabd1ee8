"""Passage matches against a direct comparison of all windows."""

import hashlib
import random
import re

import pytest

from feedstar.llm.decontamination import document_contamination, phrase_matches, positional_index

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def direct(docs, items, size=10):
    windows = {}
    for own, text in items:
        w = words(text)
        for i in range(max(len(w) - size + 1, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(own)
    out = []
    for own, text in docs:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        out.append((own, len(w), len(hit), sorted(map(str, found))))
    return sorted(out, key=str)


def tables():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "a", "É", "é", "to", "x1"])
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 9, 10, 11, 25])))) for i in range(12)]
    items += [(12, "Solo"), (13, None), (14, " ... "), (3, "a second text, same id"), (15, items[0][1])]
    docs = [(i, " ".join([*(word() for _ in range(rng.randint(0, 30))), rng.choice(items)[1] or "", *(word() for _ in range(9))]))
            for i in range(60)]
    docs += [(60, None), (61, ""), (62, "solo, SOLO"), (5, "the end"), (5, "the end"), (None, items[4][1].upper().replace("É", "é"))]
    return docs, items


@pytest.mark.parametrize("segment_words, block_chars", [(1 << 22, 1 << 24), (50, 120)])
def test_matches_equal_all_windows_compared(spark, segment_words, block_chars):
    docs, items = tables()
    index = positional_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), segment_words=segment_words)
    found = phrase_matches(index, spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars)
    assert sorted(((r.id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str) == direct(docs, items)


def direct_near(docs, items, size=10, slack=2):
    """Words in proximity matches, and the passages that have them, by trying every place of every window."""
    windows = {}
    for own, text in items:
        w = words(text)
        for i in range(max(len(w) - size + 1, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(own))
    everywhere = [word for _, text in docs for word in words(text)]
    out = []
    for own, text in docs:
        w, found, covered = words(text), set(), set()
        for window, owners in windows.items():
            if any(term not in everywhere for term in window):
                continue
            rarest = min(range(len(window)), key=lambda k: everywhere.count(window[k]))
            for start in (i - rarest for i, word in enumerate(w) if word == window[rarest]):
                places = [[start + k] if 0 <= start + k < len(w) and w[start + k] == term else
                          [i for i in range(max(start + k - slack, 0), min(start + k + slack + 1, len(w))) if w[i] == term]
                          for k, term in enumerate(window)]
                if all(places) and tuple(w[max(start, 0):start + len(window)]) != window:
                    found |= owners
                    covered |= set(range(min(p[0] for p in places), max(p[0] for p in places) + 1))
        out.append((own, sorted(found), len(covered)))
    return sorted(out)


def test_proximity_matches_equal_every_place_tried(spark):
    rng = random.Random(5)
    items = [(i, " ".join(rng.sample([f"w{k}" for k in range(14)], 12))) for i in range(4)]
    docs = []
    for i in range(80):
        w = words(rng.choice(items)[1])[rng.choice([0, 1, 2]):]
        for _ in range(rng.randint(0, 3)):
            k = rng.randrange(len(w) - 1)
            w[k:k + 2] = w[k + 1], w[k]
        docs.append((i, " ".join(w)))
    index = positional_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    rows = phrase_matches(index, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.id, r.near_items, sum(h.end - h.start for h in r.near_hits)) for r in rows) == direct_near(docs, items)


def test_proximity_matches_allow_moved_words(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, item.replace("four five", "five four")), (2, item.replace("three", "3")), (3, f"so {item} it is"),
            (4, item.replace("one two", "two one")), (5, f"{item[:-9]} ten nine")]
    index = positional_index(spark.createDataFrame(docs, "doc_id long, text string"), segment_words=1)
    rows = phrase_matches(index, spark.createDataFrame([("q", item, 0)], "item_id string, text string, n_words int")).collect()
    got = {r.id: (r["items"], r.near_items, [tuple(h) for h in r.hits], [tuple(h) for h in r.near_hits]) for r in rows}
    moved = ([], ["q"], [], [(0, 10)])
    assert got == {1: moved, 2: ([], [], [], []), 3: (["q"], [], [(1, 11)], []), 4: moved, 5: moved}


def test_long_text_digest_columns_and_empty_tables(spark, tmp_path):
    item = "a passage that is repeated in a long text of many words"
    docs = spark.createDataFrame([(1, "word " * 200_000 + item)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, item), (10, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    row = document_contamination(spark, str(tmp_path)).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (200_012, 12, 2, True)
    assert row.items_sha256 == hashlib.sha256(b"10,7").hexdigest()
    none = spark.createDataFrame([], "item_id long, text string")
    assert phrase_matches(positional_index(docs), none).first().n_hit == 0
    assert phrase_matches(positional_index(docs.where("false")), none).count() == 0
