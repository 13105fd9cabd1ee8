"""Fingerprints against a direct count, groups against all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from feedstar.llm.near_duplicates import linked, near_duplicate_groups, similar_fingerprints, simhash
from feedstar.operators.components import component_roots


def counted(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, max_bits):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= max_bits:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b C", "À É à b\x1cc d e f g", "x y z " * 50])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash(text) & (1 << 64) - 1 == counted(text)


def near_prints(n, seed=5):
    rng, prints = random.Random(seed), {0}
    while len(prints) < n:
        base = rng.choice([rng.getrandbits(64), *list(prints)[:20]])
        prints.add(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))}))
    return sorted(prints)


def test_tiles_find_every_link():
    prints = near_prints(150)
    root = linked(np.array(prints, np.uint64), 3, tile=16)
    first = {}
    for i, r in enumerate(root):
        first.setdefault(r, i)
    assert [first[r] for r in root] == smallest_reachable(prints, 3)


def test_split_buckets_find_every_link(spark):
    prints = near_prints(120)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), part=7)
    roots = {r.id: r.root for r in component_roots(links).collect()}
    want = smallest_reachable(prints, 3)
    got = [roots.get(p, p) for p in signed]
    assert [[x == y for y in got] for x in got] == [[x == y for y in want] for x in want]


def test_groups_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    rows = [(9, long), (4, long.upper()), (4, long), (3, None), (2, ""), (6, "alone in this text"), (None, long)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, component string, print int")
    got = sorted(((r.doc_id, r.component) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(9, 4), (4, 4), (4, 4), (3, 2), (2, 2), (6, 6), (None, 4)], key=str)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
