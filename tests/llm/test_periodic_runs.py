"""Periodic runs against a direct search of every stretch."""

import hashlib
import random

import numpy as np
import pytest

from feedstar.llm.periodic_runs import find_periodic_runs, periodic_runs, shared_prefixes, summary


def searched(words, min_words=6, min_periods=4):
    """Every longest stretch by trying each period at each start; its smallest period counts."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_periods * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("seed", range(60))
def test_runs_are_those_of_a_direct_search(seed):
    rng, words = random.Random(seed), []
    while len(words) < rng.choice([5, 40, 150]):
        some = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 7))]
        words += some * rng.choice([1, 1, 3, 6])
    for limits in ((6, 4), (4, 2), (1, 3)):
        assert periodic_runs(np.array(words), *limits) == searched(words, *limits)


def test_suffix_neighbours_share_what_is_counted():
    words = np.array([1, 2, 1, 2, 1, 1, 2, 1, 2, 3])
    order, shared = shared_prefixes(words)
    assert sorted(order) == list(range(10))
    for a, b, common in zip(order, order[1:], shared[1:]):
        pairs = list(zip(words[a:], words[b:]))
        assert common == next((i for i, (x, y) in enumerate(pairs) if x != y), len(pairs))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_summary_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(20_000)) + " end" * 20_000
    rows = [(1, None), (2, ""), (3, "a b " * 4), (3, "a b " * 4), (None, "x\ty\x1fz"), (4, long), (5, "a " * 6 + "é b " * 6)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, runs string, id int")
    got = sorted((tuple(r) for r in summary(find_periodic_runs(docs)).collect()), key=str)
    assert got == sorted([
        (1, 0, None, None, None, None, sha(""), sha("")), (2, 0, None, None, None, None, sha(""), sha("")),
        *[(3, 1, 0, 8, 2, 4000, sha("0,8,2\n"), sha("a b"))] * 2, (None, 0, None, None, None, None, sha(""), sha("x y\x1fz")),
        (4, 1, 20_000, 20_000, 1, 20_000_000, sha("20000,20000,1\n"), sha(long[:long.index(" end") + 4])),
        (5, 2, 0, 6, 1, 6000, sha("0,6,1\n6,12,2\n"), sha("a é b"))], key=str)


def test_empty_table(spark):
    assert summary(find_periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
