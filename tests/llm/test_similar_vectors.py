"""Links between vectors against all pairs."""

import random

import numpy as np
import pytest

from feedstar.llm.similar_vectors import compare, similar_vectors


def all_pairs(rows, cosine):
    """``{place: (links, smallest reachable id)}`` by comparing every two rows."""
    def unit(vector):
        if not vector or None in vector or not np.isfinite(vector).all() or not any(vector):
            return None
        return np.array(vector, np.float64) / np.linalg.norm(np.array(vector, np.float64))
    units, group, links = [unit(r[1]) for r in rows], list(range(len(rows))), [0] * len(rows)
    for i, (a_id, _, a_label) in enumerate(rows):
        for j, (b_id, _, b_label) in enumerate(rows[:i]):
            a, b = units[i], units[j]
            if (None not in (a_id, b_id, a_label) and a_label == b_label and a is not None and b is not None
                    and len(a) == len(b) and a @ b >= cosine):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    smallest = {g: min((r[0] for r, own in zip(rows, group) if own == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], n, smallest[g]) for r, n, g in zip(rows, links, group)), key=str)


def found(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, component string, links int")
    return sorted((tuple(r) for r in similar_vectors(table, **options).collect()), key=str)


def near_vectors(n, size, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    rows = [centres[rng.integers(12)] + rng.normal(size=size) * rng.choice([0.02, 0.1, 0.2]) for _ in range(n)]
    return [np.float32(v).tolist() for v in rows]


@pytest.mark.parametrize("part", [4096, 9])
def test_links_and_groups_are_those_of_all_pairs(spark, part):
    vectors = near_vectors(160, 64)
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + vectors[:15] * 2)]
    random.Random(1).shuffle(rows)
    assert found(spark, rows, part=part) == all_pairs(rows, 0.93)


def test_few_links_at_the_threshold_are_missed(spark):
    rng, rows = np.random.default_rng(8), []
    for i in range(1500):
        a, b = rng.normal(size=(2, 64))
        a /= np.linalg.norm(a)
        b -= (a @ b) * a
        rows += [(2 * i, a.tolist(), i), (2 * i + 1, (0.931 * a + np.sqrt(1 - 0.931 ** 2) * b / np.linalg.norm(b)).tolist(), i)]
    links = [n for _, n, _ in found(spark, rows)]
    assert set(links) <= {0, 1} and sum(links) > 0.99 * len(links)


@pytest.mark.parametrize("order", [[0, 2, 1, 3], [0, 3, 1, 2], [3, 1, 0, 2], [0, 1, 2, 3]])
def test_a_chain_of_links_stays_whole_in_any_order(order):
    angles = np.radians([0, 20, 40, 60])[order]
    vectors, one = np.c_[np.cos(angles), np.sin(angles)], np.ones(4, np.int64)
    links, roots = compare(vectors, np.full((4, 1, 1), 7), one, 0 * one, 7, 0.93)
    assert links[np.argsort(order)].tolist() == [1, 2, 2, 1] and roots.tolist() == [0] * 4


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(9, [1.0, 2.0], 1), (4, [2.0, 4.0], 1), (4, [2.0, 4.0], 1), (5, [1.0, 2.0], None), (None, [1.0, 2.0], 1), (6, [1.0, 2.0, 0.0], 1),
            (7, None, 1), (8, [], 1), (10, [0.0, 0.0], 1), (11, [0.0, -0.0], 1), (12, [nan, 1.0], 1), (13, [inf, 1.0], 1), (14, [None, 1.0], 1),
            (15, [3.0], 1), (16, [5.0], 1), (17, [-5.0], 1), (3, [1.0, 2.0], 2), (18, [1e-38, 2e-38], 1)]
    assert found(spark, rows) == all_pairs(rows, 0.93)


def test_empty_table(spark):
    assert found(spark, []) == []
