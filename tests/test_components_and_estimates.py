"""Typo-tolerant name groups against a brute-force answer; estimates within their stated bounds."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from feedstar.operators.components import connected_components, one_edit_links
from feedstar.plans import readings
from feedstar.sources.tables import read_table


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_groups(names):
    names = sorted(set(n for n in names if n))
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if _lev(a, b) <= 1:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in names}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet="ABC", min_size=1, max_size=4), min_size=1, max_size=25))
def test_components_match_brute_force(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    vertices, edges = one_edit_links(df)
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == _brute_groups(names)


def _rank_ok(values, target_rank, estimate, tolerance):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(p - target_rank * n) <= tolerance * n + 1 for p in positions)


def test_isolation_estimates_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    feed = readings.dated_readings(read_table(spark, tables, "isolation_feed"))
    exact = {}
    for r in feed.where("dt_leitura IS NOT NULL AND pct IS NOT NULL").select("dt_leitura", "pct").collect():
        exact.setdefault((r.dt_leitura.year, r.dt_leitura.month), []).append(r.pct)
    for r in readings.approx_isolation_quantiles(spark, tables).collect():
        vals = exact[(r.ano, r.mes)]
        assert r.qt_leituras == len(vals)
        assert _rank_ok(vals, 0.5, r.pct_p50, 0.01) and _rank_ok(vals, 0.9, r.pct_p90, 0.01)
    codes = {}
    for r in feed.where("dt_leitura IS NOT NULL AND cd_municipio_ibge IS NOT NULL").collect():
        codes.setdefault((r.dt_leitura.year, r.dt_leitura.month), set()).add(r.cd_municipio_ibge)
    est = {(r.ano, r.mes): r.qt_municipios_aprox for r in readings.approx_reporting_municipalities(spark, tables).collect()}
    assert set(est) == set(codes)
    assert all(abs(est[k] - len(v)) <= 0.05 * len(v) for k, v in codes.items())
