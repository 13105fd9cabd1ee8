"""Merging deliveries one by one against a direct pass over all of them."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from feedstar.plans.merged import merge_municipalities, read_municipalities

FEED = ("nm_arquivo string, nr_linha int, ts_recebimento timestamp_ntz, ds_municipio string, cd_municipio_ibge int, "
        "populacao_estimada_2020 int, ds_uf string, data string, media_indice_isolamento string")


def direct(lines):
    """The periods of each code from its lines in order of reading day and arrival."""
    out = []
    for code, own in groupby(sorted(lines), key=lambda line: line[0]):
        runs = [(attrs, next(run)[1]) for attrs, run in groupby(own, key=lambda line: line[-1])]
        ends = [day - dt.timedelta(1) for _, day in runs[1:]] + [None]
        out += [(code, *attrs, day, end, end is None) for (attrs, day), end in zip(runs, ends)]
    return sorted(out, key=str)


def test_late_lines_split_and_join_periods(spark, tmp_path):
    # made-up municipalities, read around the end of a month and delivered up to 20 days late
    rng, feed, lines = random.Random(7), [], []
    for n in range(6):
        arrival = dt.datetime(2022, 2, 10, 8) + dt.timedelta(n)
        for line in range(1, 13):
            code, people, read = rng.choice([1, 2]), rng.choice([10, 10, 11]), arrival.date() - dt.timedelta(rng.randint(1, 20))
            feed.append((f"{n}.csv", line, arrival, " alfa" if line % 2 else "ALFA", code, people, "SP", f"{read:%d/%m}", "40%"))
            lines.append((code, read, arrival, f"{n}.csv", line, ("ALFA", "SP", people)))
        feed.append((f"{n}.csv", 13, arrival, None, 1, 99, "SP", "01/02", "40%"))
    seen, table = set(), f"{tmp_path}/history"
    for n in (2, 0, 5, 5, 1):
        part = [row for row in feed if row[0] == f"{n}.csv"]
        merge_municipalities(spark.createDataFrame(part + part[:3], FEED), table, str(n))
        seen.add(f"{n}.csv")
        got = sorted(map(tuple, read_municipalities(spark, table).collect()), key=str)
        assert got == direct([line for line in lines if line[3] in seen])
