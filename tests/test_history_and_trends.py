"""History merges, lagged correlation, weekly incidence and download reconciliation on small rows with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedstar.plans.history import merge_history

FEED = ("nm_arquivo string, nr_linha int, ts_recebimento timestamp_ntz, ds_municipio string, cd_municipio_ibge int, "
        "populacao_estimada_2020 int, ds_uf string, data string, media_indice_isolamento string")
HISTORY = ("cd_municipio_ibge bigint, ds_municipio string, ds_uf string, qtd_populacao_estimada int, valido_de date, "
           "valido_ate date, atual boolean")


def _line(day, no, name, code, people, read_on):
    return (f"{day}.csv", no, dt.datetime(2022, 1, day, 8), name, code, people, "SP", read_on, "40%")


def test_history_is_merged_day_by_day(spark):
    old = (1, "ALFA", "SP", 10, dt.date(2021, 1, 1), None, True)
    history = spark.createDataFrame([old, old], HISTORY)
    feed = spark.createDataFrame([
        _line(2, 1, " alfa ", 1, 10, "01/01"), _line(2, 2, "BETA", 2, 5, "01/01"), _line(2, 3, None, 1, 99, "02/01"),
        _line(3, 1, "ALFA", 1, 11, "02/01"), _line(3, 2, "ALFA", 1, 12, "03/01"),
        _line(4, 1, "ALFA", 1, 13, "03/01"), _line(5, 1, "BETA", 2, 6, "05/01")], FEED)
    want = {(1, "ALFA", "SP", 10, dt.date(2021, 1, 1), dt.date(2022, 1, 2), False), (1, "ALFA", "SP", 12, dt.date(2022, 1, 3), None, True),
            (2, "BETA", "SP", 5, dt.date(2022, 1, 1), dt.date(2022, 1, 4), False), (2, "BETA", "SP", 6, dt.date(2022, 1, 5), None, True)}
    whole = merge_history(history, feed).collect()
    assert len(whole) == 4 and {tuple(r) for r in whole} == want
    stored = history
    for day in (2, 3, 4, 5, 5):
        merged = merge_history(stored, feed.where(F.col("nm_arquivo") == f"{day}.csv"))
        stored = spark.createDataFrame(merged.collect(), HISTORY)
    assert {tuple(r) for r in stored.collect()} == want and stored.count() == 4
