"""Tables merged batch by batch: only touched months change, stopped runs are completed, keys never change."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from feedstar.streaming import merges
from feedstar.streaming.star import extend_star, read_star_fact, stream_star

FEED = ("nm_arquivo string, nr_linha int, ts_recebimento timestamp_ntz, ds_municipio string, cd_municipio_ibge int, "
        "populacao_estimada_2020 int, ds_uf string, data string, media_indice_isolamento string")


def _line(arrival, no, read_on, pct, name="ALFA", code=1):
    month, day = arrival
    return (f"{month}-{day}.csv", no, dt.datetime(2022, month, day, 8), name, code, 10, "SP", read_on, pct)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(FEED).parquet(folder)


def _current(spark, root):
    return {(r.dt_leitura.isoformat(), r.pct_indice_isolamento) for r in spark.read.parquet(f"{root}/table").collect()}


def _forget_commit(root, batch):
    for name in (str(batch), f".{batch}.crc"):
        if os.path.exists(f"{root}/progress/commits/{name}"):
            os.remove(f"{root}/progress/commits/{name}")


def test_late_lines_are_set_apart_from_the_daily_mean(spark):
    lines = spark.createDataFrame([_line((3, 1), 1, "30/01", "10%"), _line((3, 1), 2, "29/01", "20%"), _line((3, 1), 2, "29/01", "20%"),
                                   _line((3, 1), 3, "30/01", "x"), _line((3, 1), 4, None, "5%")], FEED)
    assert [r.nr_linha for r in merges.late_lines(lines).collect()] == [2]
    assert [tuple(r) for r in merges.daily_mean_view(merges.on_time_lines(lines)).collect()] == [(dt.date(2022, 1, 30), 1, 10.0)]


def test_star_keys_follow_the_first_line_and_never_change(spark, tmp_path):
    target, first = f"{tmp_path}/star", [_line((1, 9), 2, "05/01", "10%"), _line((1, 9), 1, "05/01", "20%", "BETA", 2), _line((1, 8), 9, "05/01", "30%", None)]
    stream_star(_land(spark, f"{tmp_path}/inbox", first), target, f"{tmp_path}/progress")
    keys = lambda: {r.pct_indice_isolamento: (r.sk_municipio, r.sk_isolamento) for r in read_star_fact(spark, target).collect()}
    assert keys() == {30: (None, 1), 20: (2, 2), 10: (3, 3)}
    more = [_line((1, 10), 1, "05/01", "10%"), _line((1, 10), 2, "06/01", "40%"), _line((1, 10), 3, "06/01", "50%", "GAMA", 0)]
    stream_star(_land(spark, f"{tmp_path}/inbox", more), target, f"{tmp_path}/progress")
    want = {30: (None, 1), 20: (2, 2), 10: (3, 3), 40: (3, 4), 50: (4, 5)}
    assert keys() == want
    stream_star(spark.readStream.schema(FEED).parquet(f"{tmp_path}/inbox"), target, f"{tmp_path}/progress")
    assert keys() == want and not os.path.exists(f"{target}/dim_municipio/lote=2")
    extend_star(spark.createDataFrame(first + more, FEED), 1, target)  # a repeated batch, with files loaded before
    assert keys() == want and read_star_fact(spark, target).count() == 5
