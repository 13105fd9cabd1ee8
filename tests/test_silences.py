"""Alerts for municipalities that fall silent, over several runs."""

from __future__ import annotations

import datetime as dt

from feedstar.streaming.silences import read_silences, watch_silences


def test_alerts_come_without_a_return_and_close_after_a_restart(spark, tmp_path):
    kind = "cd_municipio_ibge int, ts_recebimento timestamp_ntz"
    inbox, target, progress = (str(tmp_path / d) for d in ("inbox", "target", "progress"))

    def deliver(*lines):
        rows = [(code, dt.datetime(2022, 3, day, 12)) for code, day in lines]
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(inbox)
        watch_silences(spark.readStream.schema(kind).parquet(inbox), target, progress)
        return {(r.cd_municipio_ibge, r.dt_ultimo.day, r.dt_retorno and r.dt_retorno.day) for r in read_silences(spark, target).collect()}

    assert deliver((1, 1), (2, 1), (3, 1)) == set()
    assert deliver((1, 8), (None, 8)) == set()
    assert deliver((None, 9)) == {(2, 1, None), (3, 1, None)}
    assert deliver((None, 9), (3, 9), (3, 9)) == {(2, 1, None), (3, 1, 9)}
    assert deliver((1, 17), (2, 18)) == {(2, 1, 18), (3, 1, 9), (1, 8, 17), (3, 9, None)}
