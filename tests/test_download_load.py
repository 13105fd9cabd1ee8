"""Loading a download folder: against every line read in plain Python, repeated, stopped and with damaged archives."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import zipfile
from collections import Counter

import pandas as pd
import pytest

from feedstar.plans.download_load import download_star_load, read_readings, run_downloads

SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
HEADER = "municipio;codigo;populacao;uf;data;indice\n"


def _zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _file(path, day, content):
    content = content.encode() if isinstance(content, str) else content
    return path, dt.datetime(2021, 3, day, 12), len(content), bytearray(content)


def _texts(path, content):
    """The CSV texts of a download; none if any member of an archive is damaged."""
    if path.endswith(".csv"):
        return [content]
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [data for info in archive.infolist() for data in [archive.read(info)] if info.filename.endswith(".csv")]
    except Exception:
        return []


def _real_date(year, month, day):
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def _day(text, arrival):
    found = re.findall(r"(?<![0-9/])([0-9]{1,2})/([0-9]{1,2})(?:/([0-9]{4}))?(?![0-9/])", text or "")
    if not found:
        return None
    day, month, year = found[-1]
    if year:
        return _real_date(int(year), int(month), int(day))
    dates = (_real_date(y, int(month), int(day)) for y in range(arrival.year, arrival.year - 9, -1))
    return next((d for d in dates if d and d <= arrival), None)


def _whole(text):
    return int(text) if re.fullmatch("-?[0-9]+", text or "") and abs(int(text)) < 2**31 else None


def _percent(text):
    found = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]+)? *", (text or "").replace("%", ""))
    return int(found[1]) if found else None


def _expected(downloads):
    readings = set()
    for row in downloads.itertuples():
        if not row.path.endswith((".csv", ".zip")):
            continue
        for text in _texts(row.path, row.content):
            for line in re.split("\r\n|\n|\r", text.decode("utf-8", "replace"))[1:]:
                if line:
                    name, code, population, state, day, index = (f or None for f in next(csv.reader([line], delimiter=";")))
                    readings.add(((_whole(code), name, state, _whole(population)), _day(day, row.modification_time.date()), _percent(index)))
    order = lambda values: tuple((v is None, "" if v is None else v) for v in values)
    keys = {municipality: key for key, municipality in enumerate(sorted({r[0] for r in readings}, key=order), start=1)}
    return Counter((index, day, day and day.year, day and day.month, None if None in municipality else keys[municipality])
                   for municipality, day, index in readings)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_fact_holds_every_distinct_reading_of_the_folder(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = download_star_load(spark, tables).collect()
    assert Counter(tuple(r)[:5] for r in rows) == _expected(pd.read_parquet(f"{tables}/downloads.parquet"))
    rows.sort(key=lambda r: r.sk_isolamento)
    assert [r.sk_isolamento for r in rows] == list(range(1, len(rows) + 1))
    places = [tuple((v is None, v or 0) if not isinstance(v, dt.date) else (False, v.toordinal())
                    for v in (r.sk_municipio, r.dt_pesquisa, r.pct_indice_isolamento)) for r in rows]
    assert places == sorted(places)


def test_a_folder_without_readable_files_gives_an_empty_fact(spark, tmp_path):
    run_downloads(spark, spark.createDataFrame([_file("/d/x.zip", 1, b"no archive")], SCHEMA), str(tmp_path), "downloads_empty")
    assert read_readings(spark, str(tmp_path)).collect() == []
    spark.catalog.setCurrentDatabase("default")
