"""Loads that stop, files that reuse names and tables that are read while they are replaced."""

from __future__ import annotations

import os

import pytest
from feedstar.sinks.storage import read_text, write_text


def _land(inbox, name, rows, at):
    os.makedirs(inbox, exist_ok=True)
    with open(f"{inbox}/{name}", "w", encoding="utf-8") as out:
        out.write("nm_laboratorio;vl_capacidade_nominal\n" + "".join(f"{lab};{capacity}\n" for lab, capacity in rows))
    os.utime(f"{inbox}/{name}", (at, at))


def _files(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names if f.endswith(".csv"))


def _stop_after(wanted):
    def progress(load, step):
        if step == wanted:
            raise RuntimeError("stopped on purpose")
    return progress


def _gold(spark, lake, name):
    return sorted(tuple(r) for r in spark.table(f"{name}").collect())


def test_control_files_are_written_once(spark, tmp_path):
    write_text(spark, f"{tmp_path}/a/é.json", "é\n")
    assert read_text(spark, f"{tmp_path}/a/é.json") == "é\n"
    with pytest.raises(FileExistsError):
        write_text(spark, f"{tmp_path}/a/é.json", "other")
    assert read_text(spark, f"{tmp_path}/a/é.json") == "é\n" and [f for f in os.listdir(f"{tmp_path}/a") if not f.endswith(".crc")] == ["é.json"]
