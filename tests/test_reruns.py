"""Loads that run again, late files, long chains, identical rows and damaged archives."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F

from feedstar.functions import normal_name
from feedstar.operators.components import component_roots

CSV = "nm_laboratorio;vl_capacidade_nominal\nLAB {0};{0}\n"


def _files(root):
    return sorted(os.path.relpath(os.path.join(d, f), root) for d, _, names in os.walk(root) for f in names if f.endswith(".csv"))


def _write(path, text, age_days=0):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    stamp = 1_700_000_000 - 86_400 * age_days
    os.utime(path, (stamp, stamp))


def test_long_chains_are_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    roots = component_roots(edges).collect()
    assert len(roots) == 301 and {r.root for r in roots} == {0}


def test_accents_written_as_own_characters_are_removed(spark):
    names = spark.createDataFrame([("São José",), ("São José",)], "name string")
    assert {r[0] for r in names.select(normal_name("name")).collect()} == {"SAO JOSE"}
