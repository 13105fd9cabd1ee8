"""Cleaning expressions on small, hand-made rows, dirty values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedstar.functions import (br_number, complete_date, date_from_arrival, fold, normal_name, percent_to_int,
                                strip_accents, trim_space, weekday_name, whole_number, written_weekday)
from feedstar.functions.text import ACCENTED, UNACCENTED


def _one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_accent_table_is_pairwise():
    assert len(ACCENTED) == len(UNACCENTED)


def test_percent_to_int(spark):
    values = ["45%", " 45 %", "41.9%", "145%", "41,9%", "n/d", "", None, "-3%", "+7%", "99999999999%", "45.%", "4 5%"]
    assert _one(spark, values, percent_to_int) == [45, 45, 41, 145, None, None, None, None, -3, 7, None, None, None]


def test_complete_date_fixed_year(spark):
    values = ["domingo, 01/03", "01/03", "1/3", "01/03/2020", "sábado, 29/02", "domingo, 01/03 ", None,
              "SEGUNDA-FEIRA 26/10", "quarta-feira,\t10/02", "dia, 31/04"]
    got = _one(spark, values, lambda c: complete_date(c, 2022))
    assert got == [dt.date(2022, 3, 1), dt.date(2022, 3, 1), None, None, None, None, None,
                   dt.date(2022, 10, 26), dt.date(2022, 2, 10), None]


def test_date_from_arrival(spark):
    rows = [("segunda-feira, 28/12", dt.date(2021, 1, 4)),   # late reading from the previous year
            ("sábado, 29/02", dt.date(2021, 3, 1)),           # leap day takes the latest leap year
            ("29/02", dt.date(2020, 2, 28)),                  # not yet reached this year: 2016
            ("24/06/2021", dt.date(2021, 6, 25)),             # written year wins
            ("1/7", dt.date(2021, 7, 2)),                     # one-digit parts are fine here
            ("10/02 e 11/02", dt.date(2021, 2, 12)),          # the last token counts
            ("sem data", dt.date(2021, 2, 12)),
            ("31/04", dt.date(2021, 5, 1)),                   # impossible date
            ("1/2/20", dt.date(2021, 5, 1)),                  # two-digit year is no token
            (None, dt.date(2021, 5, 1))]
    df = spark.createDataFrame(rows, "data string, arrival date")
    got = [r[0] for r in df.select(date_from_arrival("data", "arrival")).collect()]
    assert got == [dt.date(2020, 12, 28), dt.date(2020, 2, 29), dt.date(2016, 2, 29), dt.date(2021, 6, 24),
                   dt.date(2021, 7, 1), dt.date(2021, 2, 11), None, None, None, None]


def test_weekdays(spark):
    values = ["Sábado, 01/01", "SEGUNDA-FEIRA 26/10", " terca-feira, 1/1", "feira, 1/1", "01/01", None]
    assert _one(spark, values, written_weekday) == ["sábado", "segunda-feira", "terça-feira", None, None, None]
    days = spark.createDataFrame([(dt.date(2027, 1, 10),), (dt.date(2027, 1, 9),)], "d date")
    assert [r[0] for r in days.select(weekday_name("d")).collect()] == ["domingo", "sábado"]


def test_names(spark):
    values = ["  São  Vicente\t", "sao vicente", "Laboratório Ágil", "", None]
    assert _one(spark, values, normal_name) == ["SAO VICENTE", "SAO VICENTE", "LABORATORIO AGIL", "", None]
    assert _one(spark, [" Não ", "NAO", "não"], fold) == ["NAO", "NAO", "NAO"]
    assert _one(spark, ["Ação"], strip_accents) == ["Acao"]
    assert _one(spark, [" \t x \n"], trim_space) == ["x"]


def test_numbers(spark):
    assert _one(spark, ["2.196", "33156", "-", "", None, "1,5"], lambda c: br_number(c, "bigint")) == \
        [2196, 33156, None, None, None, None]
    assert _one(spark, ["58.782,6", "374,63", "-", "abc"], br_number) == [58782.6, 374.63, None, None]
    assert _one(spark, ["34", "34.0", " 12 ", "1.5", "x", "-1"], whole_number) == [34, 34, 12, None, None, -1]
