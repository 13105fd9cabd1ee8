"""Date expressions for the isolation feed's partial dates.

The feed writes a reading day as ``weekday, dd/MM`` with no year.  Two
readings of that text are offered:

* :func:`complete_date` appends a year fixed by the job, as the original load
  did, and accepts only a strict ``dd/MM`` token;
* :func:`date_from_arrival` takes the missing year from the delivery's
  arrival date: the latest real date with that day and month on or before
  the arrival, so a late reading from December delivered in January falls in
  the right year.

Both are pure column expressions (no UDF).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import _col, fold

# Weekday names as written in Portuguese, Sunday first, matching the
# numbering of Spark's ``dayofweek`` (1 = Sunday ... 7 = Saturday).
WEEKDAYS = ["domingo", "segunda-feira", "terça-feira", "quarta-feira",
            "quinta-feira", "sexta-feira", "sábado"]

# A day/month token preceded by white space at the very end of the text.
_TRAILING_DAY_MONTH = r"\s([0-9]+/[0-9]+)\z"
# D/M or D/M/YYYY with no digit or slash touching it on either side.
_DAY_MONTH_YEAR = r"(?<![0-9/])([0-9]{1,2})/([0-9]{1,2})(?:/([0-9]{4}))?(?![0-9/])"


def day_month(c: Column | str) -> Column:
    """The trailing ``digits/digits`` token after white space, else the text unchanged."""
    c = _col(c)
    return F.when(c.rlike(_TRAILING_DAY_MONTH), F.regexp_extract(c, _TRAILING_DAY_MONTH, 1)).otherwise(c)


def complete_date(c: Column | str, year: int) -> Column:
    """Reading date from yearless text with the year fixed by the job.

    The token of :func:`day_month` must be exactly ``dd/MM`` and, with the
    given year, a real calendar date; everything else is NULL.
    """
    token = day_month(c)
    return F.when(
        token.rlike(r"^[0-9]{2}/[0-9]{2}\z"),
        F.try_to_date(F.concat(token, F.lit(f"/{int(year):04d}")), "dd/MM/yyyy"),
    )


def last_day_month_token(text: Column | str) -> Column:
    """The last ``D/M`` or ``D/M/YYYY`` token of the text (NULL when there is none).

    The token must not touch a digit or slash on either side.
    """
    return F.try_element_at(F.regexp_extract_all(_col(text), F.lit(_DAY_MONTH_YEAR), 0), F.lit(-1))


def _days_in_month(y: Column, m: Column) -> Column:
    return F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))


def _latest_leap_year(y: Column) -> Column:
    """Latest leap year not after ``y`` (century years count only when divisible by 400)."""
    mult4 = y - F.pmod(y, F.lit(4))
    century_gap = (F.pmod(mult4, F.lit(100)) == 0) & (F.pmod(mult4, F.lit(400)) != 0)
    return F.when(century_gap, mult4 - 4).otherwise(mult4)


def _resolve(d: Column, m: Column, y: Column, arrival: Column) -> Column:
    plausible = m.between(1, 12) & d.between(1, 31)
    written = F.when(plausible & y.between(1, 9999) & (d <= _days_in_month(y, m)), F.make_date(y, m, d))
    leap_day = (m == 2) & (d == 29)
    year = F.year(arrival)
    this_year = F.make_date(year, m, d)
    ordinary = F.when(plausible & ~leap_day & (d <= _days_in_month(F.lit(2000), m)),
                      F.when(this_year <= arrival, this_year).otherwise(F.make_date(year - 1, m, d)))
    leap = _latest_leap_year(year)
    last_leap_day = F.make_date(leap, F.lit(2), F.lit(29))
    leap_case = F.when(leap_day, F.when(last_leap_day <= arrival, last_leap_day)
                       .otherwise(F.make_date(_latest_leap_year(leap - 1), F.lit(2), F.lit(29))))
    return F.when(y.isNotNull(), written).otherwise(F.coalesce(ordinary, leap_case))


def date_from_arrival(text: Column | str, arrival: Column | str) -> Column:
    """Reading date of yearless text, with the year taken from the arrival date.

    The token is the last ``D/M`` or ``D/M/YYYY`` in the text.  With a year it
    is that date; without one it is the latest real date with that day and
    month on or before ``arrival`` (a 29 February takes the latest leap
    year).  No token, an impossible date or NULL text give NULL.

    The full text is scanned by one regular expression; the short token is
    bound once as a lambda variable and split into its parts, so the scan is
    not repeated wherever the parts are used (the optimizer inlines
    projections into filters).
    """
    arrival = _col(arrival)

    def resolve(token: Column) -> Column:
        parts = F.split(token, "/")
        d = F.element_at(parts, 1).cast("int")
        m = F.element_at(parts, 2).cast("int")
        y = F.try_element_at(parts, F.lit(3)).cast("int")
        return _resolve(d, m, y, arrival)

    return F.element_at(F.transform(F.array(last_day_month_token(text)), resolve), 1)


def with_date_from_arrival(df: DataFrame, text: str, arrival: str, out: str) -> DataFrame:
    """Add ``out``: the reading date of ``text`` with its year taken from ``arrival``."""
    return df.withColumn(out, date_from_arrival(text, arrival))


def written_weekday(c: Column | str) -> Column:
    """Canonical weekday name written as the first word of the text, else NULL.

    Comparison ignores case, accents and surrounding spaces; the result is
    the lower-case accented name.
    """
    word = F.regexp_extract(_col(c), r"^\s*([\p{L}-]+)", 1)
    folded = fold(word)
    expr = F.lit(None).cast("string")
    for name in WEEKDAYS:
        expr = F.when(folded == F.upper(F.lit(_plain(name))), F.lit(name)).otherwise(expr)
    return expr


def weekday_name(c: Column | str) -> Column:
    """Lower-case Portuguese weekday name of a date."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), F.dayofweek(_col(c)))


def _plain(name: str) -> str:
    import unicodedata
    return "".join(ch for ch in unicodedata.normalize("NFD", name) if not unicodedata.combining(ch))
