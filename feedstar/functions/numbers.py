"""Number parsing expressions for the text measures of the deliveries.

Spark sessions often run in ANSI mode, where a plain ``cast`` raises on the
first dirty value.  Every parser here validates the text with a regular
expression and converts with ``try_cast``, so bad input becomes NULL and the
row survives, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, trim_space

# Optional spaces, optional sign, digits, optionally a dot and digits, spaces.
_DECIMAL_TEXT = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"


def percent_to_int(c: Column | str) -> Column:
    """Whole-number percentage from text such as ``45%`` or `` 41.9 %``.

    Every ``%`` is removed; the rest must be a plain decimal number, whose
    integer part is returned (truncated, not rounded, no range check).
    ``41,9%``, ``n/d``, empty text and values beyond 32 bits give NULL.
    """
    rest = F.replace(_col(c), F.lit("%"), F.lit(""))
    whole = F.regexp_extract(rest, _DECIMAL_TEXT, 1)
    return F.when(rest.rlike(_DECIMAL_TEXT), whole.try_cast("int"))


def whole_number(c: Column | str, type_: str = "bigint") -> Column:
    """Integer from text that is a whole number, optionally written ``12.0``.

    Surrounding white space is ignored; anything else gives NULL.
    """
    t = trim_space(c)
    pattern = r"^([+-]?[0-9]+)(\.0+)?\z"
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1).try_cast(type_))


def br_number(c: Column | str, type_: str = "double") -> Column:
    """Number written the Brazilian way: ``.`` groups thousands, ``,`` is the decimal mark.

    Every dot is removed and the comma becomes a decimal point.  Empty text,
    ``-``, NULL and anything unreadable give NULL.
    """
    t = F.replace(F.replace(trim_space(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    pattern = r"^[+-]?[0-9]+(\.[0-9]+)?\z" if type_ == "double" else r"^[+-]?[0-9]+\z"
    return F.when(t.rlike(pattern), t.try_cast(type_))
