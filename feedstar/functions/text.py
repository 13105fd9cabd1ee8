"""Text normalisation expressions.

Names in the deliveries arrive in several spellings: upper or title case,
with or without Portuguese accents, with stray or doubled spaces.  These
helpers turn such text into one comparable normal form using only built-in
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters found in Portuguese text and their base letters,
# listed pairwise in the same order (upper case first, then lower case).
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝáàâãäéèêëíìîïóòôõöúùûüçñýÿ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCNYaaaaaeeeeiiiiooooouuuucnyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c: Column | str) -> Column:
    """Replace accented letters by their base letter (``São`` -> ``Sao``), also where the accent is a character of its own."""
    return F.regexp_replace(F.translate(_col(c), ACCENTED, UNACCENTED), r"\p{M}+", "")


# White-space characters, as matched by ``\s`` in Spark's regular expressions.
WHITESPACE = " \t\n\u000b\f\r"


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (tabs and newlines too)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def collapse_space(c: Column | str) -> Column:
    """Trim and turn every inner run of white space into a single space."""
    return F.regexp_replace(trim_space(c), r"\s+", " ")


def fold(c: Column | str) -> Column:
    """Upper case without accents and without surrounding white space."""
    return trim_space(strip_accents(F.upper(_col(c))))


def normal_name(c: Column | str) -> Column:
    """Normal form of a place or laboratory name.

    Upper case, accents removed, trimmed and inner white space collapsed.
    Empty text stays empty; callers decide whether that means missing.
    """
    return collapse_space(strip_accents(F.upper(_col(c))))


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty text, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def last_path_segment(c: Column | str) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(_col(c), "/", -1)
