"""Credentials in texts: keywords first, patterns only where a keyword is, checksums last.

One pass of an Aho-Corasick automaton finds every keyword that can begin a
credential.  A pattern is then tried at exactly those places.  Long
hexadecimal strings have no keyword; every eighth character is sampled
instead, because a run of 32 always covers four samples in a row.  Tokens
that carry a checksum count only if it holds.

Within one kind, matches are the leftmost ones that do not overlap, as a scan
of the whole text with that kind's pattern would give.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table

#: Kinds in the order in which matches at one place are listed. The first three need no checksum.
KINDS = ("assign", "access", "hex", "github", "npm")
PLAIN_KINDS = KINDS[:3]

#: Keywords in lower case, as the automaton reads the text.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
HEX_SAMPLES = re.compile(r"[0-9a-f]{4,}")
GITHUB = re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
NPM = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
#: Digits of the checksum at the end of a token, by value.
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "array<struct<kind string, start int, end int>>"


def token_checksum(body: str) -> str:
    """The six characters that follow ``body`` in a token: its CRC-32 in base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _checked(match: re.Match) -> bool:
    return token_checksum(match[1]) == match[2]


#: For each keyword kind: the pattern tried at a keyword, and what a match must fulfil to count.
RULES = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 8),
    "access": (ACCESS, lambda m: len(m[0]) >= 16),
    "github": (GITHUB, _checked),
    "npm": (NPM, _checked),
}


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _lowered(text: str) -> str:
    """``text`` in lower case at unchanged positions."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _hex_runs(text: str) -> list[tuple[int, int]]:
    runs = []
    for samples in HEX_SAMPLES.finditer(text[::8]):
        begin, end = max(0, 8 * samples.start() - 7), 8 * samples.end()
        runs += [run.span() for run in HEX.finditer(text, begin, end)]
    return runs


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every credential in ``text``, by start, then kind; positions are code points."""
    if not text:
        return []
    found = [("hex", start, end) for start, end in _hex_runs(text)]
    free_from = dict.fromkeys(RULES, 0)
    for last, (kind, length) in sorted(_automaton().iter(_lowered(text)), key=lambda hit: hit[0] - hit[1][1]):
        start = last - length + 1
        pattern, counts = RULES[kind]
        if start >= free_from[kind] and (match := pattern.match(text, start)):
            free_from[kind] = match.end()
            if counts(match):
                found.append((kind, *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(text: Column) -> Column:
    """The credentials in a text column, as an array of ``(kind, start, end)``; NULL and empty texts have none."""

    @pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(kind=k, start=s, end=e) for k, s, e in secret_spans(t)] for t in texts], dtype=object)

    return spans(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, so that they can be masked or the document dropped.

    One row per document: the number of matches of each plain kind, a SHA-256
    of the plain matches as ``kind:start:end`` joined by commas, and all
    matches in that form.
    """
    found = read_table(spark, tables_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("found", lambda s: s["kind"].isin(*PLAIN_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PLAIN_KINDS],
                        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
