"""Quality rules per document, and verdicts on the hosts the documents come from.

Each document is measured and judged by fixed rules.  Failures are then
counted by host.  A host's failure rate is shrunk towards that of all hosts by
a beta prior fitted to them, so a host with few documents is not condemned for
one bad page.  Documents of condemned hosts are dropped with the failed ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import scratch_path

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
#: Shrunk failure rate above which a host is condemned.
MAX_HOST_RATE = 0.5
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"


def once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` evaluated once, although ``then`` uses it in lambda functions."""
    return F.transform(F.array(value), then)[0]


def window_hashes(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` consecutive words."""
    def runs(hashes: Column) -> Column:
        last = F.size(hashes) - size
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                             lambda i: F.xxhash64(*[hashes[i + k] for k in range(size)]))).otherwise(
            F.array().cast("array<bigint>"))
    return once(F.transform(words, lambda word: F.xxhash64(word)), runs)


def repeated_words(hashes: Column, size: int) -> Column:
    """How many words lie in windows whose hash occurs more than once, given the hashes of all windows."""
    def repeated(ordered: Column) -> Column:
        same = lambda one, j: F.coalesce(F.get(ordered, j)["hash"] == one["hash"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda one, j: same(one, j - 1) | same(one, j + 1)), lambda one: one["at"]))
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    covered = F.aggregate(once(ordered, repeated), zero, lambda seen, at: F.struct(
        (seen["n"] + at + size - F.greatest(at, seen["reach"])).alias("n"), (at + size).alias("reach")))["n"]
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with what the rules measure in place of the text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in five-word runs that occur more than once).
    Words are runs without white space.  A NULL text has none of anything.
    Columns of these names are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    row = F.struct(F.lit(None).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col and c.lower() not in names])
    text = F.coalesce(text_col, F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+", -1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    split = docs.select(row.alias("row"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    hashed = split.select(
        "row", F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        window_hashes(F.col("words"), WINDOW_WORDS).alias("windows"))
    return hashed.select(*[F.col(f"row.`{c}`") for c in hashed.schema["row"].dataType.names if c != "_"],
                         *[F.col(c).cast("bigint") for c in names[:-1]],
                         repeated_words(F.col("windows"), WINDOW_WORDS).cast("bigint").alias("n_repeat_words"))


def host_verdicts(judged: DataFrame, host_col: str = "source", failed_col: str = "base_failed",
                  max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``(host, host_rate, host_failed)`` for every host in ``judged``.

    The prior's mean is the failure rate of all documents.  Its weight follows
    from how far the hosts' rates spread around it beyond what chance explains,
    as small hosts differ by chance alone.  Rows without a host are left out.
    """
    hosts = (judged.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(failed_col).alias("bad")))
    hosts_n, n, bad, squares, sizes = (x or 0 for x in hosts.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum("bad"), F.sum(F.col("bad") * F.col("bad") / F.col("n")), F.sum(F.col("n").cast("double") * F.col("n"))).first())
    mean = bad / n if n else 0.0
    # Equal hosts would spread by one unit each, less one for the mean; the rest is how alike the documents of a host are.
    chance, room = hosts_n - 1, n - sizes / n - (hosts_n - 1) if n else 0.0
    alike = ((squares - n * mean * mean) / (mean * (1 - mean)) - chance) / room if room > 0 and 0 < mean < 1 else 0.0
    # With hosts no more different than by chance, every host gets the common rate.
    weight = 1 / min(max(alike, 1e-9), 1.0) - 1
    rate = (F.col("bad") + weight * mean) / (F.col("n") + weight)
    return hosts.select("host", rate.alias("host_rate"), (rate > max_rate).alias("host_failed"))


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` with measures in place of the text, ``base_failed``, ``host_rate`` and ``kept``.

    ``base_failed``: under ten words, or over a fifth of them in repeated runs.
    ``kept``: neither the document nor its host failed.  A document without a
    host is judged alone.  The measures are written to the session's checkpoint
    folder once and read for both the hosts and the result.
    """
    path = scratch_path(docs.sparkSession, "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    own = [c for c in docs.columns if c.lower() not in ("base_failed", "host_rate", "host_failed", "kept", "host")]
    measured(docs.select(*[F.col(f"`{c}`") for c in own]), text_col).withColumn("base_failed", failed).write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)
    verdicts = host_verdicts(judged, host_col, max_rate=max_rate)
    return (judged.join(verdicts, judged[host_col] == verdicts["host"], "left").drop("host")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).drop("host_failed"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it and its source pass."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "host_rate")
