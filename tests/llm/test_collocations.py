"""Collocations against a count of every sequence."""

import random
import re
from collections import Counter

import pytest

from feedstar.llm.collocations import collocations, with_parts, with_scores


def counted(rows, longest, least, top, absorbed):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts.update((lang, tuple(own[i:i + n])) for n in range(1, longest + 1) for i in range(len(own) - n + 1))
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = {}
    for (lang, phrase), a in frequent.items():
        for n in range(2, len(phrase)):
            for i in range(len(phrase) - n + 1):
                key = (lang, phrase[i:i + n])
                inside[key] = max(a, inside.get(key, 0))
    found = []
    for (lang, phrase), a in frequent.items():
        if inside.get((lang, phrase), 0) * 100 >= absorbed * a and (lang, phrase) in inside:
            continue
        cuts = [(1000 * a * words[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    ranked, ranks = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            ranked.append((lang, ranks[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return ranked


def found(spark, rows, *options):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, count int").repartition(3)
    return sorted(tuple(r) for r in collocations(docs, "text", "lang", *options).collect())


@pytest.mark.parametrize("bits", [1 << 20, 64])
def test_phrases_are_those_of_a_full_count(spark, bits):
    rng, rows = random.Random(4), []
    phrases = ["New York City hall", "new york", "é à la carte", "a a a", "b"]
    for _ in range(300):
        words = [rng.choice([*phrases, *"abcdefgh", "x\x1cy", "x.y"]) for _ in range(rng.randrange(30))]
        rows.append((rng.choice([" ", "  ", "\t"]).join(words) + rng.choice([".", "\n", ", and so on"]), rng.choice(["en", "en", "fr", None, ""])))
    rows += [(None, "en"), ("", "en"), rows[0], rows[0], ("one\x0bmore word " * 5000, "en")]
    for options in ((5, 8, 40, 100), (3, 3, 2000, 60)):
        assert found(spark, rows, *options, bits) == counted(rows, *options)


def test_scores_of_large_counts_are_exact(spark):
    a, left, right, words = 10 ** 14 - 1, 10 ** 14 + 1, 10 ** 15 + 7, 10 ** 17 + 3
    counts = spark.createDataFrame([("en", "a", 1, left), ("en", "b", 1, right), ("en", "a b", 2, a)], "lang string, phrase string, n int, count long")
    cuts = with_scores(with_parts(counts), spark.createDataFrame([("en", words)], "lang string, words long")).collect()
    assert [(r.phrase, r.k, r.l, r.r, r.score) for r in cuts] == [("a b", 1, left, right, 1000 * a * words // (left * right))]


def test_empty_table(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, None)]) == []
