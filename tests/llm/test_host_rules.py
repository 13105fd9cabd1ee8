"""Rule measures against direct counts, host verdicts on hosts of known quality."""

import random
import re

from feedstar.llm.host_rules import host_verdicts, judge, measured

WORD = re.compile("[^\x20\x09-\x0d]+")


def direct(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def texts():
    rng = random.Random(1)
    made = ["".join(rng.choice(["a", "b", "É#", "c|"]) + rng.choice([" ", " ", "\n", "\t ", " \x0b"]) for _ in range(n)) for n in range(60)]
    return [None, "", " \n ", "one", "a b c d e a b c d e", "x\x1cy \xa0 z", "\n\nsame\nsame\n same", *made]


def test_measures_equal_direct_counts(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measured(docs).collect()}
    assert got == {i: direct(t) for i, t in enumerate(texts())}


def test_bad_hosts_fail_whole_and_small_hosts_do_not(spark):
    good = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    rows = [(i, good(i), "good") for i in range(60)] + [(100 + i, "too short", "bad") for i in range(40)]
    rows += [(200, good(200), "bad"), (201, "too short", "small"), (202, good(202), "small"), (203, good(203), None)]
    rows += [(204, "long " * 50_000, "good"), (1, good(1), "good")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, N_words int, host string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge(docs).collect()}
    assert got[0] == got[1] == got[202] == got[203] == (False, True)
    assert got[200] == (False, False)
    assert got[201] == got[204] == got[100] == (True, False)


def verdicts_of(spark, hosts):
    rows = [(name, i < bad) for name, n, bad in hosts for i in range(n)]
    return {r.host: (r.host_rate, r.host_failed) for r in host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}


def test_equal_hosts_are_not_condemned_by_chance(spark):
    rng = random.Random(6)
    equal = [(f"h{i}", 5, sum(rng.random() < 0.3 for _ in range(5))) for i in range(2000)]
    assert sum(failed for _, failed in verdicts_of(spark, equal).values()) <= 2
    mixed = verdicts_of(spark, equal + [(f"bad{i}", 200, 190) for i in range(3)])
    assert all(mixed[f"bad{i}"][1] for i in range(3))


def test_host_rates_follow_from_the_moments(spark):
    hosts = [("a", 10, 9), ("b", 20, 2), ("c", 5, 1), ("d", 40, 4)]
    total, mean = sum(n for _, n, _ in hosts), sum(b for _, _, b in hosts) / sum(n for _, n, _ in hosts)
    spread = sum(n * (b / n - mean) ** 2 for _, n, b in hosts) / (mean * (1 - mean))
    alike = (spread - 3) / (total - sum(n * n for _, n, _ in hosts) / total - 3)
    weight = 1 / alike - 1
    got = verdicts_of(spark, hosts)
    for name, n, bad in hosts:
        assert abs(got[name][0] - (bad + weight * mean) / (n + weight)) < 1e-9
    assert verdicts_of(spark, [("only", 4, 1)])["only"][0] == 0.25


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
