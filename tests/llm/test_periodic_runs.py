"""Periodic runs of words against a search that tries every period."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martwright.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period), by trying every period at every place, the smallest period of a stretch first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        same = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                length = k + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def without_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def test_runs_equal_a_search_over_all_periods():
    draw = random.Random(11)
    with_some = 0
    for _ in range(1500):
        letters = ["a", "b", "A", "é", "cc"][: draw.randint(1, 5)]
        words = draw.choices(letters, k=draw.randint(0, 60))
        if len(words) > 8 and draw.random() < 0.6:
            start, period = draw.randrange(len(words) - 4), draw.randint(1, 7)
            words = [word if k < start else words[start + (k - start) % period] for k, word in enumerate(words)]
        expected = all_runs(words)
        with_some += bool(expected)
        assert periodic_runs.find_runs("\t ".join(words)) == (expected, without_runs(words, expected)), words
    assert with_some > 300


def test_long_texts_with_long_periods():
    draw = random.Random(12)
    passage = [f"w{draw.randrange(10**6)}" for _ in range(5000)]
    assert periodic_runs.find_runs(" ".join(passage * 8 + ["end"])) == ([(0, 40_000, 5000)], " ".join([*passage, "end"]))
    assert periodic_runs.find_runs("x " * 50_000) == ([(0, 50_000, 1)], "x")
    assert periodic_runs.find_runs(" ".join(passage * 3))[0] == []


def test_every_row_is_kept(spark):
    rows = [(1, "b a a a a a a\u00a0a c", "old"), (1, "n\x1fn n n n n n n", "old"), (2, None, "old"), (3, " \n", None), (4, "a b c", "old")]
    docs = spark.createDataFrame([*rows, rows[0]], "k int, text string, runs string")
    found = periodic_runs.with_runs(docs)
    assert found.columns == ["k", "text", "runs", "collapsed"]
    longest = periodic_runs.longest_run(F.col("runs"))
    got = sorted(tuple(r) for r in found.select("k", "collapsed", periodic_runs.listed(F.col("runs")), longest["start"]).fillna(-1).collect())
    assert got == sorted(
        [(1, "b a a a a a a\u00a0a c", "", -1)] * 2 + [(1, "n\x1fn n", "1,6,1\n", 1), (2, "", "", -1), (3, "", "", -1), (4, "a b c", "", -1)]
    )
    assert periodic_runs.with_runs(docs.limit(0)).collect() == []


def test_the_longest_run_and_ties(spark):
    text = " ".join(["a"] * 8 + ["x"] + ["b"] * 8 + ["y"] + ["c"] * 7)
    found = periodic_runs.with_runs(spark.createDataFrame([(text,)], "text string"))
    row = found.select(periodic_runs.longest_run(F.col("runs")).alias("r"), periodic_runs.listed(F.col("runs")).alias("all")).first()
    assert tuple(row.r) == (0, 8, 1) and row.all == "0,8,1\n9,8,1\n18,7,1\n"
