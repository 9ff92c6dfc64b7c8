"""Runs of repeated words on small made-up texts, against a search over every period."""

import random
import time

from pyspark.sql import functions as F

from feedmart.llm.repeats import find_repeats


def every_run(words):
    """Runs by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def search(spark, texts):
    # A column named like one of the result's parts must not matter.
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, runs string").repartition(3)
    found = rows.select("id", find_repeats(F.col("runs")).alias("found")).collect()
    return {r.id: ([tuple(run) for run in r.found.runs], r.found.collapsed) for r in found}


def test_runs_equal_a_search_over_every_period(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(2_500):
        words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 70))
        if rng.random() < 0.5 and len(words) > 8:
            start, period = rng.randrange(len(words) - 8), rng.randint(1, 8)
            words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
        texts.append(words)
    found = search(spark, [" ".join(words) for words in texts])
    assert sum(len(runs) for runs, _ in found.values()) > 1_000
    for i, words in enumerate(texts):
        runs = every_run(words)
        assert found[i] == (runs, collapsed(words, runs))


def test_odd_texts(spark):
    loop = "so it goes " * 5
    found = search(spark, [None, "", " \t\n", "one", loop, loop, "a b " * 6, "﻿a\x1cb c", "la\x0bla\x0cla\rla\nla\tla"])
    assert found[0] == found[1] == found[2] == ([], "")
    assert found[3] == ([], "one")
    assert found[4] == found[5] == ([(0, 15, 3)], "so it goes")
    assert found[6] == ([(0, 6, 1)], "a b")  # no other white space separates words
    assert found[7] == ([], "﻿a\x1cb c")
    assert found[8] == ([(0, 6, 1)], "la")


def test_long_texts_take_seconds(spark):
    numbers = " ".join(map(str, range(200_000)))
    began = time.monotonic()
    found = search(spark, ["a " * 500_000, f"{numbers} {numbers}", "x y z " * 100_000])
    assert time.monotonic() - began < 60
    assert found[0] == ([(0, 500_000, 1)], "a")
    assert found[1] == ([], f"{numbers} {numbers}")
    assert found[2] == ([(0, 300_000, 3)], "x y z")


def test_empty_table(spark):
    assert search(spark, []) == {}
