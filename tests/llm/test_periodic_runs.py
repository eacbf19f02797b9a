from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import periodic_runs


def runs_by_hand(words, min_words, repeats):
    """Try every period at every place, then drop those that a smaller period explains."""
    found = set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(min_words, repeats * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Random words with a few stretches that repeat."""
    words = rng.choices("abcde"[: rng.choice([1, 2, 3, 5])], k=rng.randrange(90))
    for _ in range(rng.randrange(4) if len(words) > 5 else 0):
        start, period = rng.randrange(len(words) - 2), rng.randrange(1, 9)
        for k in range(start + period, min(len(words), start + rng.randrange(3, 60))):
            words[k] = words[k - period]
    return words


@pytest.mark.parametrize("min_words, repeats", [(24, 3), (9, 3), (12, 4), (3, 3)])
def test_runs_equal_those_by_hand(min_words, repeats):
    rng = random.Random(min_words)
    for _ in range(500):
        words = made_up_words(rng)
        want = runs_by_hand(words, min_words, repeats)
        assert periodic_runs.runs_of(words, min_words, repeats) == want
        assert periodic_runs.runs_within(words, min_words, repeats) == want


def test_documents(spark, documents):
    texts = ["one two " * 12 + "end", None, "", " \t", "a b c", "x\n" * 30 + "y " * 30, "z " * 200_000]
    docs = documents(list(enumerate(texts)) + [(None, "k " * 24), (0, texts[0])]).withColumn("runs", F.lit("mine"))
    rows = periodic_runs.document_runs(docs).collect()
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in rows}
    assert len(rows) == len(texts) + 2
    assert got == {
        0: ([(0, 24, 2)], "one two end"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "a b c"),
        5: ([(0, 30, 1), (30, 30, 1)], "x y"), 6: ([(0, 200_000, 1)], "z"), None: ([(0, 24, 1)], "k"),
    }


def test_the_most_repeats_win_then_the_first_run(spark):
    pick = lambda *runs: tuple(
        spark.createDataFrame([(list(runs),)], "runs array<struct<start bigint, length bigint, period bigint>>")
        .select(periodic_runs.longest_repeating(F.col("runs")).alias("run"))
        .first()["run"]
    )
    assert pick((0, 30, 10), (5, 40, 10), (50, 40, 10)) == (5, 40, 10)
    assert pick((0, 30, 3), (0, 60, 6), (9, 29, 3)) == (0, 30, 3)


def test_empty_table(spark, documents):
    assert periodic_runs.document_runs(documents([])).count() == 0
