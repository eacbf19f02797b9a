from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import toxicity

# Invented words that stand for insults in these tests.
INSULTS = ["blorkhead", "snarfling", "dweezil", "grubnose"]
SYLLABLES = ["th", "ing", "ou", "er", "sha", "re", "an", "ti"]


def _text(rng, toxic):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.choice([20, 150]))]
    if toxic:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark, documents, folder):
    rng = random.Random(4)
    truth = {i: int(rng.random() < 0.2) for i in range(1200)}
    rows = [(i, _text(rng, t)) for i, t in truth.items()]
    rows += [(2000, None), (2001, ""), (None, "no id"), (2002, "the re " * 30_000 + "blorkhead dweezil snarfling"), (2003, _text(rng, 0)), (3, rows[3][1])]
    # Some labels are missing, null or repeated.
    labels = [(i, t, 1) for i, t in truth.items() if i % 10] + [(1, truth[1], 0), (2000, 0, 0), (2001, None, 0), (9999, 1, 0)]
    docs = documents(rows).withColumn("score", F.lit("mine")).withColumn("toxic", F.lit(7))
    tables = folder(documents=docs, labels=spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int"))
    got = toxicity.document_toxicity(spark, tables).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].predicted for i in (2000, 2001, None, 2002, 2003)] == [0, 0, 0, 1, 0]
    unseen = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(unseen) > 150
    assert np.mean([r.predicted == truth[r.doc_id] for r in unseen]) > 0.97


def test_without_labels_or_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score(documents([(1, "a text")]), labels).first().predicted == 0
    assert toxicity.score(documents([]), labels).count() == 0
