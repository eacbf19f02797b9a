from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import language_id

# Syllables of two invented languages that share most letters.
SYLLABLES = {"aa": ["th", "ing", "ou", "er", "sha"], "bb": ["sch", "ung", "ö", "ei", "ta"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_texts_are_recognised(spark, documents, folder):
    rng = random.Random(2)
    rows = [(i, _text(rng, lang, rng.choice([4, 40, 400])), lang, "s") for i in range(600) for lang in [rng.choice(["aa", "bb"])]]
    # Wrong labels of held-out rows must not matter, nor do rows without a label.
    truth = {i: lang for i, _, lang, _ in rows}
    rows += [(1000, None, "aa", "s"), (1001, "12 + 3 = 15 !", "aa", "s"), (1002, "", "bb", "s"), (None, _text(rng, "bb", 9), None, None), (1003, _text(rng, "aa", 60_000), None, "s")]
    docs = documents(rows).withColumn("score", F.lit("mine")).withColumn("_p", F.lit(0))
    got = language_id.document_languages(spark, folder(documents=docs)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002, None, 1003)] == ["und", "und", "und", "bb", "aa"]
    unseen = [r for r in got if r.held_out and r.doc_id in truth]
    assert 150 < len(unseen) < 250
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in unseen]) > 0.97
    kept = language_id.identified_documents(docs)
    assert kept.columns == docs.columns and 600 <= kept.count() <= 602


def test_windows_cover_whole_texts():
    texts = ["", "ab", "x" * language_id.WINDOW, "é" * 300]
    windows, sizes, first = language_id.byte_windows(texts)
    assert first.tolist() == [0, 1, 2, 3] and sizes.tolist() == [1, 2, 256, 256, 256, 88]
    assert windows[3:].tobytes().rstrip(b"\0").decode() == texts[3]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = language_id.ByteNetwork(["a", "b", "c"])
    network.tables = [t.astype(np.float64) for t in network.tables]
    network.dense = network.dense.astype(np.float64)
    batch, truth = rng.integers(97, 110, (5, 20)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    loss = lambda: -np.log(network.probabilities(batch)[np.arange(5), truth]).mean()
    gradients = network._gradients(batch, truth)
    for weights, gradient in ((network.tables[1], gradients[1]), (network.dense, gradients[3])):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = loss()
        weights[at] += 1e-6
        assert abs((loss() - before) / 1e-6 - gradient[at]) < 1e-3


def test_without_labels_or_rows(spark, documents):
    assert language_id.identify(documents([(1, "text", None, None)])).first().lang_pred == "und"
    assert language_id.identify(documents([])).count() == 0
