from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from ledgerlake.llm import piece_codec

SYLLABLES = {"aa": ["th", "ing", "ou", "er", "sha"], "bb": ["sch", "ung", "ö", "ei", "ta"]}


def test_each_decision_takes_effect(spark, documents, folder):
    rng = random.Random(6)
    text = lambda lang: " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(200))
    rows = [(i, text(lang), lang, f"s{i % 4}") for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    copied, changed = rows[7][1], rows[8][1].replace(" ", " new ", 1)
    rows += [(900, copied.replace(" ", "\n"), "aa", "s0"), (901, changed, "bb", "s1"), (902, "12 34", "aa", "s1"), (903, None, None, None)]
    docs = documents(rows)
    seen = {}
    for name, apply in corpus_pipeline.STAGES:
        docs = apply(spark, docs, "")
        if name != "encoding":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            docs = spark.createDataFrame(docs.collect(), docs.schema)
        seen[name] = [r.doc_id for r in docs.collect()]
    assert {902, 903} & set(seen["language identification"]) == set()
    assert len(seen["language identification"]) >= 300
    assert 900 not in seen["exact deduplication"] and 901 in seen["exact deduplication"]
    assert 901 not in seen["near deduplication"] and 8 in seen["near deduplication"]
    assert len(seen["source mixing"]) != len(set(seen["source mixing"]))  # some documents are repeated
    assert sorted(seen["encoding"]) == sorted(seen["source mixing"])


def test_whole_run(spark, documents, folder):
    rng = random.Random(9)
    rows = [(i, " ".join("".join(rng.choices(SYLLABLES["aa"], k=3)) for _ in range(50)), "aa", "s") for i in range(30)]
    got = corpus_pipeline.run(spark, folder(documents=documents(rows))).collect()
    texts, codec = {i: t for i, t, _, _ in rows}, piece_codec.codec(piece_codec.default_model_file())
    assert len(got) == 30
    for r in got:
        assert r.decoded == texts[r.doc_id] == codec.model.decode(np.frombuffer(r.ids, "<u4").tolist())
