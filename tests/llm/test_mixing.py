from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import mixing


def _targets(sizes):
    """Water-filling by hand: cap, reshare, repeat."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), float(sum(sizes.values()))
    while free:
        share = rest / sum(weights[s] for s in free)
        above = {s for s in free if weights[s] * share >= 3 * sizes[s]}
        if not above:
            return target | {s: weights[s] * share for s in free}
        for s in above:
            target[s] = 3.0 * sizes[s]
            rest -= target[s]
        free -= above
    return target


def test_sources_come_near_their_targets(spark, documents, folder):
    rng = random.Random(1)
    rows, sizes = [], {}
    for source, n in (("a", 900), ("b", 40), ("B", 300), ("é", 10), (None, 200), ("void", 3), ("z", 5000)):
        for _ in range(n):
            size = 0 if source == "void" else min(3000, int(rng.paretovariate(1)) * 3)
            rows.append((len(rows), "w " * size, "en", source))
            sizes[source] = sizes.get(source, 0) + size
    rows += [(None, None, "en", "a"), (5, "", "en", None)]
    docs = documents(rows).withColumn("size", F.lit("mine")).withColumn("part", F.lit(0))
    tables = folder(documents=docs)
    got = mixing.source_mix(spark, tables).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mixing.source_mix(spark, tables).collect()))
    targets, taken = _targets(sizes), {}
    source_of = {i: s for i, _, _, s in rows[:-2]}
    for r in got:
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        if r.doc_id is not None and r.size:
            source = source_of[r.doc_id]
            assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
            taken[source] = taken.get(source, 0) + r.taken
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 30 + 0.002 * targets[source]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_one_document_and_empty_table(spark, documents):
    row = mixing.mix(documents([(1, "three little words")])).first()
    assert (row.size, row.source_size, row.target, row.taken) == (3, 3, 3.0, 3)
    assert mixing.mix(documents([])).count() == 0
    assert mixing.mix(documents([(1, None)])).first().taken == 0
