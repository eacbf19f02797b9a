from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def _by_hand(rows):
    usable = [
        (i, n, [math.floor(256 * float(np.float32(x))) for x in v])
        for n, (i, v) in enumerate(rows)
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    want = []
    for i, n, q in usable:
        if i % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, m, v in usable if m != n and len(v) == len(q))[:5]
            want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scored)]
    return sorted(want)


@pytest.mark.parametrize("shard, block", [(4096, 4096), (100, 7)])
def test_equals_brute_force(spark, folder, monkeypatch, shard, block):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.2, 8).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[50][1]) for i in range(300)]  # one vector many times over: ties
    rows += [(100, rows[100][1]), (2000, None), (2050, []), (2100, [None] * 8), (2150, [math.nan] * 8), (2200, [math.inf] * 8)]
    rows += [(None, [1.0] * 8), (2250, [0.5, -0.5]), (2251, [0.25, 0.1]), (2300, [0.0] * 8), (-50, [-1.0] * 8)]
    tables = folder(embeddings=spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA))
    got = sorted(map(tuple, vector_search.nearest_embeddings(spark, tables).collect()))
    assert got == _by_hand(rows)


def test_empty_table_and_single_row(spark):
    for rows in ([], [(0, [1.0], "x")]):
        assert vector_search.top_inner_products(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count() == 0
