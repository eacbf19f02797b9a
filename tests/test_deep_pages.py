"""Pages far down an order, found through counts of ranges."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlake.operators import users
from ledgerlake.schema import TXN_SCHEMA
from tests.warehouse import ts, uid


@pytest.fixture(scope="module")
def rows():
    """Made-up rows of one user: a third share one moment, others a second or a day."""
    rng, start = random.Random(4), ts("2025-01-01 00:00:00")
    times = [start + dt.timedelta(days=rng.choice([0, 1, 1, 5, 300]), seconds=rng.choice([0, 0, 7, 80_000]), microseconds=rng.choice([0, 0, 3])) for _ in range(600)]
    times += [start + dt.timedelta(days=2)] * 300
    ids = [uid(rng.randrange(1 << 32)) for _ in times]
    return [(i, at, 1, 1, 1.0, "Food", "MX", "failed") for i, at in dict(zip(ids, times)).items()]


@pytest.mark.parametrize("size", [1, 7, 100])
def test_every_page_equals_a_full_sort(spark, rows, monkeypatch, size):
    monkeypatch.setattr(users, "HELD_ROWS", 120)
    table = spark.createDataFrame(rows, TXN_SCHEMA).cache()
    newest = [r[0] for r in sorted(sorted(rows, key=lambda r: r[0]), key=lambda r: r[1], reverse=True)]
    last = -(-len(rows) // size)
    for page in {1, 2, last // 3, last // 2, last // 2 + 1, last - 1, last, last + 1}:
        got = [(r["position"], r["transaction_id"]) for r in users.user_transactions_page(table, 1, page, size).collect()]
        first = (page - 1) * size
        assert got == list(enumerate(newest[first : first + size], start=first + 1))
    assert [r["transaction_id"] for r in users.admin_search(table, page=6, page_size=size).collect()] == newest[5 * size : 6 * size]


def test_few_rows_are_held_before_a_deep_page(spark, rows, monkeypatch):
    monkeypatch.setattr(users, "HELD_ROWS", 120)
    table = spark.createDataFrame(rows, TXN_SCHEMA)
    for skip in range(0, len(rows), 90):
        held, before = users._range_of_page(table, skip, 20)
        assert 0 <= skip - before <= 100 and held.count() > skip - before
