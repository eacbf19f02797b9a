"""Daily totals that follow the live table."""

from __future__ import annotations

import math

import pytest

from ledgerlake.plans import daily_totals, jobs
from ledgerlake.schema import TXN_SCHEMA
from ledgerlake.sources import live
from tests.warehouse import ts, uid


def rows(spark, *made_up):
    """Rows from (number, time, amount, country)."""
    full = [(uid(n), ts(at), 1, 1, amount, "Food", country, "completed") for n, at, amount, country in made_up]
    return spark.createDataFrame(full, TXN_SCHEMA)


def read(spark, totals):
    return sorted(map(tuple, daily_totals.read(spark, totals).collect()), key=str)


def afresh(spark, table, totals):
    """The same totals computed anew from all rows."""
    daily_totals.refresh(spark, table, totals)
    return read(spark, totals)


@pytest.fixture()
def table(spark, scratch):
    path = scratch + "/live"
    live.create_empty(spark, path)
    live.publish_load(spark, rows(spark, (1, "2025-01-01 10:00:00", 0.1, "MX"), (2, "2025-01-01 11:00:00", 0.2, "MX")), path, "a")
    return path


def test_each_load_counts_once(spark, scratch, table):
    totals = scratch + "/totals"
    assert daily_totals.refresh(spark, table, totals) == ["a"]
    assert [r[-2:] for r in read(spark, totals)] == [(2, 0.3)]
    assert daily_totals.refresh(spark, table, totals) == []
    more = rows(spark, (3, "2024-12-31 23:59:59", 5.0, "MX"), (4, "2025-01-01 00:00:00", 0.3, "MX"), (5, "2025-01-01 00:00:00", 1.0, None))
    live.publish_load(spark, more, table, "b")

    def stop(folder):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        daily_totals.refresh(spark, table, totals, before_publish=stop)
    assert [r[-2:] for r in read(spark, totals)] == [(2, 0.3)]
    assert daily_totals.refresh(spark, table, totals) == ["b"]
    assert sorted(r[-2:] for r in read(spark, totals)) == [(1, 1.0), (1, 5.0), (3, 0.6)]
    assert read(spark, totals) == afresh(spark, table, scratch + "/anew")


def test_compaction_changes_nothing_and_a_rebuild_everything(spark, scratch, table):
    totals = scratch + "/totals"
    daily_totals.refresh(spark, table, totals)
    live.compact(spark, table)
    assert daily_totals.refresh(spark, table, totals) == []
    live.replace_contents(spark, rows(spark, (9, "2025-03-01 10:00:00", 7.0, "CO")), table, "rebuilt")
    assert daily_totals.refresh(spark, table, totals) == ["rebuilt"]
    assert [r[-2:] for r in read(spark, totals)] == [(1, 7.0)]


def test_odd_amounts_and_an_empty_table(spark, scratch):
    table, totals = scratch + "/live", scratch + "/totals"
    live.create_empty(spark, table)
    assert daily_totals.refresh(spark, table, totals) == [] and read(spark, totals) == []
    odd = rows(spark, (1, "2025-01-01 10:00:00", math.inf, "MX"), (2, "2025-01-01 10:00:00", 1.0, "MX"), (3, "2025-01-01 10:00:00", math.nan, "CO"))
    live.publish_load(spark, odd, table, "a")
    daily_totals.refresh(spark, table, totals)
    by_country = {r["country_code"]: r["total_amount"] for r in daily_totals.read(spark, totals).collect()}
    assert by_country["MX"] == math.inf and math.isnan(by_country["CO"])


def test_totals_after_uploads_equal_those_of_the_live_table(spark, sf0001):
    want = {}
    for r in jobs.live_table_scan(spark, sf0001).collect():
        key = (r["timestamp"].date(), r["country_code"], r["category"], r["status"])
        want.setdefault(key, []).append(r["amount"])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.daily_totals_refresh(spark, sf0001).collect()}
    assert {k: n for k, (n, _) in got.items()} == {k: len(v) for k, v in want.items()}
    assert all(math.isclose(amount, math.fsum(want[k]), rel_tol=1e-12) for k, (_, amount) in got.items())
