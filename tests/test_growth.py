"""Profiles of the live table after every load, and rows that arrive late."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from ledgerlake.operators.analytics import ingestion_summary
from ledgerlake.plans import arrivals, growth, jobs
from ledgerlake.schema import TXN_SCHEMA
from ledgerlake.sources import live
from tests.warehouse import ts, uid

UNIT_SCHEMA = T.StructType([*TXN_SCHEMA.fields, T.StructField("unit_id", T.LongType())])
START = ts("2025-12-01 00:00:00")


def test_profiles_equal_those_of_all_rows_so_far(spark, scratch):
    """Made-up loads of several units, recorded one after another."""
    rng, table, profiles = random.Random(6), scratch + "/live", scratch + "/growth"
    live.create_empty(spark, table)
    number, so_far, want = 0, [], []
    for step, load in enumerate(("z", "b", "a")):
        units, times = [3, 1, 2][: 1 + step], {}
        rows = []
        for k, unit in enumerate(units):
            times[unit] = START + dt.timedelta(days=step, hours=k)
            for _ in range(300):
                number += 1
                rows.append((uid(number), START - dt.timedelta(minutes=rng.randrange(9999)), rng.randrange(5000), rng.randrange(50), rng.randrange(9999) / 100,
                             "Food", rng.choice(["MX", "CO", None, f"X{number // 400}"]), rng.choice(["completed", "failed", "pending", "odd"]), unit))
            so_far = so_far + rows[-300:]
            want.append((load, unit, times[unit], [r[:8] for r in so_far]))
        live.publish_load(spark, spark.createDataFrame(rows, UNIT_SCHEMA), table, load)
        arrived = spark.createDataFrame(list(times.items()), "unit_id bigint, arrived_at timestamp_ntz")
        assert growth.record(spark, table, profiles, load, arrived)
        assert not growth.record(spark, table, profiles, load, arrived)
    assert not growth.record(spark, table, profiles, "no such load")
    got = growth.read(spark, profiles).orderBy("step", "place").collect()
    assert [(r["load_id"], r["unit_id"], r["arrived_at"]) for r in got] == [w[:3] for w in want]
    for r, (*_, rows) in zip(got, want):
        exact = ingestion_summary(spark.createDataFrame(rows, TXN_SCHEMA)).first().asDict()
        for name in ("unique_users", "unique_merchants"):
            assert r[name] == pytest.approx(exact.pop(name), rel=0.05)
        assert {name: r[name] for name in exact} == exact


def test_late_rows(spark, scratch):
    """Made-up rows: exactly two days are not late, a microsecond more is."""
    day = dt.timedelta(days=2)
    rows = [
        (uid(1), START - day, 1), (uid(2), START - day - dt.timedelta(microseconds=1), 1), (uid(3), START + day, 1),
        (uid(4), START - 9 * day, 2), (uid(5), START - 9 * day, None),
    ]
    full = [(i, at, 1, 1, 1.0, "Food", "MX", "completed", unit, "a") for i, at, unit in rows]
    live_rows = spark.createDataFrame(full, T.StructType([*UNIT_SCHEMA.fields, T.StructField("load_id", T.StringType())]))
    units = [("a", 1, "app", START), ("a", 2, "App", START), ("a", 3, "none", START), ("b", 1, "app", START)]
    units = spark.createDataFrame(units, "load_id string, unit_id bigint, source string, arrived_at timestamp_ntz")
    got = arrivals.store_late_rows(live_rows, units, scratch + "/late")
    assert sorted(map(tuple, got.collect())) == [("a", "App", 1, 1, 1.0), ("a", "app", 3, 1, 1 / 3)]
    late = {r["transaction_id"]: r["delay_s"] for r in arrivals.read_late_rows(spark, scratch + "/late").collect()}
    assert late == {uid(2): pytest.approx(172800.000001, abs=1e-7), uid(4): 9 * 172800.0}


def test_growth_and_late_arrivals_account_for_all_loaded_rows(spark, sf0001, monkeypatch):
    table = jobs.filled_live_table(spark, sf0001)
    monkeypatch.setattr(jobs, "filled_live_table", lambda *_: table)
    history = jobs.live_table_load_history(spark, sf0001).collect()
    profiles = jobs.live_table_growth(spark, sf0001).collect()
    assert {(r["run"], r["unit_id"]) for r in profiles} == {(r["run"], r["unit_id"]) for r in history}
    assert max(r["total_rows"] for r in profiles) == sum(r["rows"] for r in history)
    late = jobs.late_arrivals(spark, sf0001).collect()
    assert sum(r["loaded_rows"] for r in late) == sum(r["rows"] for r in history if r["run"])
    merged = jobs.compact_live_table(spark, sf0001).groupBy("run", "unit_id").count().collect()
    assert sorted(map(str, map(tuple, merged))) == sorted(str((r["run"], r["unit_id"], r["rows"])) for r in history)
