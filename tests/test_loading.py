"""Loading into the live table: first arrival wins, idempotence, all-or-nothing, seeding."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from ledgerlake import storage
from ledgerlake.operators.loading import load
from ledgerlake.plans import live_table
from ledgerlake.schema import TXN_SCHEMA
from ledgerlake.sources import live
from ledgerlake.sources.tables import with_stored_order
from tests.warehouse import ts, uid

# Made-up rows.
ROW = (uid(1), ts("2025-01-01 10:00:00.750"), 1, 1, 2.675, "Food", "MX", "completed")


BATCH_SCHEMA = T.StructType([*TXN_SCHEMA.fields, T.StructField("seq", T.IntegerType())])


def _batch(spark, rows):
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], BATCH_SCHEMA)


def test_empty_load_and_missing_table(spark, scratch):
    table = scratch + "/live"
    live.create_empty(spark, table)
    assert load(spark, _batch(spark, []), table, ["seq"], "l1").batch_rows == 0
    with pytest.raises(live.MissingTableError):
        load(spark, _batch(spark, [ROW]), scratch + "/absent", ["seq"], "l2")


def test_first_arrival_wins_and_reload_inserts_nothing(spark, scratch):
    table = scratch + "/live"
    live.create_empty(spark, table)
    rows = [ROW, (uid(1), *ROW[1:4], 9.0, *ROW[5:]), (uid(2), *ROW[1:])]
    first = load(spark, _batch(spark, rows), table, ["seq"], "l1")
    assert (first.inserted, first.duplicates) == (2, 1)
    assert {r["transaction_id"]: r["amount"] for r in live.scan(spark, table).collect()} == {uid(1): 2.675, uid(2): 2.675}
    second = load(spark, _batch(spark, rows), table, ["seq"], "l2")
    assert (second.inserted, second.duplicates) == (0, 3)
    assert live.load_ids(spark, table) == ["l1"]


def test_stored_id_twice_counts_two_duplicates(spark, scratch):
    table = scratch + "/live"
    live.create_empty(spark, table)
    load(spark, _batch(spark, [ROW]), table, ["seq"], "l1")
    again = load(spark, _batch(spark, [ROW, ROW]), table, ["seq"], "l2")
    assert (again.inserted, again.duplicates) == (0, 2)


def test_bootstrap_merge_rebuild(spark, scratch):
    hist_path = scratch + "/history.parquet"
    rows = [ROW, (uid(1), *ROW[1:4], 9.0, *ROW[5:]), (uid(2), *ROW[1:7], None), (uid(3), *ROW[1:])]
    spark.createDataFrame(rows, TXN_SCHEMA).coalesce(1).write.parquet(hist_path)
    history = with_stored_order(spark.read.parquet(hist_path))

    boot = scratch + "/boot"
    assert live_table.bootstrap(spark, history, boot)
    assert not live_table.bootstrap(spark, history, boot)
    got = {r["transaction_id"]: r for r in live.scan(spark, boot).collect()}
    assert set(got) == {uid(1), uid(3)} and got[uid(1)]["amount"] == 2.675
    assert got[uid(1)]["timestamp"] == ts("2025-01-01 10:00:00.750")

    merged = scratch + "/merged"
    live.create_empty(spark, merged)
    first = live_table.merge_missing(spark, history, merged)
    second = live_table.merge_missing(spark, history, merged)
    assert (first.added, second.added) == (2, 0)
    m = {r["transaction_id"]: r for r in live.scan(spark, merged).collect()}
    assert m[uid(1)]["amount"] == 2.67 and m[uid(1)]["timestamp"] == ts("2025-01-01 10:00:00")

    live_table.rebuild(spark, history, boot)
    r = {x["transaction_id"]: x for x in live.scan(spark, boot).collect()}
    assert set(r) == {uid(1), uid(3)} and r[uid(3)]["amount"] == 2.67


def test_rebuild_is_one_step(spark, scratch, monkeypatch):
    """A rebuild that stops before its rename leaves the table as it was."""
    table = scratch + "/live"
    live.create_empty(spark, table)
    load(spark, _batch(spark, [ROW]), table, ["seq"], "l1")
    new = spark.createDataFrame([(uid(7), *ROW[1:])], TXN_SCHEMA)

    def crash(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(storage, "rename", crash)
        with pytest.raises(KeyboardInterrupt):
            live.replace_contents(spark, new, table, "rebuilt")
    assert [r["transaction_id"] for r in live.scan(spark, table).collect()] == [uid(1)]
    live.replace_contents(spark, new, table, "rebuilt")
    assert [r["transaction_id"] for r in live.scan(spark, table).collect()] == [uid(7)]


def test_a_load_name_is_used_once(spark, scratch):
    table = scratch + "/live"
    live.create_empty(spark, table)
    load(spark, _batch(spark, [ROW]), table, ["seq"], "l1")
    with pytest.raises(live.LoadNameTakenError):
        load(spark, _batch(spark, [(uid(8), *ROW[1:])]), table, ["seq"], "l1")
    assert live.scan(spark, table).count() == 1
    rows = live.scan(spark, table)
    assert live.publish_load(spark, rows, table, "l1") == 1  # the same rows again change nothing
    assert live.scan(spark, table).count() == 1


def test_published_loads_are_id_sorted_and_leave_no_staging(spark, scratch):
    table = scratch + "/live"
    live.create_empty(spark, table)
    rows = [(uid(i), *ROW[1:]) for i in (5, 3, 9, 1, 7)]
    load(spark, _batch(spark, rows), table, ["seq"], "l1")
    folder, _ = live._current(spark, table)
    assert storage.list_names(spark, f"{folder}/_staging") == []
    files = [r[0] for r in live.scan(spark, table).select("_metadata.file_path").distinct().collect()]
    ids = [[r[0] for r in spark.read.parquet(f).select("transaction_id").collect()] for f in files]
    assert all(own == sorted(own) for own in ids)
    assert sorted(sum(ids, [])) == sorted(r[0] for r in rows)
