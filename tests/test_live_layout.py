"""The live table's files: lookups by bucket, and merging small loads."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from ledgerlake.operators.loading import load
from ledgerlake.schema import TXN_SCHEMA
from ledgerlake.sources import live
from tests.warehouse import ts, uid

# Made-up rows.
VALUES = (ts("2025-01-01 10:00:00.750"), 1, 1, 2.675, "Food", "MX", "completed")
BATCH_SCHEMA = T.StructType([*TXN_SCHEMA.fields, T.StructField("seq", T.IntegerType()), T.StructField("unit_id", T.LongType())])


def batch(spark, numbers, unit=1):
    return spark.createDataFrame([(uid(n), *VALUES, i, unit) for i, n in enumerate(numbers)], BATCH_SCHEMA)


def files(rows):
    return {r[0] for r in rows.select("_metadata.file_path").distinct().collect()}


@pytest.fixture()
def table(spark, scratch):
    """A table of three loads."""
    path = scratch + "/live"
    live.create_empty(spark, path)
    for name, numbers in (("a", range(100)), ("b", range(100, 130)), ("c", range(130, 160))):
        live.publish_load(spark, batch(spark, numbers, unit=ord(name)), path, name)
    return path


def contents(spark, table):
    return sorted(live.scan(spark, table, with_load=True).collect())


def test_a_small_batch_reads_only_its_buckets(spark, table):
    stored = live.stored_ids(spark, table, batch=batch(spark, [5, 999]))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "id_bucket" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert uid(5) in {r[0] for r in stored.collect()}
    assert len(files(stored)) <= 6 < len(files(live.scan(spark, table)))  # two buckets of three loads
    # Every id of a batch over all buckets is found where it was stored.
    result = load(spark, batch(spark, range(150, 170)), table, ["seq"], "d")
    assert (result.inserted, result.duplicates) == (10, 10)


def test_compaction_keeps_rows_loads_and_replays(spark, table):
    before, many = contents(spark, table), len(files(live.scan(spark, table)))
    assert live.compact(spark, table) == 3
    assert contents(spark, table) == before
    assert len(files(live.scan(spark, table))) <= many / 2
    assert live.load_ids(spark, table) == ["a", "b", "c"]
    assert live.compact(spark, table) == 0 and contents(spark, table) == before
    # A load that was merged is recognised; other rows under its name are an error.
    assert live.publish_load(spark, batch(spark, range(100, 130)), table, "b") == 30
    with pytest.raises(live.LoadNameTakenError):
        live.publish_load(spark, batch(spark, [7777]), table, "b")
    assert contents(spark, table) == before
    live.publish_load(spark, batch(spark, [7777]), table, "d")
    assert live.compact(spark, table, buckets=2) == 1
    assert [r["load_id"] for r in contents(spark, table)].count("d") == 1 and len(contents(spark, table)) == 161
    assert len(files(live.scan(spark, table))) <= 4


def test_a_stopped_compaction_changes_nothing(spark, table):
    before = contents(spark, table)

    def stop(name):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        live.compact(spark, table, before_publish=stop)
    assert contents(spark, table) == before


def test_a_load_published_meanwhile_is_not_lost(spark, table):
    late = lambda name: live.publish_load(spark, batch(spark, [500]), name, "late")
    with pytest.raises(live.ConcurrentWriteError):
        live.compact(spark, table, before_publish=late)
    assert len(contents(spark, table)) == 161


def test_rows_of_some_loads_read_only_their_files(spark, table):
    assert {r["load_id"] for r in live.scan_loads(spark, table, ["a", "c"]).collect()} == {"a", "c"}
    own = files(live.scan_loads(spark, table, ["b"]))
    assert own and all("published=b/" in f for f in own)
    live.compact(spark, table)
    live.publish_load(spark, batch(spark, [500]), table, "d")
    assert {r["load_id"] for r in live.scan_loads(spark, table, ["b", "d"]).collect()} == {"b", "d"}
