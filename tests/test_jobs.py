"""Jobs over the sample warehouse that only make sense together."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.sources import live
from ledgerlake.sources.tables import read_history


def test_live_reports_write_nothing_and_read_what_a_seeded_table_holds(spark, sf0001):
    rows = jobs.live_rows(spark, sf0001)
    assert sorted(rows.collect()) == sorted(live.scan(spark, jobs.seeded_live_table(spark, sf0001)).collect())
    counts = jobs.reconcile_counts(spark, sf0001).first()
    assert tuple(counts) == (read_history(spark, sf0001).count(), rows.count(), False)


def test_clustered_copy_holds_the_same_rows(spark, sf0001):
    assert sorted(jobs.clustered_layout(spark, sf0001).collect()) == sorted(jobs.live_rows(spark, sf0001).collect())


def test_valid_uploads_are_either_stored_or_new(spark, sf0001):
    stored = {r[0] for r in jobs.live_rows(spark, sf0001).select("transaction_id").collect()}
    valid = [tuple(r) for r in jobs._upload_valid(spark, sf0001).select("file_id", "line_no", "transaction_id").collect()]
    assert sorted(map(tuple, jobs.stored_duplicates(spark, sf0001).collect())) == sorted(r for r in valid if r[2] in stored)
    assert sorted(map(tuple, jobs.new_transactions(spark, sf0001).collect())) == sorted(r for r in valid if r[2] not in stored)


def test_load_history_adds_up_to_the_table(spark, sf0001):
    loads = jobs.live_table_load_history(spark, sf0001)
    first = {r["run"]: r["units"] for r in loads.groupBy("run").agg(F.count("unit_id").alias("units")).collect()}
    assert first[0] == 0 and first[1] > 0
    reports = jobs.csv_upload_ingest(spark, sf0001).where("inserted > 0").select("file_id", "inserted")
    assert sorted(map(tuple, loads.where("run = 1").select("unit_id", "rows").collect())) == sorted(map(tuple, reports.collect()))


def test_reprocessed_quarantine(spark, sf0001):
    quarantined = {(r["file_id"], r["line_no"]): r["rejection_type"] for r in jobs.write_quarantine(spark, sf0001).collect()}
    got = {(r["file_id"], r["line_no"]): (r["rejection_type"], r["outcome"]) for r in jobs.quarantine_reprocess(spark, sf0001).collect()}
    assert {k: t for k, (t, _) in got.items()} == quarantined
    assert all(outcome == "rejected" or kind == "future_timestamp" for kind, outcome in got.values())


def test_rejection_trend_looks_back_over_all_earlier_days(spark, sf0001):
    days = sorted(jobs.source_rejection_trend(spark, sf0001).collect(), key=lambda r: (r["source"], r["day"]))
    rows = rejected = 0
    for before, r in zip([None, *days], days):
        if before is None or before["source"] != r["source"]:
            rows = rejected = 0
        assert r["rejection_rate"] == r["rejected"] / r["data_rows"]
        assert r["earlier_rate"] == (rejected / rows if rows else None)
        rows, rejected = rows + r["data_rows"], rejected + r["rejected"]
    assert sum(r["rejected"] for r in days) == jobs.write_quarantine(spark, sf0001).count()
