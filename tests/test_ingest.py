"""Upload ingestion end to end on a small made-up warehouse."""

from __future__ import annotations

import json
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import ingest, jobs
from ledgerlake.sources import live
from ledgerlake.sources.tables import read_table
from tests.warehouse import HEADER, file_lines, ts, uid, write_tables

# Everything below is made up for the test.
HISTORY = [
    (uid(1), ts("2025-11-01 10:00:00"), 7, 100, 10.0, "Food", "MX", "completed"),
    (uid(2), ts("2025-11-02 10:00:00"), 8, 101, 20.0, "Travel", "CO", "failed"),
]
GOOD = [
    f"{uid(10)},2025-12-01 10:00:00,1,5,10.50,Food,MX,completed",
    f"{uid(11)},2025-12-01T11:00:00Z,2,6,20.00,Travel,CO,failed",
    f"{uid(12)},2025-12-01,3,7,30.125,Health,BR,pending",
    f"{uid(13)},2025-12-01T12:00:00.5,4,8,40,Retail,mx,completed",
    f"{uid(14)},2025-12-01 13:00:00,5,9,-10,Food,MX,completed",
]
MIXED_HEADER = " status , amount,transaction_id,timestamp,user_id,merchant_id,category,country_code,notes"
MIXED = [
    MIXED_HEADER,
    f"completed,5.00,{uid(20)},2025-12-02 09:00:00,1,1,Food,MX,first",
    f"completed,6.00,{uid(20)},2025-12-02 09:00:00,1,1,Food,MX,repeat in file",
    f"failed,7.00,{uid(1)},2025-12-02 09:00:00,1,1,Food,MX,stored id",
    "completed,abc,%s,2025-12-02 09:00:00,1,1,Food,MX,bad amount" % uid(21),
    "completed,1.00,%s,2025-12-02 09:00:00,abc,1,Food,MX,bad user" % uid(22),
    "completed,1.00,%s,2025-12-02T09:00:00+02:00,1,1,Food,MX,offset" % uid(23),
    f"completed,1.00,{uid(24)},2025-12-03 11:00:00,1,1,Food,MX,exactly one hour ahead",
    f"completed,1.00,{uid(25)},2025-12-03 11:00:01,1,1,Food,MX,one second more",
    f"completed,1.00,{uid(26)},2025-12-02 09:00:00,1,1,Food,   ,blank country",
    f"completed,1.00,{uid(27)}",
    f'completed,"1.00",{uid(28)},2025-12-02 09:00:00,1,1,"Food",DO,x,extra,fields',
    f"refunded,1.00,timestamp,2025-12-02 09:00:00,1,1,Food,MX,id is a word",
    f"refunded,1.00,{uid(29)},2025-12-02 09:00:00,1,1,Food,MX,status unchecked",
    "",
]
FILES = [
    (1, "a.csv", ts("2025-12-10 10:00:00"), "portal"),
    (2, "a.csv", ts("2025-12-11 10:00:00"), "portal"),
    (3, "h.csv", ts("2025-12-05 10:00:00"), "portal"),
    (4, "m.csv", ts("2025-12-06 10:00:00"), "portal"),
    (5, "e.csv", ts("2025-12-07 10:00:00"), "portal"),
    (6, "x.csv", ts("2025-12-03 10:00:00"), "sftp"),
]
LINES = (
    file_lines(1, [HEADER, *GOOD])
    + file_lines(2, [HEADER, *GOOD])
    + file_lines(3, [HEADER])
    + file_lines(4, ["transaction_id,timestamp,user_id,merchant_id,category,country_code,status", "x,y,1,1,Food,MX,completed"])
    + file_lines(6, MIXED)
)


@pytest.fixture()
def warehouse(spark, scratch):
    return write_tables(spark, scratch + "/wh", history=HISTORY, files=FILES, lines=LINES)


def _report(rows):
    return {r["file_id"]: r.asDict() for r in rows}


def test_ingest_report_per_file(spark, warehouse):
    rep = _report(jobs.csv_upload_ingest(spark, warehouse).collect())
    assert (rep[1]["rows_in_csv"], rep[1]["valid"], rep[1]["rejected"], rep[1]["inserted"]) == (5, 4, 1, 4)
    assert rep[1]["by_error"] == {"amount_out_of_range": 1}
    assert (rep[2]["inserted"], rep[2]["duplicates"]) == (0, 4)
    assert [rep[i]["refusal"] for i in (3, 4, 5)] == ["no_data_rows", "missing_columns", "empty_file"]
    for i in (3, 4, 5):
        assert not rep[i]["accepted"] and rep[i]["rows_in_csv"] == 0 and rep[i]["by_error"] == {}
    m = rep[6]
    assert m["rows_in_csv"] == 13 and m["parse_errors"] == 3
    assert m["by_error"] == {"future_timestamp": 1, "null_field": 2, "invalid_transaction_id": 1}
    # uid(20) twice in the file: first kept; uid(1) stored already.
    assert m["valid"] == 6 and m["inserted"] == 4 and m["duplicates"] == 2
    for r in rep.values():
        assert r["rows_in_csv"] == r["extracted"] + r["parse_errors"]
        assert r["extracted"] == r["valid"] + r["rejected"]
        assert r["valid"] == r["inserted"] + r["duplicates"]


def test_live_table_after_ingest(spark, warehouse):
    table, _, _ = jobs.run_upload_ingest(spark, warehouse)
    rows = {r["transaction_id"]: r for r in live.scan(spark, table).collect()}
    assert len(rows) == 2 + 4 + 4
    assert rows[uid(20)]["amount"] == 5.0
    assert rows[uid(1)]["amount"] == 10.0
    assert rows[uid(12)]["amount"] == 30.12 and rows[uid(13)]["country_code"] == "MX"
    assert rows[uid(28)]["country_code"] == "DO" and rows[uid(29)]["status"] == "refunded"
    assert rows[uid(24)]["timestamp"] == ts("2025-12-03 11:00:00")


def test_replay_stores_nothing_new(spark, warehouse):
    table, outputs, (first, second) = jobs.run_upload_ingest(spark, warehouse, runs=2)
    a, b = _report(first.collect()), _report(second.collect())
    for fid, r in b.items():
        assert r["inserted"] == 0 and r["duplicates"] == r["valid"]
        assert {k: v for k, v in r.items() if k not in ("inserted", "duplicates")} == {
            k: v for k, v in a[fid].items() if k not in ("inserted", "duplicates")
        }
    assert live.scan(spark, table).count() == 10
    quarantine = ingest.read_json_table(spark, outputs.quarantine, ingest.QUARANTINE_SCHEMA)
    assert quarantine.count() == 2 * sum(r["rejected"] for r in a.values())
    log = ingest.read_json_table(spark, outputs.run_log, ingest.RUN_LOG_SCHEMA)
    assert sorted(log.groupBy("run_no").count().collect()) == [(1, 6), (2, 6)]


class Stop(Exception):
    pass


def _stop(load):
    raise Stop(load)


def _uploads(spark, warehouse):
    return read_table(spark, warehouse, "upload_files"), read_table(spark, warehouse, "upload_lines")


def test_restart_after_stop_equals_one_run(spark, warehouse):
    whole, _, _ = jobs.run_upload_ingest(spark, warehouse)
    expected = sorted(live.scan(spark, whole).collect())
    table = jobs.seeded_live_table(spark, warehouse)
    outputs = ingest.IngestOutputs.under(table + "-out")
    files, lines = _uploads(spark, warehouse)
    with pytest.raises(Stop):
        ingest.ingest_uploads(spark, files, lines, table, outputs, run_no=1, before_publish=_stop)
    assert live.scan(spark, table).count() == 2  # nothing of the stopped run is visible
    ingest.ingest_uploads(spark, files, lines, table, outputs, run_no=1)
    assert sorted(live.scan(spark, table).collect()) == expected


def test_loads_of_different_runs_never_hide_each_other(spark, warehouse):
    """Upload run 1 and feed run 1 write to one table, then a request repeats one of their ids."""
    table = jobs.seeded_live_table(spark, warehouse)
    outputs = ingest.IngestOutputs.under(table + "-out")
    inserted = sum(r["inserted"] for r in ingest.ingest_uploads(spark, *_uploads(spark, warehouse), table, outputs, run_no=1).collect())
    item = {"transaction_id": uid(900), "timestamp": "2025-12-01T10:00:00", "user_id": 5, "merchant_id": 6, "amount": 7.5,
            "category": "Food", "country_code": "MX", "status": "completed"}
    batches = spark.createDataFrame([(1, "ledger", ts("2025-12-02"), json.dumps([item]))], "batch_id bigint, source string, sent_at timestamp_ntz, payload string")
    assert [r["inserted"] for r in ingest.ingest_feed_batches(spark, batches, table, outputs, run_no=1).collect()] == [1]
    schema = "request_id bigint, service string, received_at timestamp_ntz, body string"
    new = item | {"transaction_id": uid(901)}
    for run_no, items, counts in ((1, [item, new], 1), (2, [new], 0)):
        requests = spark.createDataFrame([(run_no, "api", ts("2025-12-03"), json.dumps({"transactions": items}))], schema)
        assert [r["inserted"] for r in ingest.apply_batch_requests(spark, requests, table, "api", run_no).collect()] == [counts]
    rows = live.scan(spark, table)
    assert rows.count() == rows.select("transaction_id").distinct().count() == 2 + inserted + 2
    assert len(live.load_ids(spark, table)) == 4  # history and one load for each run that added rows


def test_one_load_holds_all_units_of_a_run(spark, warehouse):
    table, _, (report,) = jobs.run_upload_ingest(spark, warehouse)
    assert sorted(live.load_ids(spark, table)) == ["history", "uploads-1"]
    added = {r["file_id"]: r["inserted"] for r in report.collect() if r["inserted"]}
    rows = live.scan(spark, table, with_load=True).where("load_id = 'uploads-1'")
    assert {r["unit_id"]: r["count"] for r in rows.groupBy("unit_id").count().collect()} == added


def test_same_run_replayed_is_idempotent(spark, warehouse):
    table = jobs.seeded_live_table(spark, warehouse)
    outputs = ingest.IngestOutputs.under(table + "-out")
    files, lines = read_table(spark, warehouse, "upload_files"), read_table(spark, warehouse, "upload_lines")
    first = sorted(ingest.ingest_uploads(spark, files, lines, table, outputs, run_no=1).collect())
    again = sorted(ingest.ingest_uploads(spark, files, lines, table, outputs, run_no=1).collect())
    assert first == again
    assert live.scan(spark, table).count() == 10
    quarantine = ingest.read_json_table(spark, outputs.quarantine, ingest.QUARANTINE_SCHEMA)
    assert quarantine.count() == sum(r["rejected"] for r in first)


def test_parse_errors_keep_raw_text(spark, warehouse):
    rows = {r["line_no"]: r for r in jobs.parse_error_rows(spark, warehouse).where(F.col("file_id") == 6).collect()}
    assert rows[5]["amount"] == "abc" and rows[5]["failed_fields"] == ["amount"]
    assert rows[6]["failed_fields"] == ["user_id"]
    assert rows[7]["failed_fields"] == ["timestamp"]
    assert "abc" in rows[5]["parse_error"]


def test_raw_rows_shapes(spark, warehouse):
    rows = {r["line_no"]: r for r in jobs.raw_csv_rows(spark, warehouse).where(F.col("file_id") == 6).collect()}
    assert rows[11]["shape"] == "short" and rows[11]["timestamp"] is None
    assert rows[12]["shape"] == "long" and rows[12]["amount"] == "1.00" and rows[12]["category"] == "Food"
    assert rows[2]["shape"] == "full" and rows[2]["status"] == "completed"
    assert rows[10]["country_code"] == "   "
    assert 15 not in rows  # the trailing empty line is not a data row


def test_quarantine_and_run_summaries(spark, warehouse):
    summary = jobs.quarantine_daily_summary(spark, warehouse).collect()
    assert sum(r["rejected_rows"] for r in summary) == 2 * 6
    assert {r["run_no"] for r in summary} == {1, 2}
    totals = {r["run_no"]: r for r in jobs.ingest_run_totals(spark, warehouse).collect()}
    assert totals[1]["files"] == totals[2]["files"] == 6
    assert totals[1]["inserted"] == 8 and totals[2]["inserted"] == 0
    assert totals[1]["refused_files"] == 3 and totals[1]["valid"] == totals[2]["duplicates"]
