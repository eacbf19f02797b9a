"""CSV and JSON files that land in a folder, against the same data given as tables."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake.plans import ingest
from ledgerlake.sources import landing, live
from ledgerlake.streaming.landing import _lister, start_landing_stream
from ledgerlake.streaming.uploads import read_reports
from tests.warehouse import HEADER, uid

# Made-up files: microsecond of arrival in December 2025, kind, id and text.
START = 1_764_583_200_000_000
ROW = "{},2025-12-01 08:00:00,5,6,7.50,Food,MX,completed"
ITEM = {"timestamp": "2025-12-01 08:00:00", "user_id": 5, "merchant_id": 6, "amount": 1.5, "category": "Food", "country_code": "MX", "status": "completed"}
FILES = [
    (0, "csv", 1, "\n".join([HEADER, ROW.format(uid(1)), ROW.format(uid(2)), ""])),
    (0, "json", 1, json.dumps([ITEM | {"transaction_id": uid(2)}, ITEM | {"transaction_id": uid(3)}])),
    (5, "csv", 2, "\n"),
    (6, "csv", 3, ",".join(reversed(HEADER.split(","))) + "\n" + ",".join(reversed(ROW.format(uid(3)).split(","))) + "\n" + "\n"),
    (7, "json", 2, "{}"),
    (8, "csv", 4, HEADER + "\n" + ROW.format(uid(4)).replace("7.50", "abc")),
]
WANT = {
    ("csv", 1): (True, 2, 2, 0), ("json", 1): (True, 2, 1, 1), ("csv", 2): (False, 0, 0, 0),
    ("csv", 3): (True, 1, 0, 1), ("json", 2): (False, 0, 0, 0), ("csv", 4): (True, 1, 0, 0),
}


def _land(folder, files):
    for at, kind, number, text in files:
        path = folder / f"kind={kind}" / f"arrived_us={START + at}" / f"source_id={number}"
        path.mkdir(parents=True)
        (path / "some name").write_bytes(text.encode())


def _counts(report):
    return {(r["kind"], r["source_id"]): (r["accepted"], r["received"], r["inserted"], r["duplicates"]) for r in report.collect()}


def test_files_of_both_kinds_fill_one_table(spark, scratch, tmp_path):
    _land(tmp_path, FILES)
    live.create_empty(spark, scratch + "/live")
    report = ingest.ingest_landed(spark, landing.read_landed(spark, str(tmp_path)), scratch + "/live", scratch + "/out", run_no=1)
    assert _counts(report) == WANT
    assert sorted((r["transaction_id"], r["amount"]) for r in live.scan(spark, scratch + "/live").collect()) == [(uid(1), 7.5), (uid(2), 7.5), (uid(3), 1.5)]


def test_stream_of_files_survives_a_stop(spark, scratch, tmp_path):
    table = scratch + "/live"
    live.create_empty(spark, table)

    def run(stop=None):
        query = start_landing_stream(spark, str(tmp_path), table, scratch + "/out", scratch + "/reports", scratch + "/checkpoint", stop)
        try:
            assert query.awaitTermination(120)
        finally:
            query.stop()

    def stop(load):
        raise RuntimeError("stopped")

    _land(tmp_path, FILES[:1])
    run()
    _land(tmp_path, FILES[1:])
    with pytest.raises(StreamingQueryException):
        run(stop)
    run()
    assert _counts(read_reports(spark, scratch + "/reports")) == WANT
    assert live.scan(spark, table).count() == 3


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    _land(tmp_path, [(i, "csv", i, "") for i in range(60)])
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    _lister(spark).read.format(landing.FORMAT).options(**landing.OPTIONS).load(str(tmp_path))
    tracker = context.statusTracker()
    tasks = [tracker.getStageInfo(s).numTasks for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 4 * context.defaultParallelism < 60
