"""The one-pass ingest decisions against a literal unit-by-unit simulation on the sample tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.plans.ingest import check_rows
from ledgerlake.sources import live
from ledgerlake.sources.tables import read_table
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _path(folder):
    p = data_root() / folder
    if not p.exists():
        pytest.skip(f"no {folder} tables")
    return str(p)


def _stored(spark, folder):
    return {r["transaction_id"] for r in live.scan(spark, jobs.seeded_live_table(spark, folder)).select("transaction_id").collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_upload_ingest_equals_file_by_file(spark, folder):
    path = _path(folder)
    stored = _stored(spark, path)
    checked = jobs._upload_checked(spark, path)
    rows = checked.select("file_id", "line_no", "as_of", "outcome", "t_transaction_id").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_id"], []).append(r)
    files = sorted(pq.read_table(f"{path}/upload_files.parquet").to_pylist(), key=lambda f: (f["received_at"], f["file_id"]))
    expected = {}
    for f in files:
        inserted = 0
        for r in sorted(by_file.get(f["file_id"], []), key=lambda r: r["line_no"]):
            if r["outcome"] == "valid" and r["t_transaction_id"] not in stored:
                stored.add(r["t_transaction_id"])
                inserted += 1
        expected[f["file_id"]] = inserted
    got = {r["file_id"]: r["inserted"] for r in jobs.csv_upload_ingest(spark, path).collect()}
    assert got == expected


def _api_items(path, service):
    out = []
    for r in sorted(pq.read_table(f"{path}/api_requests.parquet").to_pylist(), key=lambda r: (r["received_at"], r["request_id"])):
        if r["service"] != service:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            body = None
        items = body.get("transactions") if isinstance(body, dict) else None
        out.append((r["request_id"], items if isinstance(items, list) else None))
    return out


@pytest.mark.parametrize("service", ["api", "backoffice"])
@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_inserts_equal_request_by_request(spark, folder, service):
    path = _path(folder)
    stored = _stored(spark, path)
    violations = {r["request_id"] for r in jobs.strict_batch_violations(spark, path).collect()}
    got = {r["request_id"]: r.asDict() for r in (jobs.api_batch_insert if service == "api" else jobs.backoffice_batch_insert)(spark, path).collect()}
    for request_id, items in _api_items(path, service):
        received = len(items) if items is not None else 0
        accepted = items is not None and 1 <= received <= 500 and request_id not in violations
        inserted = 0
        if accepted:
            for item in items:
                if item["transaction_id"] not in stored:
                    stored.add(item["transaction_id"])
                    inserted += 1
        assert got[request_id] == {
            "request_id": request_id, "accepted": accepted, "received": received, "inserted": inserted,
            "duplicates_skipped": received - inserted if accepted else 0,
        }


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_records_match_python_json(spark, folder):
    path = _path(folder)
    got = {(r["batch_id"], r["position"]): r.asDict() for r in jobs.json_batch_records(spark, path).collect()}
    want = {}
    for b in pq.read_table(f"{path}/feed_batches.parquet").to_pylist():
        try:
            doc = json.loads(b["payload"])
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for pos, item in enumerate(doc):
            item = item if isinstance(item, dict) else {}
            ts = item.get("timestamp")
            numeric_ts = isinstance(ts, (int, float)) and not isinstance(ts, bool)
            row = {"batch_id": b["batch_id"], "position": pos}
            for k in ("transaction_id", "timestamp", "user_id", "merchant_id", "amount", "category", "country_code", "status"):
                v = item.get(k)
                row[k] = None if v is None or (k == "timestamp" and numeric_ts) else (v if isinstance(v, str) else json.dumps(v))
            row["timestamp_epoch"] = float(ts) if numeric_ts else None
            want[(b["batch_id"], pos)] = row
    assert got.keys() == want.keys()
    diff = [k for k in want if got[k] != want[k]]
    assert not diff, [(got[k], want[k]) for k in diff[:3]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_combined_feed_equals_arrival_by_arrival(spark, folder):
    path = _path(folder)
    table = jobs.seeded_live_table(spark, path)
    stored = {r["transaction_id"]: r["amount"] for r in live.scan(spark, table).select("transaction_id", "amount").collect()}
    uploads = jobs._upload_checked(spark, path).where("outcome = 'valid'").select("file_id", "line_no", "t_transaction_id", "t_amount").collect()
    files = {f["file_id"]: f["received_at"] for f in pq.read_table(f"{path}/upload_files.parquet").to_pylist()}
    arrivals = [((files[fid], 0, fid), sorted([r for r in uploads if r["file_id"] == fid], key=lambda r: r["line_no"])) for fid in files]
    violations = {r["request_id"] for r in jobs.strict_batch_violations(spark, path).collect()}
    received = {r["request_id"]: r["received_at"] for r in pq.read_table(f"{path}/api_requests.parquet").to_pylist()}
    for request_id, items in _api_items(path, "api"):
        if items is not None and 1 <= len(items) <= 500 and request_id not in violations:
            rows = [{"t_transaction_id": i["transaction_id"], "t_amount": i["amount"]} for i in items]
            arrivals.append(((received[request_id], 1, request_id), rows))
    for _, rows in sorted(arrivals, key=lambda a: a[0]):
        for r in rows:
            stored.setdefault(r["t_transaction_id"], r["t_amount"])
    got = {r["transaction_id"]: r["amount"] for r in jobs.combined_live_ingest(spark, path).select("transaction_id", "amount").collect()}
    assert got == stored
