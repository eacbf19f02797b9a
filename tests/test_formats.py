"""File formats: round trips, CSV and JSON Lines layout."""

from __future__ import annotations

import csv
import io
import json

from ledgerlake.schema import TXN_SCHEMA
from ledgerlake.sources import files
from tests.warehouse import ts

# Made-up rows with awkward values: commas, quotes, padding, nulls, fractions, large amounts.
ROWS = [
    ("id-1", ts("2025-01-01 10:00:00"), 1, 2, 5000.0, "Food", "MX", "completed"),
    ("id-2", ts("2025-01-01 10:00:00.000123"), None, 2, 0.0001, 'say "hi", ok', " CO ", None),
    ("id-3", None, 3, None, 12345678.5, "line\nbreak", "BR", "failed"),
    ("id-4", ts("2025-01-01 10:00:00.5"), 4, 4, None, None, None, "pending"),
]


def test_round_trip_every_format(spark, scratch):
    df = spark.createDataFrame(ROWS, TXN_SCHEMA)
    report = {r["format"]: r for r in files.format_round_trip(spark, df, scratch).collect()}
    assert set(report) == set(files.FORMATS)
    for r in report.values():
        assert r["rows_written"] == r["rows_read"] == r["two_column_rows"] == 4
        assert r["values_equal"], r["format"]
        assert r["bytes"] > 0


def test_round_trip_detects_a_change(spark, scratch):
    df = spark.createDataFrame(ROWS, TXN_SCHEMA)
    changed = spark.createDataFrame([ROWS[0], ROWS[1], ROWS[2], (*ROWS[3][:4], 1.0, *ROWS[3][5:])], TXN_SCHEMA)
    cols = list(df.columns)
    assert files.fingerprint(df, cols).first() == files.fingerprint(df.repartition(3), cols).first()
    assert files.fingerprint(df, cols).first() != files.fingerprint(changed, cols).first()


def test_csv_export_layout(spark, scratch):
    files.write_csv(spark.createDataFrame(ROWS, TXN_SCHEMA), scratch + "/csv")
    text = "\n".join(r["value"] for r in spark.read.text(scratch + "/csv", wholetext=True).collect())
    parsed = [row for row in csv.reader(io.StringIO(text)) if row and row[0] != "transaction_id"]
    by_id = {row[0]: row for row in parsed}
    assert by_id["id-1"] == ["id-1", "2025-01-01 10:00:00", "1", "2", "5000.0", "Food", "MX", "completed"]
    assert by_id["id-2"][1] == "2025-01-01 10:00:00.000123" and by_id["id-2"][4] == "0.0001"
    assert by_id["id-2"][5] == 'say "hi", ok' and by_id["id-2"][6] == " CO " and by_id["id-2"][2] == ""
    assert by_id["id-3"][4] == "12345678.5" and by_id["id-3"][5] == "line\nbreak"
    lines = [r["line"] for r in files.csv_data_lines(spark, scratch + "/csv", ",".join(TXN_SCHEMA.names)).collect()]
    assert "id-1,2025-01-01 10:00:00,1,2,5000.0,Food,MX,completed" in lines


def test_jsonl_export_layout(spark, scratch):
    files.write_jsonl(spark.createDataFrame(ROWS, TXN_SCHEMA), scratch + "/jsonl")
    objs = {o["transaction_id"]: o for o in (json.loads(r["value"]) for r in spark.read.text(scratch + "/jsonl").collect())}
    assert all(len(o) == 8 for o in objs.values())
    assert objs["id-4"]["amount"] is None and objs["id-4"]["timestamp"] == "2025-01-01T10:00:00.500000"
    assert objs["id-1"]["timestamp"] == "2025-01-01T10:00:00"
    back = {r["transaction_id"]: r for r in files.parse_jsonl_lines(spark, scratch + "/jsonl").collect()}
    assert back["id-4"]["null_keys"] == 3 and back["id-1"]["null_keys"] == 0
    assert back["id-2"]["timestamp"] == ROWS[1][1]
