"""The ETL rule chain and the strict batch contract."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.quality import rejection, rejections_by_type
from ledgerlake.schema import TXN_SCHEMA
from tests.warehouse import ts, uid

CLOCK = ts("2025-12-10 18:45:00")
# A valid row; each case breaks what its name says.
VALID = {"transaction_id": "0b9d3c52-7e1f-4c6a-9d08-5f2e61a7b3c4", "timestamp": ts("2025-12-10 08:15:30"), "user_id": 41_000,
         "merchant_id": 77, "amount": 18.4, "category": "Transport", "country_code": "UY", "status": "pending"}
_ID = VALID["transaction_id"]

RULES = {
    "null_field": [{c: None} for c in VALID] + [{"status": None, "category": "Trips", "amount": -3.0}],
    "invalid_transaction_id": [
        {"transaction_id": v} for v in ("", _ID[:-1], _ID + "0", _ID.replace("-", ""), _ID.replace("-4c6a", "-1c6a"), _ID.replace("-9d08", "-7d08"), _ID.replace("0b", "0g"), _ID + "\n")
    ] + [{"transaction_id": "x", "country_code": "QQ"}],
    "amount_out_of_range": [{"amount": v} for v in (0.0, 0.009, 5000.01, -18.4, float("nan"), float("inf"), float("-inf"))] + [{"amount": 0.0, "category": "Trips"}],
    "invalid_category": [{"category": v} for v in ("", "Trips", "TRANSPORT", "Transport ")] + [{"category": "Trips", "country_code": "QQ"}],
    "invalid_country": [{"country_code": v} for v in ("QQ", "uy", "URY")] + [{"country_code": "QQ", "timestamp": ts("2027-01-01")}],
    "future_timestamp": [{"timestamp": ts("2025-12-10 19:45:01")}, {"timestamp": ts("2027-01-01")}],
    None: [{}, {"transaction_id": _ID.upper()}, {"amount": 0.01}, {"amount": 5000.0}, {"timestamp": ts("2025-12-10 19:45:00")},
           {"timestamp": ts("1999-01-01")}, {"status": "anything"}, {"user_id": -1, "merchant_id": 10**6}],
}


def test_first_broken_rule_names_the_rejection(spark):
    cases = [(kind or "valid", {**VALID, **change}) for kind, changes in RULES.items() for change in changes]
    schema = T.StructType([T.StructField("expected", T.StringType()), *TXN_SCHEMA.fields])
    rows = spark.createDataFrame([(kind, *(row[f.name] for f in TXN_SCHEMA.fields)) for kind, row in cases], schema)
    found = F.coalesce(rejection(F.lit(CLOCK).cast("timestamp_ntz"))["type"], F.lit("valid"))
    assert rows.withColumn("found", found).where("found <> expected").collect() == []


def test_rejections_by_type_counts_only_what_occurs(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "rejection_type string")
    assert sorted(map(tuple, rejections_by_type(rows).collect())) == [("a", 2), ("b", 1)]


def _item(**changes):
    # A made-up item for a batch-insert request.
    item = {"transaction_id": uid(1), "timestamp": "2025-12-01T09:00:00+02:00", "user_id": 10, "merchant_id": 20,
            "amount": 12.345, "category": "Food", "country_code": "mx", "status": "completed"}
    item.update(changes)
    return {k: v for k, v in item.items() if v is not ...}
