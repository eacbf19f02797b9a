"""Odd values in requests, feeds and uploads: each is judged on its own and stops nothing else."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from ledgerlake.functions.text import csv_fields
from ledgerlake.functions.times import epoch_to_timestamp, parse_iso_timestamp
from ledgerlake.sources.files import double_text
from tests.warehouse import ts, uid

# A made-up valid item.
ITEM = {"transaction_id": uid(1), "timestamp": "2025-12-01T10:00:00", "user_id": 5, "merchant_id": 6, "amount": 7.5,
        "category": "Food", "country_code": "MX", "status": "completed"}


def _one(spark, value, ddl, expression):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expression(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value, text", [(1.25e-7, "0.000000125"), (-1.5e10, "-15000000000.0"), (1.2345678901e7, "12345678.901"), (0.1, "0.1")])
def test_doubles_in_plain_decimals(spark, value, text):
    assert _one(spark, value, "double", double_text) == text


def test_text_after_a_closing_quote_is_kept(spark):
    cases = {'"ab"cd,e': ["abcd", "e"], '"a,""b"" c"x"y,': ['a,"b" cx"y', ""], 'a"b,"c"': ['a"b', "c"], '"open,x': ['"open', "x"]}
    for line, fields in cases.items():
        assert _one(spark, line, "string", csv_fields) == fields


def test_iso_timestamps_in_both_forms(spark):
    good = {"2025-12-01T09:00:00+05": "2025-12-01 04:00:00", "2025-12-01T09": "2025-12-01 09:00:00", "20251201T090000": "2025-12-01 09:00:00",
            "20251201": "2025-12-01", "2025-12-01 09:30:15.123Z": "2025-12-01 09:30:15", "2025-12-01T09:00-0530": "2025-12-01 14:30:00"}
    for text, value in good.items():
        assert _one(spark, text, "string", parse_iso_timestamp) == ts(value), text
    for text in ("2025-12-01T09:00:00\n", "2025-1201", "2025-12-01T0900:00", "2025-13-01", "soon"):
        assert _one(spark, text, "string", parse_iso_timestamp) is None, text


def test_epoch_seconds_before_1970(spark):
    assert _one(spark, -86400.0, "double", epoch_to_timestamp) == ts("1969-12-31")
    assert _one(spark, 1e300, "double", epoch_to_timestamp) is None
