"""Column functions: rounding, numeric and timestamp parsing, CSV splitting, white space."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import parse_amount, parse_float, parse_int, round_binary
from ledgerlake.functions.text import clean_text, csv_fields, strip_ws
from ledgerlake.functions.times import epoch_to_timestamp, parse_iso_timestamp, parse_upload_timestamp


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "x, expected",
    [(2.675, 2.67), (0.125, 0.12), (0.005, 0.01), (0.015, 0.01), (99.999, 100.0), (-2.675, -2.67), (1e20, 1e20)],
)
def test_round_binary_matches_python(spark, x, expected):
    assert _one(spark, lambda c: round_binary(c, 2), x, "v double") == expected == round(x, 2)


def test_round_binary_agrees_with_python_on_many_values(spark):
    values = [i / 1000 + j * 0.0001 for i in range(0, 20000, 7) for j in (0, 5)]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_binary(F.col("v"), 2).alias("r"))
    assert all(r["r"] == round(r["v"], 2) for r in df.collect())


def test_round_binary_keeps_nan_and_infinity(spark):
    assert math.isnan(_one(spark, lambda c: round_binary(c, 2), float("nan"), "v double"))
    assert _one(spark, lambda c: round_binary(c, 2), float("inf"), "v double") == float("inf")


@pytest.mark.parametrize(
    "text, expected",
    [("12.5", 12.5), (" 7 ", 7.0), ("1_000.5", 1000.5), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("-0.25", -0.25),
     ("+3", 3.0), ("inf", float("inf")), ("-Infinity", float("-inf"))],
)
def test_parse_float_accepts_python_literals(spark, text, expected):
    assert _one(spark, parse_float, text) == expected == float(text)


@pytest.mark.parametrize("text", ["", "   ", "abc", "1d", "0x1p3", "12,50", "$40", "1__0", "_1", "1_", "e5", "--1"])
def test_parse_float_rejects_other_text(spark, text):
    assert _one(spark, parse_float, text) is None
    with pytest.raises(ValueError):
        float(text)


def test_parse_float_nan(spark):
    assert math.isnan(_one(spark, parse_float, "NaN"))
    assert math.isnan(_one(spark, parse_float, "-nan"))


def test_parse_amount_rounds(spark):
    assert _one(spark, parse_amount, "99.999") == 100.0
    assert _one(spark, parse_amount, "2.675") == 2.67


@pytest.mark.parametrize("text, expected", [("12", 12), (" -3 ", -3), ("+7", 7), ("abc", None), ("12.5", None), ("1e3", None), ("99999999999", None), ("", None)])
def test_parse_int(spark, text, expected):
    assert _one(spark, parse_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-15 14:30:00", dt.datetime(2024, 3, 15, 14, 30)),
        ("2024-03-15T14:30:00", dt.datetime(2024, 3, 15, 14, 30)),
        ("2024-03-15", dt.datetime(2024, 3, 15)),
        ("2024-3-5 4:3:2", dt.datetime(2024, 3, 5, 4, 3, 2)),
        ("2024-03-15T14:30:00.9", dt.datetime(2024, 3, 15, 14, 30)),
        ("2024-03-15T14:30:00.123456", dt.datetime(2024, 3, 15, 14, 30)),
        ("2024-03-15T14:30:00Z", dt.datetime(2024, 3, 15, 14, 30)),
        ("2024-03-15t14:30:00z", dt.datetime(2024, 3, 15, 14, 30)),
        ("2024-03-15   14:30:00", dt.datetime(2024, 3, 15, 14, 30)),
        ("\t2024-03-15 14:30:00 ", dt.datetime(2024, 3, 15, 14, 30)),
    ],
)
def test_upload_timestamp_layouts(spark, text, expected):
    assert _one(spark, parse_upload_timestamp, text) == expected


@pytest.mark.parametrize(
    "text",
    ["2024-03-15 14:30:00.5", "2024-03-15T14:30:00+02:00", "2024-02-30", "1710513000", "15/03/2024", "",
     "2024-03-15T14:30:00.5Z", "2024-03-15T14:30:00.1234567", "0000-01-01", "2024-01-01 00:00:60", "2024-13-01", "24-03-15"],
)
def test_upload_timestamp_failures(spark, text):
    assert _one(spark, parse_upload_timestamp, text) is None


def test_iso_timestamp_converts_offsets_to_utc(spark):
    assert _one(spark, parse_iso_timestamp, "2025-12-05T16:28:53+02:00") == dt.datetime(2025, 12, 5, 14, 28, 53)
    assert _one(spark, parse_iso_timestamp, "2025-12-05T16:28:53-0300") == dt.datetime(2025, 12, 5, 19, 28, 53)
    assert _one(spark, parse_iso_timestamp, "2025-12-05 16:28:53.75Z") == dt.datetime(2025, 12, 5, 16, 28, 53)
    assert _one(spark, parse_iso_timestamp, "2025-12-05") == dt.datetime(2025, 12, 5)
    assert _one(spark, parse_iso_timestamp, "05/12/2025") is None


def test_epoch_seconds(spark):
    assert _one(spark, epoch_to_timestamp, 1765977521.9, "v double") == dt.datetime(2025, 12, 17, 13, 18, 41)


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("a,,c,", ["a", "", "c", ""]),
        ('"x,y",z', ["x,y", "z"]),
        ('"say ""hi""",2', ['say "hi"', "2"]),
        (" padded , x", [" padded ", " x"]),
        ('a"b,c', ['a"b', "c"]),
        ("", [""]),
        (",a,,", ["", "a", "", ""]),
        (",,", ["", "", ""]),
        ("ñandú,€", ["ñandú", "€"]),
    ],
)
def test_csv_fields(spark, line, fields):
    assert _one(spark, csv_fields, line) == fields


def test_strip_and_clean(spark):
    assert _one(spark, strip_ws, "\t a b  \n") == "a b"
    assert _one(spark, clean_text, "   ") is None
    assert _one(spark, clean_text, None) is None
