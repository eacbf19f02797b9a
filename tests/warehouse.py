"""Build small warehouses of made-up tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerlake.schema import TXN_SCHEMA

FILES_DDL = "file_id bigint, file_name string, received_at timestamp_ntz, source string"
LINES_DDL = "file_id bigint, line_no int, line string"
HEADER = "transaction_id,timestamp,user_id,merchant_id,amount,category,country_code,status"


def uid(n: int) -> str:
    """A made-up UUID4-shaped id."""
    return f"{n:08x}-0000-4000-8000-{n:012x}"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark: SparkSession, folder: str, history=None, files=None, lines=None, requests=None, batches=None):
    """Write the given rows as ``<folder>/<name>.parquet`` tables; missing ones are empty."""
    tables = {
        "txn_history": (history or [], TXN_SCHEMA),
        "upload_files": (files or [], FILES_DDL),
        "upload_lines": (lines or [], LINES_DDL),
        "api_requests": (requests or [], "request_id bigint, service string, received_at timestamp_ntz, body string"),
        "feed_batches": (batches or [], "batch_id bigint, source string, sent_at timestamp_ntz, payload string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def file_lines(file_id: int, text_lines: list[str]) -> list[tuple]:
    return [(file_id, i + 1, line) for i, line in enumerate(text_lines)]
