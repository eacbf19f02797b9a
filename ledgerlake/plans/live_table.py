"""Seeding and maintaining the live table from the exported history.

Three ways to seed, as the serving systems need them:

* ``bootstrap``: create the table from history when it does not exist; leave an existing one.
* ``merge_missing``: add every history row whose id the table lacks (cut to whole seconds,
  amounts rounded), never touching stored rows.
* ``rebuild``: replace the table's contents with the cleaned history.

In all three, history rows with a null are skipped and the first stored row of an id wins.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import round_binary
from ledgerlake.functions.times import truncate_to_second
from ledgerlake.operators.loading import dedupe_first, drop_incomplete, load
from ledgerlake.schema import TXN_COLUMNS
from ledgerlake.sources import live
from ledgerlake.sources.tables import ORDER_FILE, ORDER_ROW

STORED_ORDER = (ORDER_FILE, ORDER_ROW)


def first_stored_rows(history_ordered: DataFrame) -> DataFrame:
    """Complete history rows, one per transaction_id: the first in stored order."""
    return dedupe_first(drop_incomplete(history_ordered), "transaction_id", STORED_ORDER)


def cleaned(rows: DataFrame) -> DataFrame:
    """Timestamps cut to whole seconds and amounts rounded to 2 decimals (as Python rounds)."""
    return rows.withColumn("timestamp", truncate_to_second(F.col("timestamp"))).withColumn(
        "amount", round_binary(F.col("amount"), 2)
    )


def bootstrap(spark: SparkSession, history_ordered: DataFrame, table: str) -> bool:
    """Create the live table from history unless it exists; values kept as stored.

    Returns whether the table was written.
    """
    if live.exists(spark, table):
        return False
    return live.create_from(spark, first_stored_rows(history_ordered).select(*TXN_COLUMNS), table, "history")


@dataclass(frozen=True)
class MergeResult:
    added: int
    skipped: int


def merge_missing(spark: SparkSession, history_ordered: DataFrame, table: str) -> MergeResult:
    """Append history rows whose id the table lacks; report rows added and skipped.

    Skipped counts every complete history row not added (repeated ids and ids already stored).
    """
    candidates = cleaned(drop_incomplete(history_ordered))
    result = load(spark, candidates, table, STORED_ORDER, f"merge-{uuid.uuid4().hex[:12]}", whole_table=True)
    return MergeResult(added=result.inserted, skipped=result.duplicates)


def rebuild(spark: SparkSession, history_ordered: DataFrame, table: str) -> None:
    """Replace the table's contents with the cleaned, deduplicated history in one overwrite."""
    rows = cleaned(first_stored_rows(history_ordered)).select(*TXN_COLUMNS)
    live.replace_contents(spark, rows, table, f"rebuild-{uuid.uuid4().hex[:12]}")
