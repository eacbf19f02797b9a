"""A table of daily totals that follows the live table load by load.

The totals are small, so every refresh writes them anew: the last version plus what the loads since
then add. Only the files of those loads are read. A version names the loads it covers, and both become
visible with one rename. A refresh that stops before it leaves the last version in use, and the next
one catches up; a load is never counted twice, because its name is there already.

Layout: ``<totals>/version=<n>/`` with the totals, and the loads' names in ``_loads``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import storage
from ledgerlake.functions.money import EXACT, exact_part, rest
from ledgerlake.sources import live

KEYS = ("day", "country_code", "category", "status")
_VERSION = "version="


def daily_totals(rows: DataFrame) -> DataFrame:
    """Transactions and their summed amount per day, country, category and status.

    The sum is kept as an exact decimal, so adding up parts in any order gives the same, and beside
    it what no decimal can hold (``odd_amount``).
    """
    exact = exact_part(F.col("amount"))
    return rows.groupBy(F.to_date("timestamp").alias("day"), *KEYS[1:]).agg(
        F.count("*").alias("total_transactions"), F.sum(exact).alias("exact_amount"), F.sum(rest(F.col("amount"))).alias("odd_amount")
    )


def _added_up(parts: DataFrame) -> DataFrame:
    sums = {"total_transactions": "bigint", "exact_amount": EXACT, "odd_amount": "double"}
    return parts.groupBy(*KEYS).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()])


def _latest(spark: SparkSession, totals: str) -> int | None:
    names = storage.list_names(spark, totals, dirs_only=True)
    return max((int(n.removeprefix(_VERSION)) for n in names if n.startswith(_VERSION)), default=None)


def refresh(spark: SparkSession, table: str, totals: str, before_publish: Callable[[str], None] | None = None) -> list[str]:
    """Bring the totals in the folder ``totals`` up to date with the live table; returns the loads
    that were added.

    The first refresh covers the whole table, and so does one after the table was rebuilt (loads that
    the totals cover are gone). Without new loads nothing is written. ``before_publish`` is called with
    the folder just before the new version becomes visible.
    """
    last, loads = _latest(spark, totals), set(live.load_ids(spark, table))
    covered = set() if last is None else {r[0] for r in spark.read.parquet(f"{totals}/{_VERSION}{last}/_loads").collect()}
    afresh = last is None or bool(covered - loads)
    new = loads if afresh else loads - covered
    if not new and not afresh:
        return []
    parts = daily_totals(live.scan_loads(spark, table, new))
    if not afresh:
        parts = spark.read.parquet(f"{totals}/{_VERSION}{last}").unionByName(parts)
    stage = f"{totals}/_staging/{uuid.uuid4().hex}"
    try:
        _added_up(parts).write.parquet(stage)
        spark.createDataFrame([(name,) for name in sorted(loads)], "load_id string").coalesce(1).write.parquet(f"{stage}/_loads")
        if before_publish is not None:
            before_publish(totals)
        if not storage.rename(spark, stage, f"{totals}/{_VERSION}{0 if last is None else last + 1}"):
            raise live.ConcurrentWriteError(f"{totals} was refreshed by another writer")
    finally:
        storage.remove_own(spark, stage)
    return sorted(new)


def read(spark: SparkSession, totals: str) -> DataFrame:
    """The latest totals: a row per day, country, category and status that occur together."""
    last = _latest(spark, totals)
    if last is None:
        raise live.MissingTableError(totals)
    amount = F.coalesce(F.col("exact_amount").cast("double"), F.lit(0.0)) + F.coalesce("odd_amount", F.lit(0.0))
    return spark.read.parquet(f"{totals}/{_VERSION}{last}").select(*KEYS, "total_transactions", amount.alias("total_amount"))
