"""A profile of the live table as it stood after every load, kept without reading old rows again.

Each recorded load is profiled by unit (file, batch or request): counts, sums, bounds, and sketches of
its distinct users and merchants. Adding these up in order of arrival, on top of the state that the last
recorded load left, gives the table's profile after each unit. Only the new load's files are read.

Layout: ``<growth>/step=<n>/`` holds a load's rows, and ``_state`` in it what all loads so far add up
to. Both become visible with one rename, so a load is recorded whole or not at all, and once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import storage
from ledgerlake.functions.money import EXACT, exact_avg, exact_part
from ledgerlake.sources import live

# Size of the sketches, as a power of two: a standard error of about 0.8%, and 16 KB at most.
SKETCH_SIZE = 14
STATUSES = ("completed", "failed", "pending")
_STEP = "step="
_SUMS = {"total_rows": "bigint", "exact_amount": EXACT, "odd_amounts": "bigint", **{f"{s}_count": "bigint" for s in STATUSES}}
_PLACE = ("place", "unit_id", "arrived_at")


def unit_profiles(rows: DataFrame) -> DataFrame:
    """What each unit among the rows holds, in a form that can be added up."""
    exact = exact_part(F.col("amount"))
    return rows.groupBy("unit_id").agg(
        F.count("*").alias("total_rows"),
        F.sum(exact).alias("exact_amount"),
        F.count_if(exact.isNull()).alias("odd_amounts"),
        *[F.count_if(F.col("status") == s).alias(f"{s}_count") for s in STATUSES],
        F.min("timestamp").alias("earliest_ts"),
        F.max("timestamp").alias("latest_ts"),
        *[F.hll_sketch_agg(column, F.lit(SKETCH_SIZE)).alias(name) for name, column in (("users", "user_id"), ("merchants", "merchant_id"))],
        F.collect_set("country_code").alias("countries"),
    )


def _merged() -> dict:
    """How parts of each column add up."""
    return {
        **{c: F.sum(c) for c in _SUMS},
        "earliest_ts": F.min("earliest_ts"),
        "latest_ts": F.max("latest_ts"),
        **{c: F.hll_union_agg(c) for c in ("users", "merchants")},
    }


def _state(parts: DataFrame) -> DataFrame:
    """All parts added up, as a part that comes before all units."""
    countries = F.array_distinct(F.flatten(F.collect_set("countries"))).alias("countries")
    none = [F.lit(0).alias("place"), F.lit(None).cast("bigint").alias("unit_id"), F.lit(None).cast("timestamp_ntz").alias("arrived_at")]
    added = parts.agg(*[f.alias(c) for c, f in _merged().items()], countries)
    return added.select(*none, *[F.col(c).cast(_SUMS[c]) if c in _SUMS else F.col(c) for c in _merged()], "countries")


def _running(parts: DataFrame) -> DataFrame:
    """The table's profile after each unit. The window runs over a row for each unit of one load."""
    first_seen = parts.select("place", F.explode("countries").alias("country")).groupBy("country").agg(F.min("place").alias("place"))
    parts = parts.join(first_seen.groupBy("place").agg(F.count("*").alias("new_countries")), "place", "left").fillna(0, "new_countries")
    so_far = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = {**_merged(), "unique_countries": F.sum("new_countries")}
    rows = parts.select(*_PLACE, *[f.over(so_far).alias(c) for c, f in merged.items()]).where("place > 0")
    total = F.when(F.col("odd_amounts") == 0, F.col("exact_amount"))
    return rows.select(
        *_PLACE,
        "total_rows",
        F.hll_sketch_estimate("users").alias("unique_users"),
        F.hll_sketch_estimate("merchants").alias("unique_merchants"),
        "unique_countries",
        "earliest_ts",
        "latest_ts",
        F.round(total, 2).cast("double").alias("total_amount"),
        exact_avg(total, F.col("total_rows"), 4).alias("avg_amount"),
        *[f"{s}_count" for s in STATUSES],
    )


def _steps(spark: SparkSession, growth: str) -> int:
    return sum(n.startswith(_STEP) for n in storage.list_names(spark, growth, dirs_only=True))


def record(spark: SparkSession, table: str, growth: str, load: str, arrivals: DataFrame | None = None) -> bool:
    """Add a published load to the profiles in the folder ``growth``, after those recorded before.

    ``arrivals`` gives the load's units their order and time: ``unit_id, arrived_at``. Returns whether
    anything was added; a load recorded earlier, or one that added no row to the table, is not.
    """
    steps = _steps(spark, growth)
    recorded = steps and not read(spark, growth).where(F.col("load_id") == load).isEmpty()
    if recorded or load not in live.load_ids(spark, table):
        return False
    units = unit_profiles(live.scan_loads(spark, table, [load]))
    no_time = F.lit(None).cast("timestamp_ntz").alias("arrived_at")
    units = units.select("*", no_time) if arrivals is None else units.join(arrivals.select("unit_id", "arrived_at"), "unit_id", "left")
    units = units.withColumn("place", F.row_number().over(Window.orderBy("arrived_at", "unit_id")))
    stage = f"{growth}/_staging/{uuid.uuid4().hex}"
    try:
        units.write.parquet(f"{stage}/_units")
        parts = spark.read.parquet(f"{stage}/_units")
        if parts.isEmpty():
            return False
        if steps:
            parts = parts.unionByName(spark.read.parquet(f"{growth}/{_STEP}{steps - 1}/_state"))
        _state(parts).write.parquet(f"{stage}/step/_state")
        _running(parts).withColumn("load_id", F.lit(load)).write.mode("append").parquet(f"{stage}/step")
        if not storage.rename(spark, f"{stage}/step", f"{growth}/{_STEP}{steps}"):
            raise live.ConcurrentWriteError(f"{growth} was extended by another writer")
    finally:
        storage.remove_own(spark, stage)
    return True


def read(spark: SparkSession, growth: str) -> DataFrame:
    """The table's profile after each unit of every recorded load; ``step`` and ``place`` give the
    order. Distinct users and merchants are estimates."""
    return spark.read.parquet(growth)
