"""How late transactions reach the live table: rows much older than the file that brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LATE_DAYS = 2


def store_late_rows(rows: DataFrame, units: DataFrame, folder: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Store the late ones of the live table's rows in ``folder``; returns counts per load and source.

    ``rows``: live rows with ``load_id`` and ``unit_id``. ``units``: ``load_id, unit_id, source,
    arrived_at``; rows of other units take no part. A row is late if it is more than ``late_days`` days
    of 24 hours older than its unit's arrival. Stored are the id, time, load, source, unit and delay in
    seconds. Sources that brought no row are not listed.
    """
    spark = rows.sparkSession
    delay = F.timestamp_diff("MICROSECOND", "timestamp", "arrived_at")
    brought = rows.join(units, ["load_id", "unit_id"]).withColumn("delay_us", delay)
    late = brought.where(F.col("delay_us") > late_days * 86_400_000_000)
    columns = ["transaction_id", "timestamp", "load_id", "source", "unit_id", "arrived_at", (F.col("delay_us") / 1e6).alias("delay_s")]
    late.select(*columns).write.parquet(folder)
    key = ["load_id", "source"]
    found = read_late_rows(spark, folder).groupBy(*key).agg(F.count("*").alias("late_rows"))
    # Rows are counted per unit before they meet the units' sources.
    loaded = rows.groupBy("load_id", "unit_id").agg(F.count("*").alias("n")).join(units, ["load_id", "unit_id"])
    counts = loaded.groupBy(*key).agg(F.sum("n").alias("loaded_rows")).join(found, key, "left")
    counts = counts.withColumn("late_rows", F.coalesce("late_rows", F.lit(0)))
    return counts.withColumn("late_share", F.col("late_rows") / F.col("loaded_rows"))


def read_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)
