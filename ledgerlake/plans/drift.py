"""Finding the rows in which two large tables with the same ids differ.

Ids are hashed into ranges, and each table sums up every range by a row count and a fingerprint. Only
ranges whose sums differ are looked into, first in coarse and then in finer ranges, so that tables
which are nearly alike exchange a few sums and the rows around each difference, not all their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import storage
from ledgerlake.schema import TXN_COLUMNS

# Ranges at each step; each number is a multiple of the one before. The last bounds what is broadcast.
STEPS = (1 << 10, 1 << 18)


def _range_of(key: str, ranges: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges)).alias("key_range")


def _sums(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    # Hashes skip nulls, so where the nulls are is hashed as well.
    content = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return rows.groupBy(_range_of(key, ranges)).agg(F.count("*").alias("rows"), F.bit_xor(content).alias("fingerprint"))


def differing_ranges(a: DataFrame, b: DataFrame, key: str, ranges: int) -> DataFrame:
    """``key_range`` of each range of hashed keys that the two tables do not hold alike."""
    both = _sums(a, key, ranges).withColumn("n", F.lit(1)).union(_sums(b, key, ranges).withColumn("n", F.lit(1)))
    alike = (F.sum("n") == 2) & (F.min("rows") == F.max("rows")) & (F.min("fingerprint") == F.max("fingerprint"))
    return both.groupBy("key_range").agg(alike.alias("alike")).where("not alike").select("key_range")


def _within(rows: DataFrame, key: str, ranges: int, found: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(found), _range_of(key, ranges) == found["key_range"], "left_semi")


def narrowed(spark: SparkSession, a: DataFrame, b: DataFrame, key: str, steps: Sequence[int] = STEPS) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables in the ranges that differ. Once most ranges do, narrowing ends."""
    for ranges in steps:
        path = storage.scratch_dir(spark, "differing-ranges")
        differing_ranges(a, b, key, ranges).coalesce(1).write.parquet(path)
        found = spark.read.schema("key_range bigint").parquet(path)
        if found.count() > ranges // 2:
            break
        a, b = _within(a, key, ranges, found), _within(b, key, ranges, found)
    return a, b


def differing_columns(a: str, b: str, columns: Sequence[str]) -> Column:
    """Names of the columns in which the structs ``a`` and ``b`` differ (null equals null, NaN equals NaN)."""
    named = [F.when(~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")), F.lit(c)) for c in columns]
    return F.array_compact(F.array(*named))


def differing_rows(spark: SparkSession, a: DataFrame, b: DataFrame, names: tuple[str, str], steps: Sequence[int] = STEPS) -> DataFrame:
    """Every transaction that two tables do not hold alike; ids are unique in each of them.

    Returns ``transaction_id``, ``held_by`` (one of ``names``, or ``both``) and ``differing``, the
    columns whose values differ, which is empty unless both hold the id. Values compare exactly.
    """
    a, b = narrowed(spark, a.select(*TXN_COLUMNS), b.select(*TXN_COLUMNS), "transaction_id", steps)
    one, other = (rows.select("transaction_id", F.struct(*TXN_COLUMNS).alias(side)) for rows, side in ((a, "one"), (b, "other")))
    held_by = F.when(F.col("other").isNull(), names[0]).when(F.col("one").isNull(), names[1]).otherwise("both")
    differing = F.when(F.col("one").isNull() | F.col("other").isNull(), F.array().cast("array<string>"))
    rows = one.join(other, "transaction_id", "full_outer").select(
        "transaction_id", held_by.alias("held_by"), differing.otherwise(differing_columns("one", "other", TXN_COLUMNS[1:])).alias("differing")
    )
    return rows.where((F.col("held_by") != "both") | (F.size("differing") > 0))


def conflicting_duplicates(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Offered rows that differ from the stored transaction of the same id, which kept them out.

    ``offered`` holds the transaction columns and any others, as cleaned before comparing; ``stored`` has
    unique ids. A stored row was itself offered once and equals itself, so it needs no telling apart.
    Adds ``changed``, the names of the differing columns, and both amounts and statuses.
    """
    own = [c for c in offered.columns if c not in TXN_COLUMNS]
    rows = offered.select(*own, "transaction_id", F.struct(*TXN_COLUMNS).alias("offered"))
    held = stored.select("transaction_id", F.struct(*TXN_COLUMNS).alias("stored"))
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("amount", "status") for side in ("stored", "offered")]
    changed = differing_columns("stored", "offered", TXN_COLUMNS[1:]).alias("changed")
    return rows.join(held, "transaction_id").select(*own, "transaction_id", changed, *values).where(F.size("changed") > 0)
