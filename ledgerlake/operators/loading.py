"""Deduplication and idempotent loading into the live table.

Spark rows have no order, so "first arrival wins" needs an explicit arrival order carried
as columns (file and row position, or arrival time and sequence numbers).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import storage
from ledgerlake.schema import TXN_COLUMNS
from ledgerlake.sources import live

OrderSpec = Sequence[str | Column]


def dedupe_first(df: DataFrame, key: str, order: OrderSpec) -> DataFrame:
    """Keep the first row per ``key`` by ``order``.

    ``row_number() == 1`` lets Spark keep only each partition's first row per key before the
    shuffle (a group limit), so a key repeated many times costs one row per map task.
    ``dropDuplicates`` would keep an arbitrary row instead.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with a value in all eight transaction columns."""
    cond = F.lit(True)
    for c in TXN_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _stored_hits(stored_ids: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct stored ids that occur among ``keys`` (column ``transaction_id``).

    The stored side is the large one. A semi join reduces it to the ids the batch mentions:
    adaptive execution broadcasts the batch ids when it measures them small, and otherwise
    sort-merge joins, pre-filtering the stored scan with a runtime Bloom filter of the batch
    ids, so only matching ids travel further.
    """
    return stored_ids.select("transaction_id").join(keys, "transaction_id", "left_semi").distinct()


def mark_stored(batch: DataFrame, stored_ids: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Add ``is_stored``: whether the row's id (exact match) is already in ``stored_ids``."""
    keys = batch.select(F.col(key).alias("transaction_id")).where(F.col("transaction_id").isNotNull())
    hits = _stored_hits(stored_ids, keys).select(F.col("transaction_id").alias("_hit_id"), F.lit(True).alias("is_stored"))
    joined = batch.join(hits, batch[key] == hits["_hit_id"], "left").drop("_hit_id")
    return joined.withColumn("is_stored", F.coalesce("is_stored", F.lit(False)))


def existing_transactions(batch: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Batch rows whose id is already stored."""
    return mark_stored(batch, stored_ids).where("is_stored").drop("is_stored")


def new_transactions(batch: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Batch rows whose id is not stored (repeats among them all kept)."""
    return mark_stored(batch, stored_ids).where(~F.col("is_stored")).drop("is_stored")


def mark_inserted(batch: DataFrame, stored_ids: DataFrame, order: Sequence[str], key: str = "transaction_id") -> DataFrame:
    """Add ``inserted``: the row is the first arrival (by the ``order`` columns) of an id not
    yet stored.

    The first arrival per id is found with an aggregation (``min`` of the order key), which
    combines map-side, so an id repeated by a third of all rows still costs one row per map
    task; the per-id result is then joined back, and adaptive execution splits a hot id's
    partition in that join. ``order`` must be unique per row.
    """
    arrival = F.struct(*[F.col(c) for c in order])
    firsts = batch.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_first_id")).agg(F.min(arrival).alias("_first_at"))
    hits = _stored_hits(stored_ids, firsts.select(F.col("_first_id").alias("transaction_id")))
    firsts = firsts.join(hits.select(F.col("transaction_id").alias("_first_id"), F.lit(True).alias("_stored")), "_first_id", "left")
    joined = batch.join(firsts, batch[key] == firsts["_first_id"], "left")
    inserted = F.col("_first_at").isNotNull() & ~F.coalesce(F.col("_stored"), F.lit(False)) & (arrival == F.col("_first_at"))
    return joined.withColumn("inserted", inserted).drop("_first_id", "_first_at", "_stored")


@dataclass(frozen=True)
class LoadResult:
    batch_rows: int
    inserted: int

    @property
    def duplicates(self) -> int:
        return self.batch_rows - self.inserted


def load(
    spark: SparkSession, valid: DataFrame, table: str, order: Sequence[str], load_id: str, whole_table: bool = False
) -> LoadResult:
    """Idempotent, all-or-nothing insert of ``valid`` rows into the live table.

    New ids only, first arrival by ``order`` wins, stored rows never change; the new rows are
    published as one load, whose name must be new. Empty input gives (0, 0); a missing table
    raises MissingTableError. Stored ids are read only from the buckets that the batch touches; a
    batch known to touch the ``whole_table`` is spared the pass that finds this out.
    """
    stored = live.stored_ids(spark, table, batch=None if whole_table else valid)
    marked = mark_inserted(valid, stored, order).select(*TXN_COLUMNS, "inserted")
    # Materialise the decision once, so the counts and the published rows come from the same data.
    scratch = storage.scratch_dir(spark, "load")
    try:
        marked.write.parquet(scratch)
        stage = spark.read.schema(marked.schema).parquet(scratch)
        batch_rows, new = stage.agg(F.count(F.lit(1)), F.count_if("inserted")).first()
        inserted = live.publish_load(spark, stage.where("inserted"), table, load_id) if new else 0
    finally:
        storage.remove_own(spark, scratch)
    return LoadResult(batch_rows, inserted)
