"""Steps the operators share: cutting a plan by writing it once, and picking rows of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import storage

# Tables that are written in portions take a shuffle of this part of their rows at a time.
PORTIONS = 4
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(rows: DataFrame, path: str, by: str | None) -> DataFrame:
    """Write ``rows`` and read them back. The shuffles of each write are freed as soon as it ends."""
    spark = rows.sparkSession
    parts = [rows.filter(F.pmod(by, F.lit(PORTIONS)) == i) for i in range(PORTIONS)] if by else [rows]
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        for part in parts:
            part.write.mode("append").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Gives a function that stages rows like :func:`stage`, for as long as the block lasts.

    Its arguments are the rows, a label and, for a table that takes a large shuffle, ``by``: a column of
    whole numbers, never null, that the rows are grouped or joined by. They are then written in portions.
    """
    root = storage.scratch_dir(spark, "passing")
    try:
        yield lambda rows, label, by=None: _written(rows, f"{root}/{label}", by)
    finally:
        storage.remove_own(spark, root)


def stage(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir`` and read them back.

    Later steps then start from committed files: a lost executor repeats only its own tasks,
    and values that depend on how rows were split (row tags) stay as they were written. The
    files live as long as the checkpoint folder, because results read them lazily.
    """
    return _written(rows, storage.scratch_dir(spark, label), None)


def row_key(docs: DataFrame) -> Column:
    """A hash of a document's id and text. Rows with equal keys are copies of one row, or so rarely
    something else that only an id repeated with another text could ever tell."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def pick_rows(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """Rows of ``docs``, with their columns as they are, as often as ``picked`` says.

    ``picked`` has columns ``doc_id``, ``row_key`` (see :func:`row_key`) and ``copies``; rows of it
    with the same id and key add up, and repeated rows of ``docs`` count as one.
    """
    keys = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("row_key").alias("key")]
    picked = picked.groupBy(*keys).agg(F.sum("copies").cast("int").alias("copies")).filter("copies > 0")
    # The document travels as one column, so that its own columns may have any names.
    keyed = docs.select(F.struct("*").alias("doc"), F.coalesce("doc_id", F.lit(0)).alias("id"), row_key(docs).alias("key"))
    one = keyed.join(picked.hint("merge"), ["id", "key"]).dropDuplicates(["id", "key"])
    return one.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
