"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A new batch is reduced to
one row per digest before anything is shuffled by it, then matched with a sort-merge anti-join
that reads the index in place, without shuffling it; digests not yet in the index are appended.

Each digest carries the name of the batch that brought it. A batch that runs again under its name, after
a stop for instance, leaves its own digests out of account and comes to the same decisions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import storage
from ledgerlake.llm.staging import pick_rows, row_key, stage
from ledgerlake.sources.tables import read_table

# Buckets of a new index. Each append adds a file per bucket, and a join runs a task per bucket.
INDEX_BUCKETS = 64


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lowercase hex digits."""
    return F.sha2(normalised(text).cast("binary"), 256)


class DigestIndex:
    """A table of digests seen so far, with the id of the document that stays for each."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = INDEX_BUCKETS):
        """Open the index stored at ``path`` as table ``name``, or start an empty one there."""
        self.spark, self.name = spark, name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 string, keep_id bigint, batch string) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.buckets = buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def rows_before(self, batch: str) -> DataFrame:
        """The digests that other batches brought."""
        return self.rows().where(~F.col("batch").eqNullSafe(batch))

    def absent(self, groups: DataFrame, batch: str) -> DataFrame:
        """The rows of ``groups`` whose digest no other batch brought."""
        return groups.join(self.rows_before(batch).hint("merge"), "text_sha256", "left_anti")

    def append(self, groups: DataFrame, batch: str) -> None:
        """Add a batch's digests with their ``keep_id``, but for those that it added earlier; each must
        be absent from the other batches."""
        own = self.rows().where(F.col("batch") == batch)
        if not own.isEmpty():
            # Written first, because a table cannot be read while it is appended to.
            groups = stage(self.spark, groups.join(own.hint("merge"), "text_sha256", "left_anti"), "missing-digests")
        rows = groups.select("text_sha256", "keep_id", F.lit(batch).alias("batch")).repartition(self.buckets, "text_sha256")
        rows.write.mode("append").format("parquet").bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.name)


def _decide(docs: DataFrame, index: DigestIndex, batch: str | None) -> DataFrame:
    """The result of :func:`deduplicate` with each row's key."""
    spark, batch = docs.sparkSession, batch or uuid.uuid4().hex
    text = digest(docs["text"]).alias("text_sha256")
    rows = stage(spark, docs.select("doc_id", text, row_key(docs).alias("row_key"), F.monotonically_increasing_id().alias("row")), "digests")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = stage(
        spark,
        rows.groupBy("text_sha256")
        .agg(first.alias("first"), F.count("*").alias("group_size"))
        .select("text_sha256", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")),
        "digest-groups",
    )
    new = stage(spark, index.absent(groups, batch), "new-digests")
    index.append(new, batch)
    known = groups.select("text_sha256", "group_size").join(new, "text_sha256", "left_anti").join(index.rows_before(batch).drop("batch"), "text_sha256")
    decided = stage(spark, new.unionByName(known.withColumn("keep_row", F.lit(None).cast("bigint"))), "decided-digests")
    return rows.join(decided, "text_sha256").withColumn("kept", F.col("row").eqNullSafe(F.col("keep_row")))


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add its new texts to ``index``.

    Returns a row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows of this batch with
    the text), ``kept`` and ``text_sha256``. The smallest id stays, a null id only if all of a
    text's ids are null; of rows repeating that id and text exactly one stays. A text that the
    index held before keeps its earlier document, so all its new rows go. Null texts are empty
    texts. Only ``doc_id`` and ``text`` are read.

    Give the rows a ``batch`` name to be able to run them again with the same result. Without one
    every call is a batch of its own.
    """
    return _decide(docs, index, batch).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def distinct_documents(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that :func:`deduplicate` lets stay."""
    return pick_rows(docs, _decide(docs, index, batch).select("doc_id", "row_key", F.col("kept").cast("int").alias("copies")))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own under the shared checkpoint folder."""
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex[:12]}", storage.scratch_dir(spark, "digest-index"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text, starting from an empty index."""
    return deduplicate(read_table(spark, tables_dir, "documents"), new_index(spark))

