"""The live transactions table: history plus every committed load, served from one Parquet folder.

Layout: ``<table>/generation=<n>-buckets=<b>/published=<name>/id_bucket=<k>/part-*.parquet``. Readers
use the newest generation; a rebuild or a compaction writes the next one aside and publishes it with
a single rename. A load is what one run adds (the bootstrap, an ingestion run, a stream's
micro-batch); it too is staged and published with one rename, so it is visible either whole or not at
all. Each row keeps its load and the unit of the run that brought it (a file, batch or request). A
crashed job leaves only unpublished staging output behind, which readers ignore (names starting with
``_`` or ``.`` are hidden from Spark's file index). One writer at a time is assumed.

Rows are spread over buckets by a hash of their id, so a small batch of ids is looked up in its own
buckets only. Choose the number of buckets so that the ids of one bucket suit a few tasks.

Many small loads mean many small files. :func:`compact` merges them into one folder of few files.
Each load's row count and fingerprint are then kept in a small table beside it, by which a replayed
load is still recognised.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import storage
from ledgerlake.schema import TXN_COLUMNS, TXN_SCHEMA

LOAD_COLUMN = "load_id"
UNIT_COLUMN = "unit_id"
BUCKET_COLUMN = "id_bucket"
ID_BUCKETS = 16
_PUBLISHED = "published"
_STORED = T.StructType(
    [
        *TXN_SCHEMA.fields,
        T.StructField(UNIT_COLUMN, T.LongType()),
        T.StructField(LOAD_COLUMN, T.StringType()),
        T.StructField(_PUBLISHED, T.StringType()),
        T.StructField(BUCKET_COLUMN, T.IntegerType()),
    ]
)
_GENERATION = re.compile(r"generation=(\d+)-buckets=(\d+)")
# Folder of the merged loads, and the table of what they were.
_MERGED, _MERGED_LOADS = "~merged", "_merged_loads"


class MissingTableError(FileNotFoundError):
    """The live table a load targets does not exist."""


class LoadNameTakenError(ValueError):
    """A load of this name is published already and holds other rows."""


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table in the meantime."""


def exists(spark: SparkSession, table: str) -> bool:
    return storage.exists(spark, table)


def _generation_folder(number: int, buckets: int) -> str:
    return f"generation={number}-buckets={buckets}"


def _generations(spark: SparkSession, table: str) -> list[tuple[int, int]]:
    """Number and buckets of the published generations in order; none when the table does not exist."""
    names = map(_GENERATION.fullmatch, storage.list_names(spark, table, dirs_only=True))
    return sorted((int(n[1]), int(n[2])) for n in names if n)


def _current(spark: SparkSession, table: str) -> tuple[str, int]:
    """Folder of the generation that readers use, and its number of buckets."""
    if not exists(spark, table):
        raise MissingTableError(table)
    number, buckets = _generations(spark, table)[-1]
    return f"{table}/{_generation_folder(number, buckets)}", buckets


def create_empty(spark: SparkSession, table: str, buckets: int = ID_BUCKETS) -> None:
    """Create an empty live table (a first generation with no loads)."""
    storage.mkdirs(spark, f"{table}/{_generation_folder(0, buckets)}")


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(_current(spark, table)[0])


def scan(spark: SparkSession, table: str, with_load: bool = False) -> DataFrame:
    """Read the live table: every published load, eight typed columns; ``with_load`` adds the
    row's unit and the load's name."""
    return _stored(spark, table).select(*TXN_COLUMNS, *([UNIT_COLUMN, LOAD_COLUMN] if with_load else []))


def scan_loads(spark: SparkSession, table: str, loads: Iterable[str]) -> DataFrame:
    """Like :func:`scan` with the load, but only the rows of some loads. Other loads' files are not
    read, unless they were merged with one of these."""
    loads = set(loads)
    merged = loads - set(_load_folders(spark, table))
    folders = [*(loads - merged), *([_MERGED] if merged else [])]
    rows = _stored(spark, table).where(F.col(_PUBLISHED).isin(folders) & F.col(LOAD_COLUMN).isin(list(loads)))
    return rows.select(*TXN_COLUMNS, UNIT_COLUMN, LOAD_COLUMN)


def _bucket(transaction_id: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(transaction_id), F.lit(buckets)).cast("int").alias(BUCKET_COLUMN)


def stored_ids(spark: SparkSession, table: str, but_load: str | None = None, batch: DataFrame | None = None) -> DataFrame:
    """Ids of the stored rows, without those of the load ``but_load``.

    With a ``batch`` (column ``transaction_id``) only the buckets that its ids fall into are read,
    which holds every stored id that the batch can meet.
    """
    rows = _stored(spark, table)
    if but_load is not None:
        rows = rows.where(F.col(LOAD_COLUMN) != but_load)
    if batch is not None:
        buckets = _current(spark, table)[1]
        touched = [r[0] for r in batch.select(_bucket("transaction_id", buckets)).distinct().collect()]
        if len(touched) < buckets:
            rows = rows.where(F.col(BUCKET_COLUMN).isin(touched))
    return rows.select("transaction_id")


def _load_folders(spark: SparkSession, table: str) -> list[str]:
    prefix = f"{_PUBLISHED}="
    names = storage.list_names(spark, _current(spark, table)[0], dirs_only=True)
    return [n.removeprefix(prefix) for n in names if n.startswith(prefix) and n != prefix + _MERGED]


def _merged_loads(spark: SparkSession, table: str) -> DataFrame | None:
    """``load_id, rows, fingerprint`` of the loads that were merged, if any."""
    path = f"{_current(spark, table)[0]}/{_MERGED_LOADS}"
    return spark.read.parquet(path) if storage.exists(spark, path) else None


def load_ids(spark: SparkSession, table: str) -> list[str]:
    """Published loads, by name."""
    merged = _merged_loads(spark, table)
    return sorted([*_load_folders(spark, table), *([] if merged is None else [r[0] for r in merged.select(LOAD_COLUMN).collect()])])


def _write(rows: DataFrame, folder: str, buckets: int, load: str | None = None) -> None:
    """Write rows by bucket, range-partitioned and sorted by id, so every file and row group covers a
    narrow id range and Parquet statistics let an id filter skip the others. A large bucket is written
    by several tasks. Without ``load`` the rows carry their own."""
    unit = F.col(UNIT_COLUMN).cast("bigint") if UNIT_COLUMN in rows.columns else F.lit(None).cast("bigint")
    load_column = F.col(LOAD_COLUMN) if load is None else F.lit(load)
    rows = rows.select(*TXN_COLUMNS, unit.alias(UNIT_COLUMN), load_column.alias(LOAD_COLUMN), _bucket("transaction_id", buckets))
    place = (BUCKET_COLUMN, "transaction_id")
    rows.repartitionByRange(*place).sortWithinPartitions(*place).write.partitionBy(BUCKET_COLUMN).parquet(folder)


def _content() -> list[Column]:
    """Row count and an order-free fingerprint of the rows."""
    return [F.count("*").alias("rows"), F.coalesce(F.bit_xor(F.xxhash64(*TXN_COLUMNS)), F.lit(0)).alias("fingerprint")]


def _content_of(spark: SparkSession, folder: str) -> tuple[int, int]:
    return tuple(spark.read.schema(_STORED).parquet(folder).agg(*_content()).first())


def publish_load(
    spark: SparkSession, rows: DataFrame, table: str, load: str, before_publish: Callable[[str], None] | None = None
) -> int:
    """Publish ``rows`` (eight columns, possibly ``unit_id``) as the load ``load``; returns the
    number of its rows.

    The rows are staged and then published with one rename. Publishing the same rows under the
    same name again changes nothing, so a job can be replayed, also after the load was merged with
    others; other rows under a name already taken raise :class:`LoadNameTakenError`.
    ``before_publish`` is called just before the rename (progress reporting, fault injection).
    """
    current, buckets = _current(spark, table)
    stage, target = f"{current}/_staging/{uuid.uuid4().hex}", f"{current}/{_PUBLISHED}={load}"
    try:
        _write(rows, stage, buckets, load)
        if before_publish is not None:
            before_publish(load)
        staged, merged = _content_of(spark, stage), _merged_loads(spark, table)
        known = merged and merged.where(F.col(LOAD_COLUMN) == load).select("rows", "fingerprint").first()
        if not known and not storage.rename(spark, stage, target):
            known = _content_of(spark, target)
        if known and tuple(known) != staged:
            raise LoadNameTakenError(f"{load} is already published in {table} with other rows")
        return staged[0]
    finally:
        storage.remove_own(spark, stage)


def create_from(spark: SparkSession, rows: DataFrame, table: str, load: str, buckets: int = ID_BUCKETS) -> bool:
    """Create the table from ``rows`` in one step, unless it exists. Returns whether it wrote."""
    if exists(spark, table):
        return False
    parent, name = table.rstrip("/").rsplit("/", 1)
    stage = f"{parent}/.{name}.{uuid.uuid4().hex}.creating"
    _write(rows, f"{stage}/{_generation_folder(0, buckets)}/{_PUBLISHED}={load}", buckets, load)
    return storage.rename(spark, stage, table)


def _publish_generation(spark: SparkSession, table: str, stage: str, buckets: int) -> None:
    following = max((number for number, _ in _generations(spark, table)), default=-1) + 1
    if not storage.rename(spark, stage, f"{table}/{_generation_folder(following, buckets)}"):
        raise ConcurrentWriteError(f"{table} was rebuilt by another writer")


def replace_contents(spark: SparkSession, rows: DataFrame, table: str, load: str, buckets: int = ID_BUCKETS) -> None:
    """Replace everything the table holds with ``rows`` in one step, or create it.

    The rows become the next generation, which a single rename makes the current one. A crash
    before it leaves the table as it was. Earlier generations stay for readers that have begun.
    """
    stage = f"{table}/_staging/{uuid.uuid4().hex}"
    _write(rows, f"{stage}/{_PUBLISHED}={load}", buckets, load)
    _publish_generation(spark, table, stage, buckets)


def compact(spark: SparkSession, table: str, buckets: int | None = None, before_publish: Callable[[str], None] | None = None) -> int:
    """Merge all loads into few files; returns the number of loads that had files of their own.

    Rows, their loads and their units stay as they are. The merged table becomes the next generation
    in one step, possibly with another number of buckets; a crash before it changes nothing. Files
    then number about as many as buckets and write tasks, however many loads there were. Loads that
    another writer published meanwhile would be lost, so they raise :class:`ConcurrentWriteError`.
    ``before_publish`` is called with the table just before it changes.
    """
    current, own_buckets = _current(spark, table)
    buckets, folders = buckets or own_buckets, _load_folders(spark, table)
    if not folders and buckets == own_buckets:
        return 0
    stage = f"{table}/_staging/{uuid.uuid4().hex}"
    try:
        rows = scan(spark, table, with_load=True)
        rows.groupBy(LOAD_COLUMN).agg(*_content()).coalesce(1).write.parquet(f"{stage}/{_MERGED_LOADS}")
        _write(rows, f"{stage}/{_PUBLISHED}={_MERGED}", buckets)
        held = spark.read.parquet(f"{stage}/{_MERGED_LOADS}").agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.bit_xor("fingerprint"), F.lit(0)))
        if _content_of(spark, f"{stage}/{_PUBLISHED}={_MERGED}") != tuple(held.first()):
            raise ConcurrentWriteError(f"the merged rows of {table} differ from those it holds")
        if before_publish is not None:
            before_publish(table)
        if (current, folders) != (_current(spark, table)[0], _load_folders(spark, table)):
            raise ConcurrentWriteError(f"{table} changed while it was compacted")
        _publish_generation(spark, table, stage, buckets)
        return len(folders)
    finally:
        storage.remove_own(spark, stage)
