"""Batch ingestion: normalise -> validate -> quarantine -> idempotent load, with per-unit reports.

A *unit* is what the source delivers and what the report counts: an uploaded CSV file, a JSON
batch or a batch-insert request. Units are defined to be processed one after another in arrival
order, each against the table the earlier ones left. Because a unit changes the table only by
inserting the first valid arrival of ids not yet stored, that sequential definition equals one
declarative pass:

    a valid row is inserted  <=>  its id is not stored before the run, and it is the first
                                  valid row of that id in arrival order across all units.

So a run costs a fixed handful of Spark jobs however many units it holds. The checked rows are
written once; which of them are inserted is kept beside them as a narrow table of row places.
Each output comes from these two: the per-unit report, the quarantine (rejected rows, by UTC day
of the unit's clock), the parse-error store, the load and the run log.

A run publishes its rows as one load, named after the kind of run and its number. Only the load
of exactly that name counts as the run's own: a replay leaves its ids out of account, recomputes
the same decisions and finds the load published, so a restart never stores a row twice. The same
name with other rows is an error.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import storage
from ledgerlake.functions.times import ntz_literal
from ledgerlake.operators.loading import mark_inserted
from ledgerlake.operators.quality import extract, typed_columns, validate
from ledgerlake.operators.strict import checked_requests
from ledgerlake.schema import REJECTION_TYPES, TXN_COLUMNS, TXN_SCHEMA
from ledgerlake.sources import landing, live
from ledgerlake.sources.feeds import batch_rows, request_items
from ledgerlake.sources.uploads import file_structure, raw_rows

JSON_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
RUN_COUNTERS = ("extracted", "parse_errors", "valid", "rejected", "inserted", "duplicates")


@dataclass(frozen=True)
class IngestOutputs:
    """Where a pipeline keeps its side outputs (folders on the shared file system)."""

    quarantine: str
    parse_errors: str
    run_log: str

    @classmethod
    def under(cls, root: str) -> "IngestOutputs":
        return cls(f"{root}/quarantine", f"{root}/parse_errors", f"{root}/run_log")


@dataclass(frozen=True)
class Run:
    """One ingestion run: its number for people, and the name of its load and output partitions."""

    number: int
    name: str


def check_rows(raw: DataFrame) -> DataFrame:
    """Extract and validate every raw row; adds typed columns, parse and rejection outcome.

    ``raw``: a unit key, a sequence number, ``as_of`` (the unit's validation clock) and the
    raw text columns. Adds the typed columns (``t_*``), ``failed_fields``, ``parse_error``,
    ``rejection_type``, ``rejection_reason`` (only for parsed rows) and ``outcome``
    (parse_error / rejected / valid).
    """
    checked = validate(extract(raw), F.col("as_of"))
    parsed = F.size("failed_fields") == 0
    outcome = (
        F.when(~parsed, F.lit("parse_error"))
        .when(F.col("rejection_type").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
    return (
        checked.withColumn("rejection_type", F.when(parsed, F.col("rejection_type")))
        .withColumn("rejection_reason", F.when(parsed, F.col("rejection_reason")))
        .withColumn("outcome", outcome)
    )


def first_arrivals(valid: DataFrame, stored_ids: DataFrame, place: list[str]) -> DataFrame:
    """Places of the ``valid`` rows to insert: id not stored, first arrival of its id by ``place``."""
    return mark_inserted(valid.select(*place, "transaction_id"), stored_ids, place).where("inserted").select(*place)


def unit_counts(checked: DataFrame, inserted: DataFrame, unit: str) -> DataFrame:
    """Per-unit counters and ``by_error`` (map of each rejection type that occurs to its count)."""
    agg = checked.groupBy(unit).agg(
        F.count_if(F.col("outcome") != "parse_error").alias("extracted"),
        F.count_if(F.col("outcome") == "parse_error").alias("parse_errors"),
        F.count_if(F.col("outcome") == "valid").alias("valid"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        *[F.count_if(F.col("rejection_type") == t).alias(f"_n_{t}") for t in REJECTION_TYPES],
    )
    pairs = []
    for t in REJECTION_TYPES:
        pairs += [F.lit(t), F.col(f"_n_{t}")]
    by_error = F.map_filter(F.create_map(*pairs), lambda k, v: v > 0)
    new = agg.join(inserted.groupBy(unit).agg(F.count("*").alias("inserted")), unit, "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)))
    return new.select(unit, *RUN_COUNTERS[:5], (F.col("valid") - F.col("inserted")).alias("duplicates"), by_error.alias("by_error"))


def _counters_or_zero() -> list[Column]:
    none = F.create_map().cast(T.MapType(T.StringType(), T.LongType()))
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in RUN_COUNTERS] + [F.coalesce("by_error", none).alias("by_error")]


def check_identities(report: DataFrame, total: str) -> dict[str, int]:
    """Raise when a unit breaks ``total = extracted + parse_errors``, ``extracted = valid +
    rejected`` or ``valid = inserted + duplicates``; returns the run's totals.

    One small aggregation over the per-unit report checks every unit and sums the counters.
    """
    broken = (
        (F.col(total) != F.col("extracted") + F.col("parse_errors"))
        | (F.col("extracted") != F.col("valid") + F.col("rejected"))
        | (F.col("valid") != F.col("inserted") + F.col("duplicates"))
    )
    sums = report.agg(
        F.count_if(broken).alias("broken"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in RUN_COUNTERS],
    ).first()
    if sums["broken"]:
        raise AssertionError(f"count identities broken for {sums['broken']} units: {report.where(broken).limit(5).collect()}")
    return {c: int(sums[c]) for c in RUN_COUNTERS}


def write_run_partition(rows: DataFrame, folder: str, run: Run, *by: str) -> None:
    """Write ``rows`` as JSON Lines partitioned ``by`` columns and the run's name.

    A replay of the same run replaces its own partitions (dynamic overwrite) and leaves other runs
    alone. Nothing is written when there are no rows.
    """
    (
        rows.withColumns({"run_no": F.lit(run.number).cast("int"), "run": F.lit(run.name)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", JSON_NTZ_FORMAT)
        .partitionBy(*by, "run")
        .json(folder)
    )


def rejected_rows(checked: DataFrame, unit: str, seq: str) -> DataFrame:
    """The quarantine's rows: normalised values, rejection type and reason, and the UTC day."""
    return checked.where(F.col("outcome") == "rejected").select(
        F.to_date("as_of").alias("quarantine_date"), unit, seq, *typed_columns(), "rejection_type", "rejection_reason"
    )


def read_json_table(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampNTZFormat", JSON_NTZ_FORMAT).json(folder)


def _quarantine_schema(unit: str, seq: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(unit, T.LongType()),
            T.StructField(seq, T.IntegerType()),
            *TXN_SCHEMA.fields,
            T.StructField("rejection_type", T.StringType()),
            T.StructField("rejection_reason", T.StringType()),
            T.StructField("quarantine_date", T.DateType()),
            T.StructField("run_no", T.IntegerType()),
            T.StructField("run", T.StringType()),
        ]
    )


def _run_log_schema(unit: str, verdict: str, total: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(unit, T.LongType()),
            T.StructField("as_of", T.TimestampNTZType()),
            T.StructField(verdict, T.BooleanType()),
            T.StructField(total, T.LongType()),
            *[T.StructField(c, T.LongType()) for c in RUN_COUNTERS],
            T.StructField("elapsed_s", T.DoubleType()),
            T.StructField("run_no", T.IntegerType()),
            T.StructField("run", T.StringType()),
        ]
    )


QUARANTINE_SCHEMA = _quarantine_schema("file_id", "line_no")
FEED_QUARANTINE_SCHEMA = _quarantine_schema("batch_id", "position")
RUN_LOG_SCHEMA = _run_log_schema("file_id", "accepted", "rows_in_csv")
FEED_RUN_LOG_SCHEMA = _run_log_schema("batch_id", "refused", "received")


class _Work:
    """A run's intermediate tables, written under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder = spark, storage.scratch_dir(spark, label)

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` once and read them back. The tables with a row per input row are removed
        at the end of the run; the small per-unit ones stay, because the result reads them."""
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def __enter__(self) -> "_Work":
        return self

    def __exit__(self, *failure) -> None:
        storage.remove_own(self.spark, f"{self.folder}/rows")


def _write_side_outputs(
    checked: DataFrame, report: DataFrame, unit: str, seq: str, total: str, outputs: IngestOutputs, run: Run
) -> None:
    """Check the report's identities, then write the quarantine and the parse errors."""
    totals = check_identities(report, total)
    if totals["rejected"]:
        write_run_partition(rejected_rows(checked, unit, seq), outputs.quarantine, run, "quarantine_date")
    if totals["parse_errors"]:
        raw = [c for c in (*TXN_COLUMNS, "timestamp_epoch") if c in checked.columns]
        errors = checked.where(F.col("outcome") == "parse_error").select(unit, seq, "as_of", *raw, "failed_fields", "parse_error")
        write_run_partition(errors, outputs.parse_errors, run)


def _write_log(report: DataFrame, schema: T.StructType, clock: str, outputs: IngestOutputs, run: Run, started: float) -> None:
    log = report.withColumns({"as_of": F.col(clock), "elapsed_s": F.lit(time.time() - started)})
    write_run_partition(log.select(*schema.fieldNames()[:-2]), outputs.run_log, run)


def _valid(checked: DataFrame, unit: str, seq: str) -> DataFrame:
    """Valid rows with their place in arrival order and their typed columns."""
    place = [F.col("as_of"), F.col(unit).alias("unit_id"), F.col(seq).cast("bigint").alias("seq")]
    return checked.where(F.col("outcome") == "valid").select(*place, *typed_columns())


PLACE = ["as_of", "unit_id", "seq"]


def _upload_report(structure: DataFrame, checked: DataFrame, inserted: DataFrame) -> DataFrame:
    counts = unit_counts(checked, inserted.withColumnRenamed("unit_id", "file_id"), "file_id")
    rows_in_csv = F.when(F.col("accepted"), F.col("data_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_in_csv")
    return structure.join(counts, "file_id", "left").select("file_id", "received_at", "accepted", "refusal", rows_in_csv, *_counters_or_zero())


def _checked_uploads(work: _Work, files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Structure of the files, and the checked rows of the accepted ones."""
    # Only the lines of the files in this run (the file list is the small side of the join).
    lines = lines.join(files.select("file_id"), "file_id", "left_semi")
    structure = work.keep(file_structure(files, lines), "structure")
    raw = raw_rows(structure, lines).withColumnRenamed("received_at", "as_of")
    return structure, work.keep(check_rows(raw), "rows/checked")


def ingest_uploads(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    table: str,
    outputs: IngestOutputs,
    run_no: int,
    run_name: str | None = None,
    before_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """Ingest uploaded CSV files into the live table; returns one report row per file.

    ``files``: ``file_id, received_at`` (the file's validation clock) and possibly more;
    ``lines``: ``file_id, line_no, line``. Refused files change nothing and report zeros. Side
    outputs go to ``outputs``. ``run_name`` names the load, by default ``uploads-<run_no>``; it
    must be new unless the same run is replayed. ``before_publish`` is called just before the load
    becomes visible.
    """
    started, run = time.time(), Run(run_no, run_name or f"uploads-{run_no}")
    with _Work(spark, run.name) as work:
        structure, checked = _checked_uploads(work, files, lines)
        valid = _valid(checked, "file_id", "line_no")
        stored = live.stored_ids(spark, table, but_load=run.name, batch=valid)
        inserted = work.keep(first_arrivals(valid, stored, PLACE), "rows/inserted")
        report = work.keep(_upload_report(structure, checked, inserted), "report")
        _write_side_outputs(checked, report, "file_id", "line_no", "rows_in_csv", outputs, run)
        publish(spark, valid, inserted, PLACE, table, run.name, before_publish)
        _write_log(report, RUN_LOG_SCHEMA, "received_at", outputs, run, started)
    return report.select("file_id", "accepted", "refusal", "rows_in_csv", *RUN_COUNTERS, "by_error")


def publish(
    spark: SparkSession,
    valid: DataFrame,
    inserted: DataFrame,
    place: list[str],
    table: str,
    load: str,
    before_publish: Callable[[str], None] | None = None,
) -> None:
    """Publish the ``inserted`` ones of the ``valid`` rows as one load, if there are any."""
    expected = inserted.count()
    if not expected:
        return
    stored = live.publish_load(spark, valid.join(inserted, place, "left_semi"), table, load, before_publish)
    if stored != expected:
        raise AssertionError(f"load {load} holds {stored} rows, not the {expected} reported as inserted")


def _checked_batches(work: _Work, batches: DataFrame) -> DataFrame:
    """Checked records of JSON batches; a batch without any has one row that holds its verdict.

    The records are written before they are checked: parsing and checking in one stage would need
    more generated code than a Java method can hold, and then run interpreted."""
    records = work.keep(batch_rows(batches).withColumnRenamed("sent_at", "as_of"), "rows/records")
    return work.keep(check_rows(records), "rows/checked-batches")


def _feed_report(rows: DataFrame, inserted: DataFrame) -> DataFrame:
    sizes = rows.groupBy("batch_id", F.col("as_of").alias("sent_at")).agg(F.bool_or("refused").alias("refused"), F.count("position").alias("received"))
    counts = unit_counts(rows.where("position is not null"), inserted.withColumnRenamed("unit_id", "batch_id"), "batch_id")
    return sizes.join(counts, "batch_id", "left").select("batch_id", "sent_at", "refused", "received", *_counters_or_zero())


def ingest_feed_batches(
    spark: SparkSession,
    batches: DataFrame,
    table: str,
    outputs: IngestOutputs,
    run_no: int,
    run_name: str | None = None,
    before_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run the batch ETL over JSON batch files; returns one report row per batch.

    ``batches``: ``batch_id, sent_at`` (the batch's validation clock), ``payload`` (one JSON
    array). A payload that is not an array is refused with all counts 0. Records go through the
    same extraction and rule chain as uploaded CSV rows; a numeric timestamp is epoch seconds.
    ``run_name`` is by default ``feed-<run_no>``; see :func:`ingest_uploads`.
    """
    started, run = time.time(), Run(run_no, run_name or f"feed-{run_no}")
    with _Work(spark, run.name) as work:
        rows = _checked_batches(work, batches)
        checked = rows.where("position is not null")
        valid = _valid(checked, "batch_id", "position")
        stored = live.stored_ids(spark, table, but_load=run.name, batch=valid)
        inserted = work.keep(first_arrivals(valid, stored, PLACE), "rows/inserted")
        report = work.keep(_feed_report(rows, inserted), "report")
        _write_side_outputs(checked, report, "batch_id", "position", "received", outputs, run)
        publish(spark, valid, inserted, PLACE, table, run.name, before_publish)
        _write_log(report, FEED_RUN_LOG_SCHEMA, "sent_at", outputs, run, started)
    return report.select("batch_id", "refused", "received", *RUN_COUNTERS, "by_error")


def _accepted_items(items: DataFrame) -> DataFrame:
    """Items of accepted requests with their place in arrival order."""
    place = [F.col("received_at").alias("as_of"), F.col("request_id").alias("unit_id"), F.col("item").cast("bigint").alias("seq")]
    return items.where("accepted").select(*place, *TXN_COLUMNS)


def apply_batch_requests(
    spark: SparkSession,
    requests: DataFrame,
    table: str,
    service: str,
    run_no: int,
    before_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """Apply batch-insert requests of one service under its rule profile; one row per request.

    A request is accepted when its body holds 1 to 500 items and every item passes the
    profile; a refused request stores nothing. Items of accepted requests are inserted when
    their id is not stored and no earlier item (by arrival, then request id, then position)
    has it. The load is named ``<service>-<run_no>``, so each call needs a number of its own
    unless it replays an earlier one.
    """
    name = f"{service}-{run_no}"
    with _Work(spark, name) as work:
        parsed = request_items(requests.where(F.col("service") == service))
        listed = work.keep(parsed.select("request_id", "received_at", "received", "request_problem"), "requests")
        items = work.keep(checked_requests(parsed, service), "rows/checked")
        valid = _accepted_items(items)
        stored = live.stored_ids(spark, table, but_load=name, batch=valid)
        inserted = work.keep(first_arrivals(valid, stored, PLACE), "rows/inserted")
        verdict = items.groupBy("request_id").agg(F.bool_and("accepted").alias("accepted"))
        new = inserted.groupBy(F.col("unit_id").alias("request_id")).agg(F.count("*").alias("inserted"))
        accepted = F.col("request_problem").isNull() & F.coalesce("accepted", F.lit(False))
        report = (
            listed.join(verdict, "request_id", "left")
            .join(new, "request_id", "left")
            .select("request_id", accepted.alias("accepted"), "received", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))
            .withColumn("duplicates_skipped", F.when(F.col("accepted"), F.col("received") - F.col("inserted")).otherwise(F.lit(0)))
        )
        report = work.keep(report, "report")
        publish(spark, valid, inserted, PLACE, table, name, before_publish)
    return report


def ingest_uploads_and_requests(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    requests: DataFrame,
    table: str,
    outputs: IngestOutputs,
    run_no: int,
    service: str = "api",
) -> DataFrame:
    """Feed one live table from uploaded files and batch-insert requests in arrival order.

    Arrivals are ordered by arrival time, then uploads before requests, then file or request
    id; an id stored by either source counts as stored for both. Uploads are checked, reported,
    quarantined and logged as in :func:`ingest_uploads`, whose report is returned. All rows are
    published as one load, ``combined-<run_no>``.
    """
    started, run = time.time(), Run(run_no, f"combined-{run_no}")
    with _Work(spark, run.name) as work:
        structure, checked = _checked_uploads(work, files, lines)
        items = work.keep(checked_requests(request_items(requests.where(F.col("service") == service)), service), "rows/items")
        uploaded = _valid(checked, "file_id", "line_no").withColumn("source_rank", F.lit(0))
        valid = uploaded.unionByName(_accepted_items(items).withColumn("source_rank", F.lit(1)))
        place = ["as_of", "source_rank", "unit_id", "seq"]
        stored = live.stored_ids(spark, table, but_load=run.name, batch=valid)
        inserted = work.keep(first_arrivals(valid, stored, place), "rows/inserted")
        report = work.keep(_upload_report(structure, checked, inserted.where("source_rank = 0")), "report")
        _write_side_outputs(checked, report, "file_id", "line_no", "rows_in_csv", outputs, run)
        publish(spark, valid, inserted, place, table, run.name)
        _write_log(report, RUN_LOG_SCHEMA, "received_at", outputs, run, started)
    return report.select("file_id", "accepted", "refusal", "rows_in_csv", *RUN_COUNTERS, "by_error")


def ingest_landed(
    spark: SparkSession,
    landed: DataFrame,
    table: str,
    outputs: str,
    run_no: int,
    run_name: str | None = None,
    before_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """Ingest landed CSV and JSON files (``kind, source_id, arrived_at, text``) into one live table.

    Files count in order of arrival, then CSV before JSON, then id. CSV files are handled as in
    :func:`ingest_uploads`, JSON files as in :func:`ingest_feed_batches`, with side outputs under
    ``<outputs>/csv`` and ``<outputs>/json``. All rows are published as one load, by default
    ``landed-<run_no>``. Returns a report row per file: ``kind, source_id, accepted, received`` and
    the counters.
    """
    started, run = time.time(), Run(run_no, run_name or f"landed-{run_no}")
    with _Work(spark, run.name) as work:
        landed = work.keep(landed, "rows/landed")
        structure, checked = _checked_uploads(work, *landing.uploads(landed))
        rows = _checked_batches(work, landing.batches(landed))
        records = rows.where("position is not null")
        uploaded = _valid(checked, "file_id", "line_no").withColumn("source_rank", F.lit(0))
        valid = uploaded.unionByName(_valid(records, "batch_id", "position").withColumn("source_rank", F.lit(1)))
        place = ["as_of", "source_rank", "unit_id", "seq"]
        stored = live.stored_ids(spark, table, but_load=run.name, batch=valid)
        inserted = work.keep(first_arrivals(valid, stored, place), "rows/inserted")
        csv = work.keep(_upload_report(structure, checked, inserted.where("source_rank = 0")), "csv-report")
        json = work.keep(_feed_report(rows, inserted.where("source_rank = 1")), "json-report")
        csv_outputs, json_outputs = IngestOutputs.under(f"{outputs}/csv"), IngestOutputs.under(f"{outputs}/json")
        _write_side_outputs(checked, csv, "file_id", "line_no", "rows_in_csv", csv_outputs, run)
        _write_side_outputs(records, json, "batch_id", "position", "received", json_outputs, run)
        publish(spark, valid, inserted, place, table, run.name, before_publish)
        _write_log(csv, RUN_LOG_SCHEMA, "received_at", csv_outputs, run, started)
        _write_log(json, FEED_RUN_LOG_SCHEMA, "sent_at", json_outputs, run, started)
    counters = [*RUN_COUNTERS, "by_error"]
    files = csv.select(F.lit("csv").alias("kind"), F.col("file_id").alias("source_id"), "accepted", F.col("rows_in_csv").alias("received"), *counters)
    return files.union(json.select(F.lit("json"), "batch_id", ~F.col("refused"), "received", *counters))


def reprocess_quarantine(
    spark: SparkSession, quarantine: str, files: DataFrame, table: str, as_of: dt.datetime, run_no: int
) -> DataFrame:
    """Validate quarantined upload rows again with the clock at ``as_of`` and load those that pass.

    Returns a row per quarantined row: ``file_id, line_no``, the ``rejection_type`` it came with
    and its ``outcome``: ``rejected`` again, ``inserted``, or ``duplicate`` when its id is stored
    or an earlier passing row has it. The load is named ``reprocessed-<run_no>``.
    """
    name = f"reprocessed-{run_no}"
    if not storage.exists(spark, quarantine):
        return spark.createDataFrame([], "file_id bigint, line_no int, rejection_type string, outcome string")
    rows = read_json_table(spark, quarantine, QUARANTINE_SCHEMA).withColumnRenamed("rejection_type", "earlier_type").drop("rejection_reason")
    rows = rows.join(files.select("file_id", F.col("received_at").alias("as_of")), "file_id")
    again = validate(rows, ntz_literal(as_of), prefix="")
    with _Work(spark, name) as work:
        checked = work.keep(again, "rows/checked")
        passing = F.col("rejection_type").isNull()
        valid = checked.where(passing).select("as_of", F.col("file_id").alias("unit_id"), F.col("line_no").cast("bigint").alias("seq"), *TXN_COLUMNS)
        stored = live.stored_ids(spark, table, but_load=name, batch=valid)
        inserted = work.keep(first_arrivals(valid, stored, PLACE), "rows/inserted")
        new = inserted.select(F.col("unit_id").alias("file_id"), F.col("seq").cast("int").alias("line_no"), F.lit("inserted").alias("new"))
        outcome = F.when(~passing, "rejected").otherwise(F.coalesce("new", F.lit("duplicate"))).alias("outcome")
        report = checked.join(new, ["file_id", "line_no"], "left").select("file_id", "line_no", F.col("earlier_type").alias("rejection_type"), outcome)
        report = work.keep(report, "report")
        publish(spark, valid, inserted, PLACE, table, name)
    return report
