"""Runnable jobs: each takes a SparkSession and a warehouse folder and returns a DataFrame.

A warehouse folder holds the input tables as ``<name>.parquet``. Reports on the live table work on
the rows a freshly seeded one would hold, computed from ``txn_history`` as part of the report.
Jobs that change the live table seed a real one under the session's checkpoint folder
(``spark.checkpoint.dir``), which must be shared by all executors on a cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import storage
from ledgerlake.operators import analytics, audit, charges, loading, quality, strict, users
from ledgerlake.plans import arrivals, daily_totals, drift, growth, ingest, live_table, maintenance
from ledgerlake.schema import TXN_COLUMNS
from ledgerlake.sources import feeds, files, live, uploads
from ledgerlake.sources.tables import read_history, read_history_ordered, read_table


def seeded_live_table(spark: SparkSession, tables_dir: str) -> str:
    """Seed a new live table from the warehouse's history; returns its path."""
    table = storage.scratch_dir(spark, "live")
    live_table.bootstrap(spark, read_history_ordered(spark, tables_dir), table)
    return table


def live_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of a live table seeded from the history, without writing one."""
    return live_table.first_stored_rows(read_history_ordered(spark, tables_dir)).select(*TXN_COLUMNS)


# ---------------------------------------------------------------- history as stored


def count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.count_by_country(read_history(spark, tables_dir))


def amount_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.amount_stats_by_category(read_history(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_users(read_history(spark, tables_dir), 10)


def failed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.failed_by_hour(read_history(spark, tables_dir))


def recent_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.recent_high_value(read_history(spark, tables_dir), 500, ("MX", "CO"), 30)


def top_category_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_category_per_country(read_history(spark, tables_dir))


def users_with_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.users_with_failures(read_history(spark, tables_dir), 5)


def daily_avg_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_avg_by_category(read_history(spark, tables_dir))


def busiest_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.busiest_user_profile(read_history(spark, tables_dir))


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.select_columns(read_history(spark, tables_dir), ("amount", "category"))


# ---------------------------------------------------------------- live-table reports


def summary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.summary_totals(live_rows(spark, tables_dir))


def summary_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.summary_by_country(live_rows(spark, tables_dir))


def summary_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.summary_by_category(live_rows(spark, tables_dir))


def analytics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.analytics_summary(live_rows(spark, tables_dir))


def ingestion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ingestion_summary(live_rows(spark, tables_dir))


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_merchants(live_rows(spark, tables_dir), limit=10, country=None)


def top_merchants_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_merchants_per_country(live_rows(spark, tables_dir), 10)


def failed_payment_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.failed_payment_anomalies(live_rows(spark, tables_dir), dt.datetime(2026, 1, 1), 5, 30)


def latest_user_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.latest_user_transactions(live_rows(spark, tables_dir), 20)


def user_transactions_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_transactions_between(
        live_rows(spark, tables_dir), 31, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 31, 23, 59, 59)
    )


def user_spend_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_spend_since(live_rows(spark, tables_dir))


def active_users_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.active_users_in_country(live_rows(spark, tables_dir), "MX", 2)


def admin_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.admin_search(live_rows(spark, tables_dir), text="31 4a", status="failed", country="MX", page=1)


def user_transactions_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_transactions_page(
        live_rows(spark, tables_dir), 31, page=2, page_size=20, date_from="2025-06-01", date_to="2025-06-30"
    )


def attach_group_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live row beside the mean amount of its country and category."""
    rows = live_rows(spark, tables_dir)
    return analytics.attach_group_average(rows, rows, ["country_code", "category"]).select(*TXN_COLUMNS, "avg_amount")


def merchant_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.merchant_failure_rates(live_rows(spark, tables_dir))


def user_failure_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_failure_signals(live_rows(spark, tables_dir), dt.datetime(2026, 1, 1), 30, 24)


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_stats(live_rows(spark, tables_dir))


def user_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_exists(live_rows(spark, tables_dir), [31, 1, 50000, 999999])


# ---------------------------------------------------------------- seeding the live table


def live_table_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the live table, then seed again: the second call finds it and writes nothing."""
    table = seeded_live_table(spark, tables_dir)
    if live_table.bootstrap(spark, read_history_ordered(spark, tables_dir), table):
        raise RuntimeError("bootstrap rewrote an existing live table")
    return live.scan(spark, table)


def live_table_merge_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge history into an empty live table twice; the second run adds nothing."""
    table = storage.scratch_dir(spark, "live")
    live.create_empty(spark, table)
    history = read_history_ordered(spark, tables_dir)
    live_table.merge_missing(spark, history, table)
    second = live_table.merge_missing(spark, history, table)
    if second.added:
        raise RuntimeError(f"second merge added {second.added} rows")
    return live.scan(spark, table)


def live_table_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a seeded live table from history; earlier contents are replaced."""
    table = seeded_live_table(spark, tables_dir)
    live_table.rebuild(spark, read_history_ordered(spark, tables_dir), table)
    return live.scan(spark, table)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows offered by the history against rows in the seeded live table."""
    source = read_history(spark, tables_dir).agg(F.count(F.lit(1)).alias("source_rows"))
    table_rows = live_rows(spark, tables_dir).select(F.count(F.lit(1))).scalar()
    return source.select("source_rows", table_rows.alias("table_rows")).select(
        "source_rows", "table_rows", (F.col("source_rows") == F.col("table_rows")).alias("integrity_ok")
    )


# ---------------------------------------------------------------- CSV uploads


def _uploads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "upload_files"), read_table(spark, tables_dir, "upload_lines")


def _upload_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _uploads(spark, tables_dir)
    return uploads.raw_rows(uploads.file_structure(files, lines), lines)


def _upload_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload data row, extracted and validated against its file's clock, written once.

    Materialising cuts the lineage: later filters would otherwise be pushed below the parsing
    projection and repeat its expressions.
    """
    raw = _upload_raw(spark, tables_dir).withColumnRenamed("received_at", "as_of")
    path = storage.scratch_dir(spark, "checked-uploads")
    ingest.check_rows(raw).write.parquet(path)
    return spark.read.parquet(path)


def _upload_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _upload_checked(spark, tables_dir)
    return rows.where(F.col("outcome") == "valid").select("file_id", "line_no", "as_of", *quality.typed_columns())


def ingest_all_uploads(
    spark: SparkSession, tables_dir: str, table: str, runs: int = 1, before_publish=None
) -> tuple[ingest.IngestOutputs, list[DataFrame]]:
    """Ingest every uploaded file ``runs`` times into a live table; returns outputs and reports."""
    outputs = ingest.IngestOutputs.under(storage.scratch_dir(spark, "ingest-out"))
    files, lines = _uploads(spark, tables_dir)
    reports = [
        ingest.ingest_uploads(spark, files, lines, table, outputs, run_no=n, before_publish=before_publish)
        for n in range(1, runs + 1)
    ]
    return outputs, reports


def run_upload_ingest(
    spark: SparkSession, tables_dir: str, runs: int = 1, before_publish=None
) -> tuple[str, ingest.IngestOutputs, list[DataFrame]]:
    """Seed a live table, ingest every uploaded file ``runs`` times; returns table, outputs, reports."""
    table = seeded_live_table(spark, tables_dir)
    return table, *ingest_all_uploads(spark, tables_dir, table, runs, before_publish)


def raw_csv_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _uploads(spark, tables_dir)
    return uploads.file_structure(files, lines).select("file_id", "accepted", "refusal", "data_rows")


def raw_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upload_raw(spark, tables_dir).drop("received_at")


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = quality.extract(_upload_raw(spark, tables_dir))
    return ex.select(
        "file_id", "line_no", F.col("timestamp").alias("raw"), F.col("t_timestamp").alias("value"),
        (F.col("timestamp").isNotNull() & F.col("t_timestamp").isNull()).alias("failed"),
    )


def normalize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = quality.extract(_upload_raw(spark, tables_dir))
    return ex.select(
        "file_id", "line_no", F.col("amount").alias("raw"), F.col("t_amount").alias("value"),
        (F.col("amount").isNotNull() & F.col("t_amount").isNull()).alias("failed"),
    )


def normalize_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = quality.normalize_strings(_upload_raw(spark, tables_dir))
    return cleaned.select("file_id", "line_no", "transaction_id", "category", "country_code", "status")


def extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _upload_checked(spark, tables_dir)
    return rows.where(F.col("outcome") != "parse_error").select("file_id", "line_no", *quality.typed_columns())


def parse_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _upload_checked(spark, tables_dir)
    return rows.where(F.col("outcome") == "parse_error").select(
        "file_id", "line_no", *TXN_COLUMNS, "failed_fields", "parse_error"
    )


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _upload_checked(spark, tables_dir).where(F.col("outcome") != "parse_error")
    return rows.select("file_id", "line_no", "rejection_type", "rejection_reason")


def rejections_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejections_by_type(_upload_checked(spark, tables_dir).where(F.col("outcome") == "rejected"))


def dedupe_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _upload_valid(spark, tables_dir)
    first = loading.dedupe_first(valid, "transaction_id", ["as_of", "file_id", "line_no"])
    return first.select("transaction_id", "file_id", "line_no", *[c for c in TXN_COLUMNS if c != "transaction_id"])


def stored_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = live_rows(spark, tables_dir).select("transaction_id")
    return loading.existing_transactions(_upload_valid(spark, tables_dir), stored).select("file_id", "line_no", "transaction_id")


def new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = live_rows(spark, tables_dir).select("transaction_id")
    return loading.new_transactions(_upload_valid(spark, tables_dir), stored).select("file_id", "line_no", "transaction_id")


def idempotent_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all valid upload rows as one batch into a seeded live table, twice."""
    table = seeded_live_table(spark, tables_dir)
    batch = _upload_valid(spark, tables_dir)
    order = ["as_of", "file_id", "line_no"]
    results = [loading.load(spark, batch, table, order, f"batch-run{n}") for n in (1, 2)]
    rows = [(n, r.batch_rows, r.inserted, r.duplicates) for n, r in enumerate(results, start=1)]
    return spark.createDataFrame(rows, "run int, batch_rows bigint, inserted bigint, duplicates bigint")


def csv_upload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_upload_ingest(spark, tables_dir, runs=1)[2][0]


def csv_upload_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every upload twice; the second run's report (nothing new stored)."""
    return run_upload_ingest(spark, tables_dir, runs=2)[2][1]


def live_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _, _ = run_upload_ingest(spark, tables_dir)
    return live.scan(spark, table)


def write_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected upload rows to a new quarantine and read it back."""
    folder = storage.scratch_dir(spark, "quarantine")
    rejected = ingest.rejected_rows(_upload_checked(spark, tables_dir), "file_id", "line_no")
    if rejected.isEmpty():
        return rejected.select(*QUARANTINE_COLUMNS)
    ingest.write_run_partition(rejected, folder, ingest.Run(1, "uploads-1"), "quarantine_date")
    return ingest.read_json_table(spark, folder, ingest.QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


QUARANTINE_COLUMNS = ("quarantine_date", "file_id", "line_no", *TXN_COLUMNS, "rejection_type", "rejection_reason")


def run_report_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, replay, then read the run log: one record per run and file."""
    _, outputs, _ = run_upload_ingest(spark, tables_dir, runs=2)
    log = ingest.read_json_table(spark, outputs.run_log, ingest.RUN_LOG_SCHEMA)
    return log.select("run_no", "file_id", "as_of", "accepted", "rows_in_csv", *ingest.RUN_COUNTERS, "elapsed_s")


def post_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _, _ = run_upload_ingest(spark, tables_dir)
    return analytics.analytics_summary(live.scan(spark, table))


def post_ingest_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _, _ = run_upload_ingest(spark, tables_dir)
    return analytics.failed_payment_anomalies(live.scan(spark, table), dt.datetime(2026, 1, 1), 5, 30)


# ---------------------------------------------------------------- JSON feeds and batch requests


def filled_live_table(spark: SparkSession, tables_dir: str) -> str:
    """Seed a live table, ingest all uploads and then all feed batches; returns its path."""
    table, outputs, _ = run_upload_ingest(spark, tables_dir)
    ingest.ingest_feed_batches(spark, read_table(spark, tables_dir, "feed_batches"), table, outputs, run_no=2)
    return table


def run_number() -> Column:
    """The run that brought a row of :func:`filled_live_table`, from the name of its load."""
    runs = {"history": 0, "uploads-1": 1, "feed-2": 2}
    return F.create_map(*[F.lit(x) for run in runs.items() for x in run])[F.col(live.LOAD_COLUMN)].alias("run")


def live_table_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each unit of each ingestion run added to the live table."""
    loads = audit.load_history(live.scan(spark, filled_live_table(spark, tables_dir), with_load=True))
    return loads.select(run_number(), "unit_id", "rows", "earliest_ts", "latest_ts")


def compact_live_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the loads of a live table that several runs filled into few files; its rows afterwards."""
    table = filled_live_table(spark, tables_dir)
    live.compact(spark, table)
    return live.scan(spark, table, with_load=True).select(*TXN_COLUMNS, run_number(), live.UNIT_COLUMN)


def daily_totals_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep daily totals of a live table from before the uploads, and add what these bring."""
    table, totals = seeded_live_table(spark, tables_dir), storage.scratch_dir(spark, "daily-totals")
    daily_totals.refresh(spark, table, totals)
    ingest_all_uploads(spark, tables_dir, table)
    daily_totals.refresh(spark, table, totals)
    return daily_totals.read(spark, totals)


def _delivered_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and batches that :func:`filled_live_table` ingests, with their source and arrival."""
    unit = lambda load, key, at: [F.lit(load).alias("load_id"), F.col(key).alias("unit_id"), "source", F.col(at).alias("arrived_at")]
    files = read_table(spark, tables_dir, "upload_files").select(*unit("uploads-1", "file_id", "received_at"))
    return files.union(read_table(spark, tables_dir, "feed_batches").select(*unit("feed-2", "batch_id", "sent_at")))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per run and source that reached the live table days after they happened."""
    rows = live.scan(spark, filled_live_table(spark, tables_dir), with_load=True)
    found = arrivals.store_late_rows(rows, _delivered_units(spark, tables_dir), storage.scratch_dir(spark, "late-rows"))
    return found.select(run_number(), "source", "loaded_rows", "late_rows", "late_share")


def live_table_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live table's profile after each file and batch that added to it."""
    table, profiles = filled_live_table(spark, tables_dir), storage.scratch_dir(spark, "growth")
    units = _delivered_units(spark, tables_dir)
    for load in ("history", "uploads-1", "feed-2"):
        growth.record(spark, table, profiles, load, None if load == "history" else units.where(F.col("load_id") == load))
    return growth.read(spark, profiles).select(run_number(), *GROWTH_COLUMNS)


GROWTH_COLUMNS = (
    "unit_id", "arrived_at", "total_rows", "unique_users", "unique_merchants", "unique_countries", "earliest_ts", "latest_ts",
    "total_amount", "avg_amount", "completed_count", "failed_count", "pending_count",
)


def double_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments charged again within ten minutes, over a live table that several runs filled."""
    return charges.double_charges(live.scan(spark, filled_live_table(spark, tables_dir)), minutes=10)


def _feed_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed records. Records and checked rows are written, so that no stage parses and checks at once."""
    records, checked = (storage.scratch_dir(spark, name) for name in ("feed-records", "checked-feeds"))
    feeds.batch_rows(read_table(spark, tables_dir, "feed_batches")).withColumnRenamed("sent_at", "as_of").write.parquet(records)
    ingest.check_rows(spark.read.parquet(records)).write.parquet(checked)
    valid = spark.read.parquet(checked).where("position is not null and outcome = 'valid'")
    return valid.select("batch_id", "position", *quality.typed_columns())


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the history, uploads and feeds that were skipped as duplicates of a differing transaction."""
    place = lambda run, unit, position: [F.lit(run).alias("run"), unit.cast("bigint").alias("unit_id"), position.cast("int").alias("position")]
    history = loading.drop_incomplete(read_history(spark, tables_dir)).select(*place(0, F.lit(None), F.lit(None)), *TXN_COLUMNS)
    uploaded = _upload_valid(spark, tables_dir).select(*place(1, F.col("file_id"), F.col("line_no")), *TXN_COLUMNS)
    fed = _feed_valid(spark, tables_dir).select(*place(2, F.col("batch_id"), F.col("position")), *TXN_COLUMNS)
    stored = live.scan(spark, filled_live_table(spark, tables_dir))
    found = drift.conflicting_duplicates(live_table.cleaned(history.union(uploaded).union(fed)), live_table.cleaned(stored))
    return found.select("run", "unit_id", "position", "transaction_id", "changed", "stored_amount", "offered_amount", "stored_status", "offered_status")


def service_tables_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the live tables of the two services differ, each fed with its own requests.

    One is seeded with the history as stored, the other with cleaned rows.
    """
    requests, history = read_table(spark, tables_dir, "api_requests"), read_history_ordered(spark, tables_dir)
    api, backoffice = seeded_live_table(spark, tables_dir), storage.scratch_dir(spark, "live")
    live.create_empty(spark, backoffice)
    live_table.merge_missing(spark, history, backoffice)
    ingest.apply_batch_requests(spark, requests, api, "api", run_no=1)
    ingest.apply_batch_requests(spark, requests, backoffice, "backoffice", run_no=1)
    return drift.differing_rows(spark, live.scan(spark, api), live.scan(spark, backoffice), ("api", "backoffice"))


def source_rejection_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "upload_files").select("file_id", "source")
    return quality.rejection_trend(_upload_checked(spark, tables_dir), files)


def quarantine_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the uploads, then check what was quarantined again as of the new year."""
    table, outputs, _ = run_upload_ingest(spark, tables_dir)
    files = read_table(spark, tables_dir, "upload_files")
    return ingest.reprocess_quarantine(spark, outputs.quarantine, files, table, dt.datetime(2026, 1, 1), run_no=2)


def json_batch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = feeds.batch_records(read_table(spark, tables_dir, "feed_batches"))
    return records.select("batch_id", "position", *TXN_COLUMNS[:2], "timestamp_epoch", *TXN_COLUMNS[2:])


def json_feed_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = seeded_live_table(spark, tables_dir)
    outputs = ingest.IngestOutputs.under(storage.scratch_dir(spark, "feed-out"))
    return ingest.ingest_feed_batches(spark, read_table(spark, tables_dir, "feed_batches"), table, outputs, run_no=1)


def strict_batch_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = feeds.request_items(read_table(spark, tables_dir, "api_requests"))
    return strict.strict_violations(parsed)


def api_batch_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = seeded_live_table(spark, tables_dir)
    return ingest.apply_batch_requests(spark, read_table(spark, tables_dir, "api_requests"), table, "api", run_no=1)


def backoffice_batch_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = seeded_live_table(spark, tables_dir)
    return ingest.apply_batch_requests(spark, read_table(spark, tables_dir, "api_requests"), table, "backoffice", run_no=1)


def combined_live_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = seeded_live_table(spark, tables_dir)
    outputs = ingest.IngestOutputs.under(storage.scratch_dir(spark, "combined-out"))
    files, lines = _uploads(spark, tables_dir)
    requests = read_table(spark, tables_dir, "api_requests")
    ingest.ingest_uploads_and_requests(spark, files, lines, requests, table, outputs, run_no=1)
    return live.scan(spark, table)


# ---------------------------------------------------------------- audits, formats and layout


EXPORT_HEADER = ",".join(TXN_COLUMNS)


def data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.data_audit(read_history(spark, tables_dir))


def format_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.format_round_trip(spark, read_history(spark, tables_dir), storage.scratch_dir(spark, "formats"))


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = storage.scratch_dir(spark, "export-csv")
    files.write_csv(read_history(spark, tables_dir), path)
    return files.csv_data_lines(spark, path, EXPORT_HEADER)


def export_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = storage.scratch_dir(spark, "export-jsonl")
    files.write_jsonl(read_history(spark, tables_dir), path)
    return files.parse_jsonl_lines(spark, path)


def clustered_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = storage.scratch_dir(spark, "clustered")
    maintenance.write_clustered(live_rows(spark, tables_dir), path)
    return maintenance.read_clustered(spark, path)


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.latency_percentiles(read_table(spark, tables_dir, "latency_samples"))


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.latency_percentiles_approx(read_table(spark, tables_dir, "latency_samples"))


def sla_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.sla_rollup(audit.latency_percentiles(read_table(spark, tables_dir, "latency_samples")))


def quarantine_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the uploads twice, then summarise the quarantine by day, run and rejection type."""
    _, outputs, _ = run_upload_ingest(spark, tables_dir, runs=2)
    if not storage.exists(spark, outputs.quarantine):
        return quality.quarantine_summary(spark.createDataFrame([], ingest.QUARANTINE_SCHEMA))
    return quality.quarantine_summary(ingest.read_json_table(spark, outputs.quarantine, ingest.QUARANTINE_SCHEMA))


def ingest_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the uploads twice, then total each run's log records."""
    _, outputs, _ = run_upload_ingest(spark, tables_dir, runs=2)
    return audit.run_totals(ingest.read_json_table(spark, outputs.run_log, ingest.RUN_LOG_SCHEMA))
