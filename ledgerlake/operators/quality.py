"""Normalisation, extraction and validation of raw transaction rows.

A rule is a Column expression and the whole chain is one narrow projection, so a table of
any size is normalised and validated in a single pass without Python in the hot path.

Raw input: the eight transaction columns as text (as read from CSV or JSON), plus optionally
``timestamp_epoch`` (double) for timestamps sent as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import float_from_stripped, int_from_stripped, round_binary
from ledgerlake.functions.text import clean_text, strip_ws
from ledgerlake.functions.times import epoch_to_timestamp, parse_upload_timestamp, timestamp_from_parts, upload_timestamp_parts
from ledgerlake.schema import (
    AMOUNT_RANGE,
    CATEGORIES,
    COUNTRIES,
    TXN_COLUMNS,
    UUID4_PATTERN,
)

# Fields that can fail to parse, in the order failures are listed.
PARSED_FIELDS = ("timestamp", "amount", "user_id", "merchant_id")


def normalize_strings(raw: DataFrame) -> DataFrame:
    """Clean the four text fields: strip white space, empty -> null, upper-case the country."""
    return raw.select(
        *[c for c in raw.columns if c not in ("transaction_id", "category", "country_code", "status")],
        clean_text(F.col("transaction_id")).alias("transaction_id"),
        clean_text(F.col("category")).alias("category"),
        F.upper(clean_text(F.col("country_code"))).alias("country_code"),
        clean_text(F.col("status")).alias("status"),
    )


def timestamp_value(raw: DataFrame) -> Column:
    ts = parse_upload_timestamp(F.col("timestamp"))
    if "timestamp_epoch" in raw.columns:
        ts = F.coalesce(ts, epoch_to_timestamp(F.col("timestamp_epoch")))
    return ts


def _raw_text(raw: DataFrame, name: str) -> Column:
    if name == "timestamp" and "timestamp_epoch" in raw.columns:
        return F.coalesce(F.col("timestamp"), F.col("timestamp_epoch").cast("string"))
    return F.col(name)


def extract(raw: DataFrame) -> DataFrame:
    """Typed, normalised rows with parse outcomes.

    Adds the eight typed columns (``t_<name>``), ``failed_fields`` (array, in the order
    timestamp, amount, user_id, merchant_id) and ``parse_error`` (messages joined by ``"; "``,
    null when nothing failed). Empty timestamp or amount text fails; empty ids are null.
    The raw columns are carried along.

    Built as staged projections (strip, parse, round, judge) so each parsed value is computed
    once and later stages read it as a column: Spark does not share sub-expressions that sit
    inside conditional branches.
    """
    has_epoch = "timestamp_epoch" in raw.columns
    base = list(raw.columns)
    stripped = raw.select(
        *base,
        *[strip_ws(F.col(c)).alias(f"_s_{c}") for c in PARSED_FIELDS],
        *[clean_text(F.col(c)).alias(f"t_{c}") for c in ("transaction_id", "category", "status")],
        F.upper(clean_text(F.col("country_code"))).alias("t_country_code"),
    )
    with_parts = stripped.select("*", upload_timestamp_parts(F.col("_s_timestamp")).alias("_ts_parts"))
    ts = timestamp_from_parts(F.col("_ts_parts"))
    if has_epoch:
        ts = F.coalesce(ts, epoch_to_timestamp(F.col("timestamp_epoch")))
    parsed = with_parts.select(
        "*",
        ts.alias("t_timestamp"),
        float_from_stripped(F.col("_s_amount")).alias("_f_amount"),
        int_from_stripped(F.col("_s_user_id")).alias("t_user_id"),
        int_from_stripped(F.col("_s_merchant_id")).alias("t_merchant_id"),
    )
    rounded = parsed.select("*", round_binary(F.col("_f_amount"), 2).alias("t_amount"))
    ts_present = F.col("timestamp").isNotNull() | (F.col("timestamp_epoch").isNotNull() if has_epoch else F.lit(False))
    failed = {
        "timestamp": ts_present & F.col("t_timestamp").isNull(),
        "amount": F.col("amount").isNotNull() & F.col("t_amount").isNull(),
        "user_id": (F.coalesce(F.col("_s_user_id"), F.lit("")) != "") & F.col("t_user_id").isNull(),
        "merchant_id": (F.coalesce(F.col("_s_merchant_id"), F.lit("")) != "") & F.col("t_merchant_id").isNull(),
    }
    flagged = rounded.select("*", *[failed[f].alias(f"_x_{f}") for f in PARSED_FIELDS])
    what = {
        "timestamp": "not a timestamp in an accepted layout",
        "amount": "not a number",
        "user_id": "not an integer id",
        "merchant_id": "not an integer id",
    }
    # concat_ws skips nulls, so the failing names and messages join without array functions.
    names = F.concat_ws(",", *[F.when(F.col(f"_x_{f}"), F.lit(f)) for f in PARSED_FIELDS])
    messages = F.concat_ws(
        "; ",
        *[
            F.when(F.col(f"_x_{f}"), F.format_string(f"{f} %s: {what[f]}", F.to_json(F.array(_raw_text(raw, f)))))
            for f in PARSED_FIELDS
        ],
    )
    return flagged.select(
        *base,
        *[F.col(f"t_{c}") for c in TXN_COLUMNS],
        F.when(names == "", F.array().cast("array<string>")).otherwise(F.split(names, ",")).alias("failed_fields"),
        F.nullif(messages, F.lit("")).alias("parse_error"),
    )


def typed_columns(prefix: str = "t_") -> list[Column]:
    """The eight typed columns of ``extract`` under their plain names."""
    return [F.col(f"{prefix}{c}").alias(c) for c in TXN_COLUMNS]


def _quoted(c: Column) -> Column:
    return F.coalesce(F.to_json(F.array(c.cast("string"))), F.lit("null"))


def _fail(kind: str, reason: Column) -> Column:
    return F.struct(F.lit(kind).alias("type"), reason.alias("reason"))


def check_required(prefix: str = "") -> Column:
    """null_field naming the first null of the eight columns, in schema order; else null."""
    first_null = F.coalesce(*[F.when(F.col(f"{prefix}{c}").isNull(), F.lit(c)) for c in TXN_COLUMNS])
    return F.when(first_null.isNotNull(), _fail("null_field", F.concat(F.lit("missing value for "), first_null)))


def check_transaction_id(prefix: str = "") -> Column:
    """invalid_transaction_id unless the id is a UUID4 (either case)."""
    c = F.col(f"{prefix}transaction_id")
    return F.when(~c.rlike(UUID4_PATTERN), _fail("invalid_transaction_id", F.concat(F.lit("transaction_id is not a UUID4: "), _quoted(c))))


def check_amount(prefix: str = "") -> Column:
    """amount_out_of_range unless 0.01 <= amount <= 5000 (NaN and infinities fail)."""
    c = F.col(f"{prefix}amount")
    lo, hi = AMOUNT_RANGE
    ok = (c >= lo) & (c <= hi) & ~F.isnan(c)
    return F.when(~ok, _fail("amount_out_of_range", F.concat(F.lit(f"amount outside {lo}-{hi:g}: "), c.cast("string"))))


def check_category(prefix: str = "") -> Column:
    """invalid_category unless exactly one of the categories (case-sensitive)."""
    c = F.col(f"{prefix}category")
    return F.when(~c.isin(*CATEGORIES), _fail("invalid_category", F.concat(F.lit("category not in domain: "), _quoted(c))))


def check_country(prefix: str = "") -> Column:
    """invalid_country unless one of the country codes."""
    c = F.col(f"{prefix}country_code")
    return F.when(~c.isin(*COUNTRIES), _fail("invalid_country", F.concat(F.lit("country_code not in domain: "), _quoted(c))))


def check_not_future(as_of: Column, prefix: str = "") -> Column:
    """future_timestamp when the timestamp is more than one hour after ``as_of`` (exactly one hour passes)."""
    c = F.col(f"{prefix}timestamp")
    limit = as_of + F.make_dt_interval(F.lit(0), F.lit(1))
    reason = F.concat(F.lit("timestamp more than 1 hour after "), as_of.cast("string"), F.lit(": "), c.cast("string"))
    return F.when(c > limit, _fail("future_timestamp", reason))


def rejection(as_of: Column, prefix: str = "") -> Column:
    """The first failing rule of the ETL chain as ``struct(type, reason)``, or null when valid.

    Rules, in order: required fields, UUID4 id, amount range, category, country, not in the
    future. Status is only checked for null.
    """
    return F.coalesce(
        check_required(prefix),
        check_transaction_id(prefix),
        check_amount(prefix),
        check_category(prefix),
        check_country(prefix),
        check_not_future(as_of, prefix),
    )


def validate(extracted: DataFrame, as_of: Column, prefix: str = "t_") -> DataFrame:
    """Add ``rejection_type`` and ``rejection_reason`` (both null for valid rows)."""
    r = rejection(as_of, prefix)
    return extracted.withColumn("_rej", r).select(
        "*", F.col("_rej.type").alias("rejection_type"), F.col("_rej.reason").alias("rejection_reason")
    ).drop("_rej")


def rejections_by_type(rejected: DataFrame) -> DataFrame:
    """Rejected rows per type; only types that occur."""
    return (
        rejected.where(F.col("rejection_type").isNotNull())
        .groupBy("rejection_type")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per quarantine day, run and rejection type, with the files they came from."""
    return (
        quarantine.groupBy("quarantine_date", "run_no", "rejection_type")
        .agg(F.count(F.lit(1)).alias("rejected_rows"), F.count_distinct("file_id").alias("files"))
        .orderBy("quarantine_date", "run_no", "rejection_type")
    )


def rejection_trend(checked: DataFrame, files: DataFrame) -> DataFrame:
    """Share of rejected rows per source and day, beside the source's share on all earlier days.

    ``checked`` has ``file_id``, ``as_of`` (when the file arrived) and ``outcome``; ``files`` gives
    each file's ``source``. Rows are counted per file first, so the join is small.
    """
    per_file = checked.groupBy("file_id", F.to_date("as_of").alias("day")).agg(
        F.count("*").alias("data_rows"), F.count_if(F.col("outcome") == "rejected").alias("rejected")
    )
    per_day = per_file.join(files, "file_id").groupBy("source", "day").agg(F.sum("data_rows").alias("data_rows"), F.sum("rejected").alias("rejected"))
    earlier = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(
        "source",
        "day",
        "data_rows",
        "rejected",
        (F.col("rejected") / F.col("data_rows")).alias("rejection_rate"),
        (F.sum("rejected").over(earlier) / F.sum("data_rows").over(earlier)).alias("earlier_rate"),
    )
