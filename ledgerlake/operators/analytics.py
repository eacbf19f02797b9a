"""Analytical reports over a transactions DataFrame.

Every function takes a DataFrame with the eight transaction columns and returns a lazy
DataFrame; Catalyst prunes the scan to the columns used and pushes filters into Parquet.
Aggregations are hash aggregates with a map-side partial step, so a hot key (one user holding
a large share of rows) is combined before the shuffle rather than sent to one task.

Reference SQL (DuckDB, over the table names as views) sits beside each report and states what
it returns; ``LIVE_CTE`` defines the live table the same way the bootstrap builds it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_avg, exact_sum
from ledgerlake.functions.times import ntz_literal

# The live table in SQL: rows without nulls, first stored row per transaction_id.
LIVE_CTE = """
WITH live AS (
  SELECT transaction_id, "timestamp", user_id, merchant_id, amount, category, country_code, status
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY stored_pos) AS pick
    FROM (SELECT *, row_number() OVER () AS stored_pos FROM txn_history)
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
      AND merchant_id IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL
      AND country_code IS NOT NULL AND status IS NOT NULL
  )
  WHERE pick = 1
)
"""


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Top ``n`` rows of ``df`` by ``order`` with a 1-based ``rank`` column (a bounded top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


# ---------------------------------------------------------------- history reports (as stored)

COUNT_BY_COUNTRY_SQL = """
SELECT country_code, count(*) AS total
FROM txn_history GROUP BY country_code
ORDER BY total DESC, country_code ASC NULLS LAST
"""


def count_by_country(tx: DataFrame) -> DataFrame:
    """Rows per country_code (null is its own group), largest first."""
    return (
        tx.groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("country_code"))
    )


AMOUNT_STATS_BY_CATEGORY_SQL = """
SELECT category, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM txn_history GROUP BY category
"""


def amount_stats_by_category(tx: DataFrame) -> DataFrame:
    """Mean, smallest and largest amount per category; unrounded."""
    return tx.groupBy("category").agg(
        F.avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, user_id) AS INTEGER) AS rank,
       user_id, total_amount, tx_count
FROM (SELECT user_id, sum(amount) AS total_amount, count(*) AS tx_count FROM txn_history GROUP BY user_id)
ORDER BY total_amount DESC, user_id LIMIT 10
"""


def top_users(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the highest summed amount; ties to the lower user_id."""
    per_user = tx.groupBy("user_id").agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("tx_count"))
    return _ranked(per_user, [F.desc("total_amount"), F.asc("user_id")], n)


FAILED_BY_HOUR_SQL = """
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(c.n, 0) AS failed_count
FROM range(24) AS h(hour)
LEFT JOIN (SELECT hour("timestamp") AS hr, count(*) AS n FROM txn_history WHERE status = 'failed' GROUP BY 1) c
  ON c.hr = h.hour
ORDER BY 1
"""


def fill_missing_buckets(counts: DataFrame, key: str, value: str, lo: int, hi: int) -> DataFrame:
    """Left-join a generated integer series ``lo..hi`` to ``counts``; missing counts become 0."""
    series = counts.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias(key))
    return (
        series.join(F.broadcast(counts), key, "left")
        .select(key, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
        .orderBy(key)
    )


def failed_by_hour(tx: DataFrame) -> DataFrame:
    """Failed rows per hour of day; always 24 rows (the counts side is at most 24 rows)."""
    counts = (
        tx.where(F.col("status") == "failed")
        .groupBy(F.hour("timestamp").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("failed_count"))
    )
    return fill_missing_buckets(counts, "hour", "failed_count", 0, 23)


RECENT_HIGH_VALUE_SQL = """
SELECT * FROM txn_history
WHERE amount > 500 AND country_code IN ('MX', 'CO')
  AND "timestamp" >= (SELECT max("timestamp") FROM txn_history) - INTERVAL 30 DAY
ORDER BY "timestamp", transaction_id
"""


def trailing_window_start(tx: DataFrame, days: int) -> Column:
    """``max(timestamp) - days`` over the whole, unfiltered frame, as a scalar subquery."""
    return tx.select(F.max("timestamp")).scalar() - F.make_dt_interval(F.lit(days))


def recent_high_value(
    tx: DataFrame, min_amount: float = 500, countries: tuple[str, ...] = ("MX", "CO"), days: int = 30
) -> DataFrame:
    """High-value rows in the given countries within ``days`` of the newest timestamp."""
    start = trailing_window_start(tx, days)
    return (
        tx.where((F.col("amount") > min_amount) & F.col("country_code").isin(*countries) & (F.col("timestamp") >= start))
        .orderBy("timestamp", "transaction_id")
    )


TOP_CATEGORY_PER_COUNTRY_SQL = """
SELECT country_code, category, tx_count, avg_amount FROM (
  SELECT country_code, category, count(*) AS tx_count, avg(amount) AS avg_amount,
         row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, category) AS rn
  FROM txn_history WHERE country_code IS NOT NULL AND category IS NOT NULL
  GROUP BY country_code, category)
WHERE rn = 1 ORDER BY country_code
"""


def top_category_per_country(tx: DataFrame) -> DataFrame:
    """Most frequent category per country (ties alphabetical) with its count and mean amount."""
    pairs = (
        tx.where(F.col("country_code").isNotNull() & F.col("category").isNotNull())
        .groupBy("country_code", "category")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.avg("amount").alias("avg_amount"))
    )
    w = Window.partitionBy("country_code").orderBy(F.desc("tx_count"), F.asc("category"))
    return (
        pairs.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("country_code", "category", "tx_count", "avg_amount")
        .orderBy("country_code")
    )


def attach_group_average(winners: DataFrame, tx: DataFrame, keys: list[str]) -> DataFrame:
    """Add each group's mean amount (``avg_amount``) to ``winners`` by an inner join on ``keys``.

    The averages are aggregated first, so the join's other side has one row per group.
    """
    averages = tx.groupBy(*keys).agg(F.avg("amount").alias("avg_amount"))
    return winners.join(averages, keys, "inner")


USERS_WITH_FAILURES_SQL = """
SELECT user_id, count(*) AS failed_count FROM txn_history
WHERE status = 'failed' GROUP BY user_id HAVING count(*) > 5
"""


def users_with_failures(tx: DataFrame, threshold: int = 5) -> DataFrame:
    """Users with strictly more than ``threshold`` failed rows, all time."""
    return (
        tx.where(F.col("status") == "failed")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("failed_count"))
        .where(F.col("failed_count") > threshold)
    )


DAILY_AVG_BY_CATEGORY_SQL = """
SELECT strftime("timestamp", '%Y-%m-%d') AS day, category, avg(amount) AS avg_amount
FROM txn_history GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""


def daily_avg_by_category(tx: DataFrame) -> DataFrame:
    """Mean amount per calendar day and category; days without rows are absent."""
    return (
        tx.groupBy(F.to_date("timestamp").alias("_day"), "category")
        .agg(F.avg("amount").alias("avg_amount"))
        .orderBy("_day", F.asc_nulls_last("category"))
        .select(F.date_format("_day", "yyyy-MM-dd").alias("day"), "category", "avg_amount")
    )


BUSIEST_USER_PROFILE_SQL = """
SELECT user_id, count(*) AS tx_count, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       (SELECT max("timestamp") FROM txn_history) - INTERVAL 30 DAY AS cutoff_30d
FROM txn_history GROUP BY user_id ORDER BY tx_count DESC, user_id LIMIT 1
"""


def busiest_user_profile(tx: DataFrame) -> DataFrame:
    """The user with most rows (ties to the lowest id), their span, and the table's 30-day cutoff."""
    per_user = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    top = per_user.orderBy(F.desc("tx_count"), F.asc("user_id")).limit(1)
    return top.select("*", trailing_window_start(tx, 30).alias("cutoff_30d"))


SELECT_COLUMNS_SQL = "SELECT amount, category FROM txn_history"


def select_columns(tx: DataFrame, cols: tuple[str, ...] = ("amount", "category")) -> DataFrame:
    """Selective read: only ``cols`` reach the Parquet scan."""
    return tx.select(*cols)


# ---------------------------------------------------------------- live-table reports

SUMMARY_TOTALS_SQL = LIVE_CTE + """
SELECT count(*) AS total_transactions,
       CAST(round(sum(CAST(amount AS DECIMAL(24,6))), 2) AS DOUBLE) AS total_amount,
       round(CAST(sum(CAST(amount AS DECIMAL(24,6))) AS DOUBLE) / count(*), 4) AS avg_amount
FROM live
"""


def summary_totals(tx: DataFrame) -> DataFrame:
    """Row count, exact total (2 dp) and exact mean (4 dp); null amounts on an empty table."""
    agg = tx.agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("s"))
    return agg.select(
        F.col("n").alias("total_transactions"),
        F.round("s", 2).cast("double").alias("total_amount"),
        F.when(F.col("n") > 0, exact_avg(F.col("s"), F.col("n"), 4)).alias("avg_amount"),
    )


SUMMARY_BY_COUNTRY_SQL = LIVE_CTE + """
SELECT country_code, count(*) AS total_transactions,
       CAST(round(sum(CAST(amount AS DECIMAL(24,6))), 2) AS DOUBLE) AS total_amount
FROM live GROUP BY country_code ORDER BY total_transactions DESC, country_code
"""


def summary_by_country(tx: DataFrame) -> DataFrame:
    """Rows and exact total (2 dp) per country, busiest first."""
    return (
        tx.groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("total_transactions"), F.round(exact_sum(F.col("amount")), 2).cast("double").alias("total_amount"))
        .orderBy(F.desc("total_transactions"), F.asc("country_code"))
    )


SUMMARY_BY_CATEGORY_SQL = LIVE_CTE + """
SELECT category, count(*) AS total_transactions,
       round(CAST(sum(CAST(amount AS DECIMAL(24,6))) AS DOUBLE) / count(*), 4) AS avg_amount
FROM live GROUP BY category ORDER BY total_transactions DESC, category
"""


def summary_by_category(tx: DataFrame) -> DataFrame:
    """Rows and exact mean (4 dp) per category, busiest first."""
    agg = tx.groupBy("category").agg(F.count(F.lit(1)).alias("total_transactions"), exact_sum(F.col("amount")).alias("_s"))
    return (
        agg.select("category", "total_transactions", exact_avg(F.col("_s"), F.col("total_transactions"), 4).alias("avg_amount"))
        .orderBy(F.desc("total_transactions"), F.asc("category"))
    )


def analytics_summary(tx: DataFrame) -> DataFrame:
    """Totals plus per-country and per-category breakdowns as one record, from one scan.

    One grouping-sets aggregation computes the grand total and both breakdowns; a final global
    aggregate over its (at most a few dozen) rows folds them into one record, which also yields
    the record for an empty table (count 0, null amounts, empty lists).
    """
    g = tx.groupingSets(
        [["country_code"], ["category"], []], "country_code", "category"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("amount")).alias("s"),
    )
    # grouping_id bits: country_code is the high bit, category the low bit, so the
    # per-country rows have gid 1, the per-category rows gid 2 and the grand total gid 3.
    country_items = F.struct(
        (-F.col("n")).alias("k"),
        F.col("country_code").alias("country_code"),
        F.col("n").alias("total_transactions"),
        F.round("s", 2).cast("double").alias("total_amount"),
    )
    category_items = F.struct(
        (-F.col("n")).alias("k"),
        F.col("category").alias("category"),
        F.col("n").alias("total_transactions"),
        exact_avg(F.col("s"), F.col("n"), 4).alias("avg_amount"),
    )
    folded = g.agg(
        F.max(F.when(F.col("gid") == 3, F.col("n"))).alias("n"),
        F.max(F.when(F.col("gid") == 3, F.col("s"))).alias("s"),
        F.sort_array(F.collect_list(F.when(F.col("gid") == 1, country_items))).alias("c"),
        F.sort_array(F.collect_list(F.when(F.col("gid") == 2, category_items))).alias("k"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return folded.select(
        n.alias("total_transactions"),
        F.round("s", 2).cast("double").alias("total_amount"),
        F.when(n > 0, exact_avg(F.col("s"), n, 4)).alias("avg_amount"),
        F.transform("c", lambda x: F.struct(x["country_code"].alias("country_code"), x["total_transactions"].alias("total_transactions"), x["total_amount"].alias("total_amount"))).alias("by_country"),
        F.transform("k", lambda x: F.struct(x["category"].alias("category"), x["total_transactions"].alias("total_transactions"), x["avg_amount"].alias("avg_amount"))).alias("by_category"),
    )


INGESTION_SUMMARY_SQL = LIVE_CTE + """
SELECT count(*) AS total_rows, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT merchant_id) AS unique_merchants, count(DISTINCT country_code) AS unique_countries,
       min("timestamp") AS earliest_ts, max("timestamp") AS latest_ts,
       CAST(round(sum(CAST(amount AS DECIMAL(24,6))), 2) AS DOUBLE) AS total_amount,
       round(CAST(sum(CAST(amount AS DECIMAL(24,6))) AS DOUBLE) / count(*), 4) AS avg_amount,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'failed') AS failed_count,
       count(*) FILTER (WHERE status = 'pending') AS pending_count
FROM live
"""


def ingestion_summary(tx: DataFrame) -> DataFrame:
    """One-row profile: counts, exact distinct entities, time range, amounts, status counts."""
    agg = tx.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.count_distinct("country_code").alias("unique_countries"),
        F.min("timestamp").alias("earliest_ts"),
        F.max("timestamp").alias("latest_ts"),
        exact_sum(F.col("amount")).alias("_s"),
        F.count_if(F.col("status") == "completed").alias("completed_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.count_if(F.col("status") == "pending").alias("pending_count"),
    )
    return agg.select(
        "total_rows",
        "unique_users",
        "unique_merchants",
        "unique_countries",
        "earliest_ts",
        "latest_ts",
        F.round("_s", 2).cast("double").alias("total_amount"),
        F.when(F.col("total_rows") > 0, exact_avg(F.col("_s"), F.col("total_rows"), 4)).alias("avg_amount"),
        "completed_count",
        "failed_count",
        "pending_count",
    )


TOP_MERCHANTS_SQL = LIVE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY s DESC, merchant_id) AS INTEGER) AS rank, merchant_id,
       CAST(round(s, 2) AS DOUBLE) AS total_amount, transaction_count
FROM (SELECT merchant_id, sum(CAST(amount AS DECIMAL(24,6))) AS s, count(*) AS transaction_count
      FROM live GROUP BY merchant_id)
ORDER BY s DESC, merchant_id LIMIT 10
"""


def top_merchants(tx: DataFrame, limit: int = 10, country: str | None = None) -> DataFrame:
    """Merchants by exact summed amount, optionally within one country; ``limit`` is 1-100."""
    if not isinstance(limit, int) or not 1 <= limit <= 100:
        raise ValueError(f"limit must be an integer from 1 to 100, got {limit!r}")
    code = (country or "").strip().upper()
    rows = tx.where(F.col("country_code") == code) if code else tx
    per_merchant = rows.groupBy("merchant_id").agg(exact_sum(F.col("amount")).alias("_s"), F.count(F.lit(1)).alias("transaction_count"))
    ranked = _ranked(per_merchant, [F.desc("_s"), F.asc("merchant_id")], limit)
    return ranked.select("rank", "merchant_id", F.round("_s", 2).cast("double").alias("total_amount"), "transaction_count")


TOP_MERCHANTS_PER_COUNTRY_SQL = LIVE_CTE + """
SELECT country_code, CAST(rk AS INTEGER) AS rank, merchant_id, CAST(round(s, 2) AS DOUBLE) AS total_amount, transaction_count
FROM (SELECT country_code, merchant_id, s, transaction_count,
             row_number() OVER (PARTITION BY country_code ORDER BY s DESC, merchant_id) AS rk
      FROM (SELECT country_code, merchant_id, sum(CAST(amount AS DECIMAL(24,6))) AS s, count(*) AS transaction_count
            FROM live GROUP BY country_code, merchant_id))
WHERE rk <= 10
"""


def top_merchants_per_country(tx: DataFrame, limit: int = 10) -> DataFrame:
    """Every country's top merchants in one pass: aggregate once, rank within each country."""
    per_pair = tx.groupBy("country_code", "merchant_id").agg(
        exact_sum(F.col("amount")).alias("_s"), F.count(F.lit(1)).alias("transaction_count")
    )
    w = Window.partitionBy("country_code").orderBy(F.desc("_s"), F.asc("merchant_id"))
    return (
        per_pair.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= limit)
        .select("country_code", "rank", "merchant_id", F.round("_s", 2).cast("double").alias("total_amount"), "transaction_count")
    )


MERCHANT_FAILURE_RATES_SQL = LIVE_CTE + """
SELECT merchant_id, country_code, count(*) AS transaction_count, count(*) FILTER (status = 'failed') AS failed_count,
       count(*) FILTER (status = 'failed') / count(*) AS failed_share
FROM live GROUP BY merchant_id, country_code
"""


def merchant_failure_rates(tx: DataFrame) -> DataFrame:
    """Failed rows and their share for every merchant and country that occur together."""
    counts = tx.groupBy("merchant_id", "country_code").agg(
        F.count("*").alias("transaction_count"), F.count_if(F.col("status") == "failed").alias("failed_count")
    )
    return counts.withColumn("failed_share", F.col("failed_count") / F.col("transaction_count"))


FAILED_PAYMENT_ANOMALIES_SQL = LIVE_CTE + """
SELECT user_id, count(*) AS failed_count, CAST(30 AS INTEGER) AS window_days, CAST(5 AS INTEGER) AS threshold
FROM live
WHERE status = 'failed' AND "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY
GROUP BY user_id HAVING count(*) > 5
ORDER BY failed_count DESC, user_id
"""

DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


def failed_payment_anomalies(
    tx: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, threshold: int = 5, window_days: int = 30
) -> DataFrame:
    """Users with strictly more than ``threshold`` failures since ``as_of - window_days``.

    The window has no upper bound: failures after ``as_of`` count too.
    """
    if not isinstance(threshold, int) or threshold < 0:
        raise ValueError(f"threshold must be a non-negative integer, got {threshold!r}")
    if not isinstance(window_days, int) or not 1 <= window_days <= 365:
        raise ValueError(f"window_days must be an integer from 1 to 365, got {window_days!r}")
    start = as_of - dt.timedelta(days=window_days)
    return (
        tx.where((F.col("status") == "failed") & (F.col("timestamp") >= ntz_literal(start)))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("failed_count"))
        .where(F.col("failed_count") > threshold)
        .select(
            "user_id",
            "failed_count",
            F.lit(window_days).cast("int").alias("window_days"),
            F.lit(threshold).cast("int").alias("threshold"),
        )
        .orderBy(F.desc("failed_count"), F.asc("user_id"))
    )
