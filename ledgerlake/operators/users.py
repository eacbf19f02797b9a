"""Per-user and per-id access patterns over the live table.

Point lookups are expressed as joins or filters so one job answers a whole list of ids or
every user at once; paging uses a bounded top-k (``orderBy().offset().limit()``), never a
full sort of the user's rows; "every user's newest n" ranks with a group limit that Spark
applies before the shuffle, so a user holding a large share of the rows does not overload
one task.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import exact_sum
from ledgerlake.functions.times import ntz_literal
from ledgerlake.operators.analytics import LIVE_CTE, trailing_window_start

_ROW_COLUMNS = ("transaction_id", "timestamp", "amount", "category", "status")
_DATE_ONLY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def lookup_transactions(tx: DataFrame, ids: DataFrame | Iterable[str] | str) -> DataFrame:
    """Stored rows for one id, a list of ids or a table of them (column ``transaction_id``); exact
    match, one row per stored id.

    A single id is an equality filter, which reaches the Parquet scan: loads are written sorted by
    id, so row-group statistics skip nearly all of the table. A list or a table is a semi join: an
    id listed twice still yields its row once, unknown ids yield nothing, and adaptive execution
    broadcasts the ids when they are measured small.
    """
    if isinstance(ids, str):
        return tx.where(F.col("transaction_id") == ids)
    if not isinstance(ids, DataFrame):
        ids = tx.sparkSession.createDataFrame([(i,) for i in ids], "transaction_id string")
    return tx.join(ids.select("transaction_id"), "transaction_id", "left_semi")


LATEST_USER_TRANSACTIONS_SQL = LIVE_CTE + """
SELECT user_id, CAST(rk AS INTEGER) AS rank, transaction_id, "timestamp", amount, category, status
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, transaction_id) AS rk FROM live)
WHERE rk <= 20
"""


def latest_user_transactions(tx: DataFrame, n: int = 20, user_id: int | None = None) -> DataFrame:
    """Each user's ``n`` newest rows, ranked 1..n (ties by transaction_id)."""
    rows = tx if user_id is None else tx.where(F.col("user_id") == user_id)
    w = Window.partitionBy("user_id").orderBy(F.desc("timestamp"), F.asc("transaction_id"))
    return (
        rows.select("user_id", *_ROW_COLUMNS, F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select("user_id", F.col("rank").cast("int").alias("rank"), *_ROW_COLUMNS)
    )


USER_TRANSACTIONS_BETWEEN_SQL = LIVE_CTE + """
SELECT transaction_id, "timestamp", amount, category, status FROM live
WHERE user_id = 31 AND "timestamp" BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 23:59:59'
"""


def user_transactions_between(tx: DataFrame, user_id: int, date_from, date_to) -> DataFrame:
    """A user's rows with ``date_from <= timestamp <= date_to`` (compared as timestamps)."""
    return tx.where(
        (F.col("user_id") == user_id) & F.col("timestamp").between(ntz_literal(date_from), ntz_literal(date_to))
    ).select(*_ROW_COLUMNS)


USER_SPEND_SINCE_SQL = LIVE_CTE + """
SELECT user_id, sum(amount) AS total_amount, count(*) AS tx_count FROM live
WHERE "timestamp" >= (SELECT max("timestamp") FROM live) - INTERVAL 30 DAY
GROUP BY user_id
"""


def user_spend_since(tx: DataFrame, since=None, user_id: int | None = None) -> DataFrame:
    """Per-user summed amount and row count for ``timestamp >= since``.

    ``since`` defaults to the table's newest timestamp minus 30 days. Users without counted
    rows give no row.
    """
    start = trailing_window_start(tx, 30) if since is None else ntz_literal(since)
    rows = tx.where(F.col("timestamp") >= start)
    if user_id is not None:
        rows = rows.where(F.col("user_id") == user_id)
    return rows.groupBy("user_id").agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("tx_count"))


ACTIVE_USERS_IN_COUNTRY_SQL = LIVE_CTE + """
SELECT user_id, count(*) AS tx_count FROM live WHERE country_code = 'MX'
GROUP BY user_id HAVING count(*) > 2 ORDER BY tx_count DESC, user_id
"""


def active_users_in_country(tx: DataFrame, country: str = "MX", min_tx: int = 2) -> DataFrame:
    """Users with strictly more than ``min_tx`` rows in ``country``, most active first."""
    return (
        tx.where(F.col("country_code") == country)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("tx_count"))
        .where(F.col("tx_count") > min_tx)
        .orderBy(F.desc("tx_count"), F.asc("user_id"))
    )


# Rows that a task may hold to find a page; a page further down is looked for in ranges first.
HELD_ROWS = 10_000


def _newest_first() -> list[Column]:
    """Newest first, and by id among equal times."""
    return [F.desc("timestamp"), F.asc("transaction_id")]


def _page(rows: DataFrame, page: int, page_size: int) -> DataFrame:
    """Positions ``(page-1)*size+1 .. page*size`` of ``rows``, newest first, with ``position``.

    Planned as one bounded top-k; the numbering window then runs over at most ``page_size`` rows.
    """
    skip = (page - 1) * page_size
    rows, before = _range_of_page(rows, skip, page_size)
    window = rows.orderBy(*_newest_first()).offset(skip - before).limit(page_size)
    return window.select((F.row_number().over(Window.orderBy(*_newest_first())) + F.lit(skip)).cast("int").alias("position"), "*")


def _range_of_page(rows: DataFrame, skip: int, size: int) -> tuple[DataFrame, int]:
    """The rows of a range that holds the page, and how many come before that range.

    A top-k keeps all rows up to the end of the page in each task. For a page far down, rows are
    counted by day instead, then by second in the days that the page touches, then by time and the
    first letters of the id, until few enough rows lie before the page. Each count has as many rows as
    there are ranges, and later ones read only the range that the last one found.
    """
    age = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.lit("9999-12-31").cast("timestamp_ntz"))
    ranges = [F.struct(F.floor(age / unit)) for unit in (86_400_000_000, 1_000_000)]
    ranges += [F.struct(age, F.substring("transaction_id", 1, letters)) for letters in (4, 8)]
    before = 0
    for key in ranges:
        if skip - before + size <= HELD_ROWS:
            break
        counts = rows.groupBy(key.alias("key")).agg(F.count("*").alias("n"))
        ends = counts.withColumn("end", F.sum("n").over(Window.orderBy("key")) + F.lit(before))
        touched = ends.where((F.col("end") > skip) & (F.col("end") - F.col("n") < skip + size))
        first, last, start = touched.agg(F.min("key"), F.max("key"), F.min(F.col("end") - F.col("n"))).first()
        if first is None:
            return rows.limit(0), skip
        bounds = [F.struct(*map(F.lit, bound)) for bound in (first, last)]
        rows, before = rows.where(key.between(*bounds)), start
    return rows, before


ADMIN_SEARCH_SQL = LIVE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, transaction_id) AS INTEGER) AS position,
       substr(transaction_id, 1, 12) || '...' AS short_id, transaction_id, "timestamp", user_id, amount, status, country_code
FROM live
WHERE status = 'failed' AND country_code = 'MX'
  AND (contains(lower(transaction_id), '31') OR contains(CAST(user_id AS VARCHAR), '31'))
  AND (contains(lower(transaction_id), '4a') OR contains(CAST(user_id AS VARCHAR), '4a'))
ORDER BY "timestamp" DESC, transaction_id LIMIT 50
"""


def admin_search(
    tx: DataFrame,
    text: str | None = None,
    status: str | None = None,
    country: str | None = None,
    page: int = 1,
    page_size: int = 50,
) -> DataFrame:
    """Back-office search: exact status/country filters; every term of ``text`` must occur,
    case-insensitively, in the id or in the user id as text. Newest first, one page."""
    if page < 1:
        raise ValueError(f"page must be >= 1, got {page!r}")
    rows = tx
    if status is not None:
        rows = rows.where(F.col("status") == status)
    if country is not None:
        rows = rows.where(F.col("country_code") == country)
    for term in (text or "").split():
        t = F.lit(term.lower())
        rows = rows.where(F.contains(F.lower("transaction_id"), t) | F.contains(F.col("user_id").cast("string"), t))
    paged = _page(rows.select("transaction_id", "timestamp", "user_id", "amount", "status", "country_code"), page, page_size)
    return paged.select(
        "position",
        F.concat(F.substring("transaction_id", 1, 12), F.lit("...")).alias("short_id"),
        "transaction_id",
        "timestamp",
        "user_id",
        "amount",
        "status",
        "country_code",
    )


USER_TRANSACTIONS_PAGE_SQL = LIVE_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, transaction_id) AS INTEGER) AS position,
         transaction_id, "timestamp", amount, category, status, merchant_id
  FROM live
  WHERE user_id = 31 AND "timestamp" >= TIMESTAMP '2025-06-01 00:00:00' AND "timestamp" < TIMESTAMP '2025-07-01 00:00:00')
WHERE position BETWEEN 21 AND 40
"""


def _bound(value, upper: bool):
    """A page bound: a bare date starts at midnight, or covers its whole day as an upper bound."""
    if value is None:
        return None, None
    if isinstance(value, dt.datetime):
        return ntz_literal(value), "<="
    if isinstance(value, dt.date) or (isinstance(value, str) and _DATE_ONLY.match(value.strip())):
        day = value if isinstance(value, dt.date) else dt.date.fromisoformat(value.strip())
        if upper:
            return ntz_literal(day + dt.timedelta(days=1)), "<"
        return ntz_literal(day), ">="
    return ntz_literal(value), "<=" if upper else ">="


def user_transactions_page(
    tx: DataFrame, user_id: int, page: int = 1, page_size: int = 20, date_from=None, date_to=None
) -> DataFrame:
    """One page of a user's rows, newest first, with their position in the full order.

    A page past the end, or an unknown user, is empty. Invalid page arguments raise ValueError.
    """
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(page_size, int) or not 1 <= page_size <= 100:
        raise ValueError(f"page_size must be an integer from 1 to 100, got {page_size!r}")
    rows = tx.where(F.col("user_id") == user_id)
    lo, _ = _bound(date_from, upper=False)
    hi, op = _bound(date_to, upper=True)
    if lo is not None:
        rows = rows.where(F.col("timestamp") >= lo)
    if hi is not None:
        rows = rows.where(F.col("timestamp") < hi if op == "<" else F.col("timestamp") <= hi)
    paged = _page(rows.select(*_ROW_COLUMNS, "merchant_id"), page, page_size)
    return paged.select("position", *_ROW_COLUMNS, "merchant_id")


USER_STATS_SQL = LIVE_CTE + """
SELECT u.user_id, u.total_amount, u.transaction_count, c.category AS top_category, k.country_code AS top_country
FROM (SELECT user_id, CAST(round(sum(CAST(amount AS DECIMAL(24,6))), 2) AS DOUBLE) AS total_amount, count(*) AS transaction_count
      FROM live GROUP BY user_id) u
JOIN (SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) AS r
      FROM live GROUP BY user_id, category) c ON c.user_id = u.user_id AND c.r = 1
JOIN (SELECT user_id, country_code, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country_code) AS r
      FROM live GROUP BY user_id, country_code) k ON k.user_id = u.user_id AND k.r = 1
"""


def user_stats(tx: DataFrame, user_id: int | None = None) -> DataFrame:
    """Per-user total (2 dp), row count and most frequent category and country (ties lowest).

    Rows are counted per user, category and country first, a plain hash aggregation that leaves a
    bounded number of rows for each user however many transactions there are.
    """
    rows = tx if user_id is None else tx.where(F.col("user_id") == user_id)
    cells = rows.groupBy("user_id", "category", "country_code").agg(exact_sum(F.col("amount")).alias("amount"), F.count("*").alias("n"))

    def most_frequent(column: str) -> DataFrame:
        counts = cells.groupBy("user_id", column).agg(F.sum("n").alias("n"))
        best = Window.partitionBy("user_id").orderBy(F.desc("n"), column)
        return counts.withColumn("_place", F.row_number().over(best)).where("_place = 1").select("user_id", F.col(column).alias(f"top_{column}"))

    totals = cells.groupBy("user_id").agg(F.when(F.count("amount") == F.count("*"), F.try_sum("amount")).alias("amount"), F.sum("n").alias("n"))
    joined = totals.join(most_frequent("category"), "user_id").join(most_frequent("country_code"), "user_id")
    return joined.select(
        "user_id",
        F.round("amount", 2).cast("double").alias("total_amount"),
        F.col("n").alias("transaction_count"),
        "top_category",
        F.col("top_country_code").alias("top_country"),
    )


USER_FAILURE_SIGNALS_SQL = LIVE_CTE + """,
rows AS (SELECT *, "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY AS recent, status = 'failed' AS failed FROM live),
failures AS (SELECT user_id, merchant_id, "timestamp" AS ts FROM rows WHERE recent AND failed),
per_user AS (
  SELECT user_id, count(*) FILTER (recent AND failed) AS recent_failed, count(*) FILTER (recent) AS recent_rows,
         count(*) FILTER (NOT recent AND failed) AS earlier_failed, count(*) FILTER (NOT recent) AS earlier_rows
  FROM rows GROUP BY user_id HAVING count(*) FILTER (recent AND failed) > 0),
merchants AS (
  SELECT user_id, merchant_id, count(*) AS n, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, merchant_id) AS r
  FROM failures GROUP BY user_id, merchant_id),
bursts AS (
  SELECT user_id, max(n) AS max_burst
  FROM (SELECT a.user_id, a.ts, (SELECT count(*) FROM failures b WHERE b.user_id = a.user_id AND b.ts BETWEEN a.ts AND a.ts + INTERVAL 24 HOUR) AS n
        FROM failures a) GROUP BY user_id)
SELECT user_id, recent_failed, recent_failed / recent_rows AS recent_rate,
       CASE WHEN earlier_rows > 0 THEN earlier_failed / earlier_rows END AS normal_rate,
       merchant_id AS top_merchant_id, n / recent_failed AS top_merchant_share, max_burst
FROM per_user JOIN merchants USING (user_id) JOIN bursts USING (user_id) WHERE r = 1
"""


def user_failure_signals(tx: DataFrame, as_of: dt.datetime, window_days: int = 30, burst_hours: int = 24) -> DataFrame:
    """Signs of fraud for every user with a failed payment since ``as_of - window_days``.

    The share of failures since then and before, the merchant with most of the recent failures and
    its share of them, and the largest number of recent failures within ``burst_hours``.
    """
    start = ntz_literal(as_of - dt.timedelta(days=window_days))
    recent, failed = F.col("timestamp") >= start, F.col("status") == "failed"
    counts = tx.groupBy("user_id").agg(
        F.count_if(recent & failed).alias("recent_failed"),
        F.count_if(recent).alias("recent_rows"),
        F.count_if(~recent & failed).alias("earlier_failed"),
        F.count_if(~recent).alias("earlier_rows"),
    )
    failures = tx.where(recent & failed).select("user_id", "merchant_id", F.timestamp_diff("MICROSECOND", start, F.col("timestamp")).alias("at"))
    merchants = failures.groupBy("user_id", "merchant_id").agg(F.count("*").alias("n"))
    most = merchants.groupBy("user_id").agg(F.max(F.struct("n", (-F.col("merchant_id")).alias("merchant"))).alias("most")).select("user_id", "most.n", (-F.col("most.merchant")).alias("top_merchant_id"))
    # A burst lies in the period it starts in or the next one, so a failure is listed in its own
    # period and, as a possible follower only, in the one before. That bounds what one task sorts
    # of a user by the period, not by the user's history.
    length = burst_hours * 3_600_000_000
    period = F.floor(F.col("at") / length)
    listed = failures.select("user_id", "at", F.explode(F.array(period, period - 1)).alias("period"))
    following = Window.partitionBy("user_id", "period").orderBy("at").rangeBetween(0, length)
    bursts = listed.withColumn("n", F.count("*").over(following)).where(F.col("period") == period)
    bursts = bursts.groupBy("user_id").agg(F.max("n").alias("max_burst"))
    return (
        counts.where("recent_failed > 0")
        .join(most, "user_id")
        .join(bursts, "user_id")
        .select(
            "user_id",
            "recent_failed",
            (F.col("recent_failed") / F.col("recent_rows")).alias("recent_rate"),
            F.try_divide("earlier_failed", "earlier_rows").alias("normal_rate"),
            "top_merchant_id",
            (F.col("n") / F.col("recent_failed")).alias("top_merchant_share"),
            "max_burst",
        )
    )


def user_exists(tx: DataFrame, user_ids: Iterable[int] | DataFrame) -> DataFrame:
    """For each distinct listed user id, whether it has at least one row."""
    spark: SparkSession = tx.sparkSession
    if isinstance(user_ids, DataFrame):
        wanted = user_ids.select(F.col("user_id").cast("int").alias("user_id")).distinct()
    else:
        schema = T.StructType([T.StructField("user_id", T.IntegerType())])
        wanted = spark.createDataFrame([(int(u),) for u in dict.fromkeys(user_ids)], schema)
    present = tx.select("user_id").join(wanted, "user_id", "left_semi").distinct().withColumn("_hit", F.lit(True))
    return wanted.join(present, "user_id", "left").select("user_id", F.coalesce("_hit", F.lit(False)).alias("exists"))
