"""Data-quality audits, result comparison and latency statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.numbers import round_binary
from ledgerlake.schema import (
    AMOUNT_RANGE,
    CATEGORIES,
    COUNTRIES,
    MERCHANT_ID_RANGE,
    SLA_LIMITS_MS,
    STATUS_SHARE_TOLERANCE,
    STATUS_SHARES,
    STATUSES,
    USER_ID_RANGE,
)


def _all(cond: Column) -> Column:
    """True when ``cond`` holds on every row; a null counts as failing."""
    return F.coalesce(F.bool_and(F.coalesce(cond, F.lit(False))), F.lit(True))


def data_audit(tx: DataFrame, expected_rows: int | Column | None = None) -> DataFrame:
    """Audit a transactions table against its expected shape: one ``check, passed`` row each.

    Checks: row_count (rows = ``expected_rows``, default the number of distinct ids),
    unique_ids, user_id_range, merchant_id_range, amount_range, category_domain,
    country_domain, status_domain, and each status share within the tolerance of its target.
    One aggregation pass computes every check.
    """
    n = F.count(F.lit(1))
    distinct_ids = F.count_distinct("transaction_id")
    expected = distinct_ids if expected_rows is None else (expected_rows if isinstance(expected_rows, Column) else F.lit(expected_rows))
    checks = {
        "row_count": n == expected,
        "unique_ids": distinct_ids == F.count("transaction_id"),
        "user_id_range": _all(F.col("user_id").between(*USER_ID_RANGE)),
        "merchant_id_range": _all(F.col("merchant_id").between(*MERCHANT_ID_RANGE)),
        "amount_range": _all(F.col("amount").between(*AMOUNT_RANGE)),
        "category_domain": _all(F.col("category").isin(*CATEGORIES)),
        "country_domain": _all(F.col("country_code").isin(*COUNTRIES)),
        "status_domain": _all(F.col("status").isin(*STATUSES)),
    }
    for status in STATUSES:
        share = F.count_if(F.col("status") == status) / n
        checks[f"{status}_share"] = F.coalesce(F.abs(share - STATUS_SHARES[status]) <= STATUS_SHARE_TOLERANCE, F.lit(False))
    row = tx.agg(F.array(*[F.struct(F.lit(k).alias("check"), v.alias("passed")) for k, v in checks.items()]).alias("_c"))
    return row.select(F.inline("_c"))


def compare_tables(
    a: DataFrame, b: DataFrame, keys: Sequence[str], atol: float = 1e-6, rtol: float = 1e-5
) -> DataFrame:
    """Compare two computations of the same report, aligned by ``keys`` (null equals null).

    One row per column of ``a``: ``column_name, missing_in_b, missing_in_a, mismatches,
    max_abs_diff``. Floats are equal within ``atol + rtol * |b|`` or when both are NaN; other
    types compare exactly, nulls equal to nulls. A column absent from ``b`` has null
    mismatches. The comparison is one full outer join and one aggregation.
    """
    cols = a.columns
    left = a.select(*[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    right = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns], F.lit(True).alias("_in_b"))
    cond = None
    for k in keys:
        c = left[f"a_{k}"].eqNullSafe(right[f"b_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "full_outer")
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    floats = {f.name for f in a.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    stats = []
    for c in cols:
        if c not in b.columns:
            stats.append(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("bigint").alias("mismatches"), F.lit(None).cast("double").alias("max_abs_diff")))
            continue
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        if c in floats:
            close = (F.abs(x - y) <= F.lit(atol) + F.lit(rtol) * F.abs(y)) | (F.isnan(x) & F.isnan(y))
            equal = (x.isNull() & y.isNull()) | F.coalesce(close, F.lit(False))
            diff = F.max(F.when(both & ~F.isnan(x) & ~F.isnan(y), F.abs(x - y)))
        else:
            equal = x.eqNullSafe(y)
            diff = F.lit(None).cast("double")
        stats.append(F.struct(F.lit(c).alias("column_name"), F.count_if(both & ~equal).alias("mismatches"), diff.alias("max_abs_diff")))
    agg = joined.agg(
        F.count_if(F.col("_in_b").isNull()).alias("missing_in_b"),
        F.count_if(F.col("_in_a").isNull()).alias("missing_in_a"),
        F.array(*stats).alias("_s"),
    )
    return agg.select("missing_in_b", "missing_in_a", F.explode("_s").alias("_x")).select(
        F.col("_x.column_name").alias("column_name"),
        "missing_in_b",
        "missing_in_a",
        F.col("_x.mismatches").alias("mismatches"),
        F.col("_x.max_abs_diff").alias("max_abs_diff"),
    )


LATENCY_GROUP = ("run_id", "endpoint", "condition")


def latency_percentiles(samples: DataFrame, keys: Sequence[str] = LATENCY_GROUP, value: str = "latency_ms") -> DataFrame:
    """Per group: n, exact p50/p95/p99 (linear interpolation at (n-1)q), avg, min, max.

    Null samples are ignored; statistics are rounded to 2 decimals as Python rounds. A group
    without samples has n = 0 and zeros. Groups are one benchmark run's endpoint and
    condition, so the exact percentile's per-group buffer stays small.
    """
    agg = samples.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile(F.col(value), [0.5, 0.95, 0.99]).alias("_p"),
        F.avg(value).alias("avg"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )

    def stat(c: Column) -> Column:
        return F.coalesce(round_binary(c, 2), F.lit(0.0))

    return agg.select(
        *keys,
        "n",
        stat(F.col("_p")[0]).alias("p50"),
        stat(F.col("_p")[1]).alias("p95"),
        stat(F.col("_p")[2]).alias("p99"),
        stat(F.col("avg")).alias("avg"),
        stat(F.col("min")).alias("min"),
        stat(F.col("max")).alias("max"),
    )


def latency_percentiles_approx(
    samples: DataFrame, keys: Sequence[str] = ("endpoint", "condition"), value: str = "latency_ms", accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact n and approximate p50/p95/p99 (rank error about 1/accuracy of n).

    A mergeable quantile sketch per group, so arbitrarily large groups aggregate in bounded
    memory with map-side combining.
    """
    agg = samples.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value), [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return agg.select(*keys, "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))


def sla_rollup(stats: DataFrame, limits_ms: dict[str, float] | None = None) -> DataFrame:
    """Cross-run report per endpoint and condition: runs, mean p50, p99 mean/min/max, pass
    rate (p99 within the condition's limit) and PASS only when every run passes."""
    limits = limits_ms or SLA_LIMITS_MS
    pairs = []
    for k, v in limits.items():
        pairs += [F.lit(k), F.lit(float(v))]
    limit = F.create_map(*pairs)[F.col("condition")]
    passed = F.coalesce(F.col("p99") <= limit, F.lit(False))
    agg = stats.groupBy("endpoint", "condition").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("p50").alias("mean_p50"),
        F.avg("p99").alias("mean_p99"),
        F.min("p99").alias("min_p99"),
        F.max("p99").alias("max_p99"),
        F.count_if(passed).alias("_passed"),
    )
    return agg.select(
        "endpoint",
        "condition",
        "runs",
        "mean_p50",
        "mean_p99",
        "min_p99",
        "max_p99",
        (F.col("_passed") / F.col("runs")).alias("pass_rate"),
        F.when(F.col("_passed") == F.col("runs"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("verdict"),
    )


def run_totals(run_log: DataFrame) -> DataFrame:
    """Per ingestion run: files seen, accepted and refused, summed counters and wall time."""
    counters = ("rows_in_csv", "extracted", "parse_errors", "valid", "rejected", "inserted", "duplicates")
    return (
        run_log.groupBy("run_no")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if("accepted").alias("accepted_files"),
            F.count_if(~F.col("accepted")).alias("refused_files"),
            *[F.sum(c).alias(c) for c in counters],
            F.max("elapsed_s").alias("elapsed_s"),
        )
        .orderBy("run_no")
    )


def load_history(rows: DataFrame) -> DataFrame:
    """Rows and time range that each unit of each load added; ``rows`` carries load and unit."""
    return rows.groupBy("load_id", "unit_id").agg(
        F.count("*").alias("rows"), F.min("timestamp").alias("earliest_ts"), F.max("timestamp").alias("latest_ts")
    )
