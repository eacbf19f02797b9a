"""Reports against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from ledgerlake.operators import analytics, users
from ledgerlake.plans import jobs
from tests.conftest import data_root

REFERENCE_SQL = {
    "count_by_country": analytics.COUNT_BY_COUNTRY_SQL,
    "amount_stats_by_category": analytics.AMOUNT_STATS_BY_CATEGORY_SQL,
    "top_users": analytics.TOP_USERS_SQL,
    "failed_by_hour": analytics.FAILED_BY_HOUR_SQL,
    "recent_high_value": analytics.RECENT_HIGH_VALUE_SQL,
    "top_category_per_country": analytics.TOP_CATEGORY_PER_COUNTRY_SQL,
    "users_with_failures": analytics.USERS_WITH_FAILURES_SQL,
    "daily_avg_by_category": analytics.DAILY_AVG_BY_CATEGORY_SQL,
    "busiest_user_profile": analytics.BUSIEST_USER_PROFILE_SQL,
    "select_columns": analytics.SELECT_COLUMNS_SQL,
    "summary_totals": analytics.SUMMARY_TOTALS_SQL,
    "summary_by_country": analytics.SUMMARY_BY_COUNTRY_SQL,
    "summary_by_category": analytics.SUMMARY_BY_CATEGORY_SQL,
    "ingestion_summary": analytics.INGESTION_SUMMARY_SQL,
    "top_merchants": analytics.TOP_MERCHANTS_SQL,
    "top_merchants_per_country": analytics.TOP_MERCHANTS_PER_COUNTRY_SQL,
    "failed_payment_anomalies": analytics.FAILED_PAYMENT_ANOMALIES_SQL,
    "latest_user_transactions": users.LATEST_USER_TRANSACTIONS_SQL,
    "user_transactions_between": users.USER_TRANSACTIONS_BETWEEN_SQL,
    "user_spend_since": users.USER_SPEND_SINCE_SQL,
    "active_users_in_country": users.ACTIVE_USERS_IN_COUNTRY_SQL,
    "admin_search": users.ADMIN_SEARCH_SQL,
    "user_transactions_page": users.USER_TRANSACTIONS_PAGE_SQL,
    "user_stats": users.USER_STATS_SQL,
    "user_failure_signals": users.USER_FAILURE_SIGNALS_SQL,
    "merchant_failure_rates": analytics.MERCHANT_FAILURE_RATES_SQL,
}
# Reports whose row order is part of the result.
ORDERED = {
    "count_by_country", "top_users", "failed_by_hour", "recent_high_value", "top_category_per_country",
    "daily_avg_by_category", "summary_by_country", "summary_by_category", "top_merchants",
    "failed_payment_anomalies", "active_users_in_country", "admin_search", "user_transactions_page",
}


def _norm(row):
    return tuple(("nan" if math.isnan(v) else round(v, 6)) if isinstance(v, float) else v for v in row)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW txn_history AS SELECT * FROM read_parquet('{folder}/txn_history.parquet')")
    return [_norm(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder):
    path = str(data_root() / folder)
    if not (data_root() / folder).exists():
        pytest.skip(f"no {folder} tables")
    got = [_norm(r) for r in getattr(jobs, name)(spark, path).collect()]
    want = _duck(path, REFERENCE_SQL[name])
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(map(repr, got)) == sorted(map(repr, want))
