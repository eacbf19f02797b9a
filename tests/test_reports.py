"""Reports against plain Python over a random table, and their edge cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlake.operators import analytics, audit, users
from ledgerlake.schema import CATEGORIES, COUNTRIES, STATUSES, TXN_SCHEMA
from tests.warehouse import ts, uid

NEW_YEAR = dt.datetime(2026, 1, 1)


def _random_rows():
    """A few users and merchants with many rows each; about a third of the payments fail."""
    rng = random.Random(20)
    rows = []
    for n in range(900):
        when = dt.datetime(2025, 10, 1) + dt.timedelta(seconds=rng.randrange(92 * 86_400))
        amount = round(rng.uniform(0.01, 300), rng.choice([0, 2, 4]))
        status = rng.choices(STATUSES, weights=[3 if s == "failed" else 4 for s in STATUSES])[0]
        rows.append((uid(n), when, rng.choice([3, 3, 3, 8, 15, 20]), rng.randint(1, 6), amount, rng.choice(CATEGORIES[:3]), rng.choice(COUNTRIES[:4]), status))
    return rows


ROWS = _random_rows()


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, TXN_SCHEMA)


def _cents(amounts):
    return float(sum(Decimal(repr(a)) for a in amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))


def _commonest(values):
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]


def test_summary_has_every_group_with_its_total(table):
    got = analytics.analytics_summary(table).first()
    assert (got["total_transactions"], got["total_amount"]) == (len(ROWS), _cents(r[4] for r in ROWS))
    for key, place in (("by_country", 6), ("by_category", 5)):
        assert [g["total_transactions"] for g in got[key]] == sorted(Counter(r[place] for r in ROWS).values(), reverse=True)


def test_user_stats(table):
    own = defaultdict(list)
    for r in ROWS:
        own[r[2]].append(r)
    want = {u: (_cents(r[4] for r in rs), len(rs), _commonest(r[5] for r in rs), _commonest(r[6] for r in rs)) for u, rs in own.items()}
    assert {r["user_id"]: tuple(r)[1:] for r in users.user_stats(table).collect()} == want
    assert users.user_stats(table, 8).count() == 1


def test_user_stats_ties_go_to_the_lowest(spark):
    rows = [(uid(i), ts("2025-05-05"), 1, 1, 1.0, c, k, "pending") for i, (c, k) in enumerate([("Travel", "PE"), ("Health", "UY"), ("Travel", "UY"), ("Health", "PE")])]
    got = users.user_stats(spark.createDataFrame(rows, TXN_SCHEMA)).first()
    assert (got["top_category"], got["top_country"]) == ("Health", "PE")


@pytest.mark.parametrize("days, threshold", [(30, 5), (7, 0), (92, 60)])
def test_users_with_many_recent_failures(table, days, threshold):
    counts = Counter(r[2] for r in ROWS if r[7] == "failed" and r[1] >= NEW_YEAR - dt.timedelta(days=days))
    want = sorted(((-n, u) for u, n in counts.items() if n > threshold))
    assert [(-r["failed_count"], r["user_id"]) for r in analytics.failed_payment_anomalies(table, NEW_YEAR, threshold, days).collect()] == want


@pytest.mark.parametrize("threshold, days", [(-1, 30), (5, 0), (5, 366), (2.5, 30)])
def test_anomaly_arguments_are_checked(table, threshold, days):
    with pytest.raises(ValueError):
        analytics.failed_payment_anomalies(table, NEW_YEAR, threshold, days)


def test_merchant_failure_rates(table):
    pairs = defaultdict(list)
    for r in ROWS:
        pairs[r[3], r[6]].append(r[7] == "failed")
    got = {(r[0], r[1]): tuple(r)[2:] for r in analytics.merchant_failure_rates(table).collect()}
    assert got == {k: (len(v), sum(v), sum(v) / len(v)) for k, v in pairs.items()}


def test_user_failure_signals(table):
    start, want = NEW_YEAR - dt.timedelta(days=30), {}
    for user in {r[2] for r in ROWS}:
        own = [r for r in ROWS if r[2] == user]
        recent, earlier = [r for r in own if r[1] >= start], [r for r in own if r[1] < start]
        failed = [r for r in recent if r[7] == "failed"]
        top = _commonest(r[3] for r in failed)
        burst = max(sum(a[1] <= b[1] <= a[1] + dt.timedelta(hours=24) for b in failed) for a in failed)
        normal = sum(r[7] == "failed" for r in earlier) / len(earlier)
        want[user] = (len(failed), len(failed) / len(recent), normal, top, sum(r[3] == top for r in failed) / len(failed), burst)
    assert {r["user_id"]: tuple(r)[1:] for r in users.user_failure_signals(table, NEW_YEAR).collect()} == want


def test_every_row_beside_its_group_average(table):
    groups = defaultdict(list)
    for r in ROWS:
        groups[r[6], r[5]].append(r[4])
    got = analytics.attach_group_average(table, table, ["country_code", "category"]).collect()
    assert len(got) == len(ROWS)
    for r in got:
        own = groups[r["country_code"], r["category"]]
        assert r["avg_amount"] == pytest.approx(sum(own) / len(own))


def test_pages_of_one_user(table):
    own = sorted((r for r in ROWS if r[2] == 15), key=lambda r: (-r[1].timestamp(), r[0]))
    page = users.user_transactions_page(table, 15, 2, 25)
    assert sorted(r["transaction_id"] for r in page.collect()) == sorted(r[0] for r in own[25:50])
    assert users.user_transactions_page(table, 15, 1000, 25).count() == users.user_transactions_page(table, 4, 1, 25).count() == 0
    for number, size in ((0, 20), (1, 0), (1, 101)):
        with pytest.raises(ValueError):
            users.user_transactions_page(table, 15, number, size)


def test_a_bare_end_date_includes_its_day(spark):
    rows = [(uid(i), ts(f"2025-07-0{i} 23:59:59"), 1, 1, 5.0, "Food", "CL", "completed") for i in (1, 2, 3)]
    page = users.user_transactions_page(spark.createDataFrame(rows, TXN_SCHEMA), 1, 1, 20, date_from="2025-07-02", date_to="2025-07-02")
    assert [r["transaction_id"] for r in page.collect()] == [uid(2)]


def test_lookups_by_id_list_and_table_agree(spark, table):
    ids = [uid(4), uid(700), uid(4), uid(4).upper().replace("0", "O"), "unknown"]
    by_table = users.lookup_transactions(table, spark.createDataFrame([(i,) for i in ids], "transaction_id string"))
    by_list = users.lookup_transactions(table, ids)
    one_by_one = [r for i in dict.fromkeys(ids) for r in users.lookup_transactions(table, i).collect()]
    assert sorted(by_list.collect()) == sorted(by_table.collect()) == sorted(one_by_one)
    assert [r["transaction_id"] for r in one_by_one] == [uid(4), uid(700)]
    assert users.lookup_transactions(table, []).count() == 0
    assert {r["user_id"]: r["exists"] for r in users.user_exists(table, [8, 9, 8]).collect()} == {8: True, 9: False}


def test_top_merchants(table):
    totals = defaultdict(list)
    for r in ROWS:
        if r[6] == COUNTRIES[1]:
            totals[r[3]].append(r[4])
    want = sorted(((-_cents(v), m) for m, v in totals.items()))[:4]
    got = analytics.top_merchants(table, limit=4, country=f" {COUNTRIES[1].lower()} ").collect()
    assert [(-r["total_amount"], r["merchant_id"]) for r in got] == want
    for limit in (0, 101):
        with pytest.raises(ValueError):
            analytics.top_merchants(table, limit=limit)


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], TXN_SCHEMA)
    s = analytics.analytics_summary(empty).first()
    assert (s["total_transactions"], s["total_amount"], s["avg_amount"], s["by_country"], s["by_category"]) == (0, None, None, [], [])
    assert tuple(analytics.summary_totals(empty).first())[:3] == (0, None, None)
    assert [(r["hour"], r["failed_count"]) for r in analytics.failed_by_hour(empty).collect()] == [(h, 0) for h in range(24)]
    assert users.user_stats(empty).count() == users.user_failure_signals(empty, NEW_YEAR).count() == 0


def test_audit_names_each_broken_expectation(spark):
    good = [(uid(i), ts("2025-02-02"), 1 + i, 1, 5.0, "Food", "MX", "failed" if i < 10 else "pending" if i < 15 else "completed") for i in range(100)]

    def broken(rows):
        return {r["check"] for r in audit.data_audit(spark.createDataFrame(rows, TXN_SCHEMA)).collect() if not r["passed"]}

    assert broken(good) == set()
    assert broken([*good, good[-1]]) == {"row_count", "unique_ids"}
    changes = {2: (50_001, "user_id_range"), 3: (0, "merchant_id_range"), 4: (5000.01, "amount_range"), 5: ("food", "category_domain"), 6: (None, "country_domain"), 7: ("Failed", "status_domain")}
    for place, (value, check) in changes.items():
        odd = list(good[-1])
        odd[place] = value
        assert broken([*good[:-1], tuple(odd)]) == {check}
    assert broken([(*r[:7], "completed") for r in good]) == {"completed_share", "failed_share", "pending_share"}


def test_comparison_counts_planted_differences(spark):
    schema = "k string, n bigint, x double"
    a = spark.createDataFrame([("a", 1, 1.0), ("b", 2, 2.0), ("c", None, float("nan")), (None, 4, 4.0), ("only a", 5, 5.0)], schema)
    b = spark.createDataFrame([("a", 1, 1.0 + 1e-7), ("b", 3, 2.5), ("c", None, float("nan")), (None, 4, None), ("only b", 5, 5.0), ("b2", 1, 1.0)], schema)
    got = {r["column_name"]: tuple(r)[1:] for r in audit.compare_tables(a, b, ["k"]).collect()}
    assert got == {"k": (1, 2, 0, None), "n": (1, 2, 1, None), "x": (1, 2, 2, 0.5)}
    without = {r["column_name"]: r["mismatches"] for r in audit.compare_tables(a, b.drop("n"), ["k"]).collect()}
    assert without == {"k": 0, "n": None, "x": 2}
