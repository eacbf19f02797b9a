"""Latency statistics against a brute-force computation."""

from __future__ import annotations

import random

import numpy as np

from ledgerlake.operators.audit import latency_percentiles, latency_percentiles_approx, sla_rollup
from ledgerlake.plans import jobs

DDL = "run_id string, endpoint string, condition string, request_no int, latency_ms double"


def _samples(spark):
    # Made-up response times with a heavy tail, a few failed requests and an all-failed group.
    rng = random.Random(7)
    rows = []
    for run in ("r1", "r2", "r3"):
        for endpoint in ("/a", "/b"):
            for cond in ("cold", "warm"):
                for i in range(rng.choice([50, 100, 200])):
                    v = None if rng.random() < 0.02 else round(rng.lognormvariate(3 if cond == "cold" else 1, 0.8), 3)
                    rows.append((run, endpoint, cond, i + 1, v))
    rows += [("r4", "/a", "cold", 1, None), ("r4", "/a", "cold", 2, None)]
    return spark.createDataFrame(rows, DDL), rows


def test_exact_percentiles_match_numpy(spark):
    df, rows = _samples(spark)
    got = {(r["run_id"], r["endpoint"], r["condition"]): r for r in latency_percentiles(df).collect()}
    groups = {}
    for run, ep, cond, _, v in rows:
        groups.setdefault((run, ep, cond), []).append(v)
    for key, values in groups.items():
        vals = np.array([v for v in values if v is not None])
        r = got[key]
        assert r["n"] == len(vals)
        if len(vals) == 0:
            assert (r["p50"], r["p99"], r["avg"], r["min"], r["max"]) == (0, 0, 0, 0, 0)
            continue
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert abs(r[name] - round(float(np.percentile(vals, q * 100)), 2)) <= 0.01
        assert r["min"] == round(float(vals.min()), 2) and r["max"] == round(float(vals.max()), 2)


def test_approx_percentiles_rank_error(spark):
    df, rows = _samples(spark)
    got = {(r["endpoint"], r["condition"]): r for r in latency_percentiles_approx(df).collect()}
    groups = {}
    for _, ep, cond, _, v in rows:
        if v is not None:
            groups.setdefault((ep, cond), []).append(v)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[key][name]
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_sla_rollup(spark):
    stats = spark.createDataFrame(
        [("r1", "/a", "cold", 10, 1.0, 2.0, 400.0), ("r2", "/a", "cold", 10, 3.0, 4.0, 600.0), ("r1", "/a", "warm", 10, 1.0, 2.0, 5.0)],
        "run_id string, endpoint string, condition string, n bigint, p50 double, p95 double, p99 double",
    )
    got = {(r["endpoint"], r["condition"]): r for r in sla_rollup(stats).collect()}
    cold = got[("/a", "cold")]
    assert (cold["runs"], cold["mean_p50"], cold["min_p99"], cold["max_p99"], cold["pass_rate"], cold["verdict"]) == (2, 2.0, 400.0, 600.0, 0.5, "FAIL")
    assert got[("/a", "warm")]["verdict"] == "PASS"


def test_latency_jobs_on_sample_tables(spark, sf001):
    stats = jobs.latency_percentiles(spark, sf001)
    assert stats.where("n > 0 AND NOT (p50 <= p95 AND p95 <= p99 AND min <= p50 AND p99 <= max)").count() == 0
    assert jobs.sla_rollup(spark, sf001).count() == jobs.latency_percentiles_approx(spark, sf001).count()
