"""Spark session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from:
# - adaptive execution re-plans joins at runtime (broadcast only when a side is measured small),
#   coalesces small shuffle partitions and splits skewed ones;
# - the runtime Bloom filter pre-filters the large side of a join by the small side's keys;
# - UTC keeps every zone-aware conversion stable (the jobs use zone-less timestamps throughout);
# - the JVM does not compile generated methods over 8000 bytes of bytecode, so a fused stage
#   with such a method runs interpreted; at that size Spark falls back to per-operator code
#   instead (the row-checking stage of ingestion crosses it and runs ~25% faster this way).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake", conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
