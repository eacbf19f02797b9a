"""Continuous ingestion of the CSV and JSON files that land in a folder.

The stream's checkpoint records which files each micro-batch owns. A micro-batch is one ingestion
run, named after the stream's own id and the epoch, so one that failed part-way is replayed without
losing or repeating a file or a row (see :func:`ledgerlake.plans.ingest.ingest_landed`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.ingest import ingest_landed
from ledgerlake.sources import landing
from ledgerlake.streaming.uploads import run_name


def _lister(spark: SparkSession) -> SparkSession:
    """A session that lists many folders in a task. Spark would start a task for each, and every file has
    a folder of its own."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return session


def start_landing_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    outputs: str,
    reports: str,
    checkpoint: str,
    before_publish: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Ingest every file that has landed and not been ingested, then stop; reports go to ``reports``
    with a folder for each micro-batch, side outputs under ``outputs``."""

    def run_batch(found: DataFrame, epoch: int) -> None:
        name = run_name(spark, checkpoint, epoch)
        report = ingest_landed(spark, landing.landed_files(found), table, outputs, int(epoch), name, before_publish)
        report.write.mode("overwrite").parquet(f"{reports}/epoch={epoch}")

    files = _lister(spark).readStream.format(landing.FORMAT).schema(landing.SCHEMA).options(**landing.OPTIONS).load(folder)
    return files.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
