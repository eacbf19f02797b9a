"""Continuous ingestion of uploaded CSV files with Structured Streaming.

Arrivals are file records (``file_id, file_name, received_at, source``) landing as Parquet
files in an arrivals folder; the file text is looked up in the lines table by ``file_id``.
Each micro-batch runs the batch ingest over the files it brings, against the live table left
by earlier micro-batches, and writes its report under ``epoch=<id>``.

Exactly once: the stream's checkpoint records which arrival files each micro-batch owns, so a
restart resumes after the last committed batch. A micro-batch that failed part-way is replayed
with the same epoch id. Its load is named after the stream's own id, which the checkpoint keeps,
and the epoch, so the replay recognises it, recomputes the same decisions, publishes the load if it
is missing and overwrites its own report, quarantine and run-log partitions. No row is lost or
stored twice, every file is reported exactly once, and another stream never meets these names.

Ids are unique for all time and late rows are legal, so no watermark is used: the state that
deduplicates is the live table itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.ingest import IngestOutputs, ingest_uploads

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)


def run_name(spark: SparkSession, checkpoint_dir: str, epoch_id: int) -> str:
    """Name of a micro-batch's run: the stream's id, which its checkpoint keeps, and the epoch."""
    stream = spark.read.schema("id string").json(f"{checkpoint_dir}/metadata").first()["id"]
    return f"stream-{stream}-{epoch_id}"


def start_upload_stream(
    spark: SparkSession,
    arrivals_dir: str,
    lines: DataFrame,
    table: str,
    outputs: IngestOutputs,
    reports_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    before_publish: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every landed file is done."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrivals = reader.parquet(arrivals_dir)

    def run_batch(batch: DataFrame, epoch_id: int) -> None:
        name = run_name(spark, checkpoint_dir, epoch_id)
        report = ingest_uploads(spark, batch, lines, table, outputs, int(epoch_id), run_name=name, before_publish=before_publish)
        report.write.mode("overwrite").parquet(f"{reports_dir}/epoch={epoch_id}")

    writer = arrivals.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Every micro-batch's per-file report."""
    return spark.read.parquet(reports_dir).drop("epoch")
