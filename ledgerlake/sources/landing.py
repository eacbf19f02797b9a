"""Files that land in a folder: uploaded CSV files and JSON batches, read whole with their arrival.

A file's place names its kind, the microsecond it arrived and its id:
``<folder>/kind=csv/arrived_us=1764583200000000/source_id=17/<any name>``. Each file is one record and
must fit a task's memory, as uploads and batches do. Spark passes over files of no bytes at all, so
whoever lands an upload without lines writes a line feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's source of whole files; the folders' names are read from the path, not as partitions.
FORMAT, OPTIONS = "binaryFile", {"recursiveFileLookup": "true"}
SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_PLACE = r"/kind=(csv|json)/arrived_us=([0-9]+)/source_id=([0-9]+)/[^/]+$"


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in the folder, see :func:`landed_files`."""
    return landed_files(spark.read.format(FORMAT).options(**OPTIONS).load(folder))


def landed_files(found: DataFrame) -> DataFrame:
    """``kind, source_id, arrived_at, text`` of files given by ``path`` and ``content``."""
    place = lambda i: F.regexp_extract("path", _PLACE, i)
    at = F.timestamp_add("MICROSECOND", place(2).try_cast("bigint"), F.lit("1970-01-01").cast("timestamp_ntz"))
    text = F.decode("content", "utf-8").alias("text")
    named = found.where(F.col("path").rlike(_PLACE))
    return named.select(place(1).alias("kind"), place(3).cast("bigint").alias("source_id"), at.alias("arrived_at"), text)


def uploads(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The CSV files as a list of files and their lines. Only a line feed ends a line."""
    files = landed.where("kind = 'csv'").withColumnsRenamed({"source_id": "file_id", "arrived_at": "received_at"})
    # What follows the last line feed is a line only if there is something.
    lines = F.posexplode(F.split(F.regexp_replace("text", r"\n\z", ""), "\n")).alias("at", "line")
    numbered = files.where("text <> ''").select("file_id", lines)
    return files.select("file_id", "received_at"), numbered.select("file_id", (F.col("at") + 1).alias("line_no"), "line")


def batches(landed: DataFrame) -> DataFrame:
    """The JSON files as batches."""
    return landed.where("kind = 'json'").select(F.col("source_id").alias("batch_id"), F.col("arrived_at").alias("sent_at"), F.col("text").alias("payload"))
