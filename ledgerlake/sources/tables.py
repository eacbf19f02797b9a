"""Readers for the warehouse tables the jobs start from.

A warehouse folder holds one Parquet table per name (``<dir>/<name>.parquet``, a file or a
folder of files). Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schema import TXN_COLUMNS

# Hidden columns carrying a row's stored position: source file and row index within it.
ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported transaction history as stored (repeated rows and nulls included)."""
    return read_table(spark, tables_dir, "txn_history").select(*TXN_COLUMNS)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add the stored row order of a Parquet scan: (file path, row index within the file).

    Taken from the scan's file metadata, so it does not depend on how Spark splits or
    schedules the files.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(ORDER_FILE),
        F.col("_metadata.row_index").alias(ORDER_ROW),
    )


def read_history_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with its stored row order, for first-row-wins deduplication."""
    return with_stored_order(read_table(spark, tables_dir, "txn_history")).select(*TXN_COLUMNS, ORDER_FILE, ORDER_ROW)
