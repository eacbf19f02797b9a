"""Uploaded CSV files, read from their stored text (one row per line).

``upload_files(file_id, file_name, received_at, source)`` lists the files and
``upload_lines(file_id, line_no, line)`` holds their text; line 1 is the header. Files are
checked for structure whole, then data lines are parsed as CSV records and bound to columns by
the file's own header. All parsing is column expressions, so it runs vectorised in the JVM
and scales with the number of lines, not the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import csv_fields, csv_raw_fields, is_blank, strip_ws, unquote
from ledgerlake.schema import TXN_COLUMNS


def _required() -> F.Column:
    return F.array(*[F.lit(c) for c in TXN_COLUMNS])


def file_structure(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file: ``file_id, received_at, accepted, refusal, data_rows, header``.

    Refusals, checked in order: ``empty_file`` (no lines, or only blank ones),
    ``missing_columns`` (the stripped header names lack a transaction column) and
    ``no_data_rows`` (no non-empty line after the header). ``header`` holds the stripped names. The per-file aggregation combines
    map-side, so one very large file costs one row per task.
    """
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(~is_blank(F.col("line"))).alias("_nonblank"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("_data_rows"),
    )
    # Line 1 is unique per file, so the header comes straight from a filtered scan.
    header_lines = lines.where(F.col("line_no") == 1).select("file_id", F.col("line").alias("_header_line"))
    header = F.transform(csv_fields(F.coalesce(F.col("_header_line"), F.lit(""))), strip_ws)
    empty = F.coalesce(F.col("_lines"), F.lit(0)).eqNullSafe(0) | (F.col("_nonblank") == 0)
    refusal = (
        F.when(empty, F.lit("empty_file"))
        .when(F.size(F.array_except(_required(), F.col("header"))) > 0, F.lit("missing_columns"))
        .when(F.col("_data_rows") == 0, F.lit("no_data_rows"))
    )
    return (
        files.select("file_id", "received_at")
        .join(per_file, "file_id", "left")
        .join(header_lines, "file_id", "left")
        .withColumn("header", header)
        .withColumn("refusal", refusal)
        .select(
            "file_id",
            "received_at",
            F.col("refusal").isNull().alias("accepted"),
            "refusal",
            F.when(empty, F.lit(0)).otherwise(F.col("_data_rows")).cast("bigint").alias("data_rows"),
            "header",
        )
    )


def raw_rows(structure: DataFrame, lines: DataFrame) -> DataFrame:
    """Data rows of accepted files as untyped text, bound to columns by header name.

    Columns: ``file_id, line_no, received_at, shape`` and the eight transaction names.
    A record shorter than the header gives null for the missing names (shape ``short``); extra
    fields are dropped (``long``). An empty field is the empty string.

    The header side has one row per accepted file; adaptive execution broadcasts it when it is
    measured small and otherwise sort-merge joins, splitting a very large file's partition.
    """
    headers = structure.where("accepted").select("file_id", "received_at", "header")
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select("file_id", "line_no", "line")
    # Fields are unquoted one by one after binding, which keeps the projection free of
    # interpreted higher-order functions.
    joined = data.join(headers, "file_id").withColumn("_fields", csv_raw_fields(F.col("line")))
    n_fields, n_names = F.size("_fields"), F.size("header")
    shape = F.when(n_fields < n_names, F.lit("short")).when(n_fields > n_names, F.lit("long")).otherwise(F.lit("full"))

    def bound(name: str):
        pos = F.array_position(F.col("header"), F.lit(name))
        return unquote(F.when((pos > 0) & (pos <= n_fields), F.try_element_at(F.col("_fields"), pos.cast("int")))).alias(name)

    return joined.select("file_id", "line_no", "received_at", shape.alias("shape"), *[bound(c) for c in TXN_COLUMNS])
