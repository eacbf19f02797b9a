"""CSV, JSON Lines and Parquet sinks and sources for transaction tables.

Writers lay values out so other tools read them without hints: CSV timestamps as
``YYYY-MM-DD HH:MM:SS`` (plus ``.ffffff`` only when there is a fraction), JSON timestamps as
ISO-8601 text, nulls written explicitly. Readers always take an explicit schema, never infer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import storage
from ledgerlake.schema import TXN_COLUMNS, TXN_SCHEMA

CSV_READ_TS = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
JSON_READ_TS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
PARQUET_CODECS = {"parquet": "none", "parquet_snappy": "snappy", "parquet_gzip": "gzip"}
FORMATS = ("csv", "jsonl", *PARQUET_CODECS)


def timestamp_text(c: Column, sep: str) -> Column:
    """``YYYY-MM-DD<sep>HH:MM:SS``, followed by ``.ffffff`` only when the fraction is non-zero."""
    base = F.date_format(c, f"yyyy-MM-dd'{sep}'HH:mm:ss")
    fraction = F.date_format(c, "SSSSSS")
    return F.when(fraction != F.lit("000000"), F.concat(base, F.lit("."), fraction)).otherwise(base)


def double_text(c: Column) -> Column:
    """Shortest decimal text of a double that reads back to the same value, always with a
    point and never in exponent form (5000.0, 0.0001, 10000000.0)."""
    text = c.cast("string")
    # Move the point of a text like -1.25E-7 by its exponent, filling up with zeros.
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i)
    digits, exponent = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3))), part(4).try_cast("int")
    fraction = F.substr(digits, exponent + 2)
    large = F.concat(F.rpad(digits, exponent + 1, F.lit("0")), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    moved = F.concat(part(1), F.when(exponent < 0, small).otherwise(large))
    return F.when(text.contains("E"), moved).otherwise(text)


def _as_csv_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(timestamp_text(c, " ").alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(double_text(c).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Comma-separated with a header; fields quoted only when they hold a comma, quote or line
    break (quotes doubled); nulls as empty fields; white space kept."""
    (
        _as_csv_text(df)
        .write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        # A reader that allows line breaks in fields takes each file in one task.
        .option("maxRecordsPerFile", 1_000_000)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType = TXN_SCHEMA, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header and an explicit schema; an empty field is null.

    ``multi_line`` allows quoted line breaks inside fields but reads each file in one task, so
    use it for folders of many part files, not for one very large export.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", "true" if multi_line else "false")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", CSV_READ_TS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_jsonl(df: DataFrame, path: str, mode: str = "error") -> None:
    """One JSON object per line, every key present (null as JSON null), ISO timestamps."""
    cols = [
        timestamp_text(F.col(f.name), "T").alias(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType = TXN_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("timestampNTZFormat", JSON_READ_TS).json(path)


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", mode: str = "error") -> None:
    """Parquet with codec ``none``, ``snappy`` or ``gzip``."""
    df.write.mode(mode).option("compression", codec).parquet(path)


def write_format(df: DataFrame, fmt: str, path: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    elif fmt == "jsonl":
        write_jsonl(df, path)
    else:
        write_parquet(df, path, PARQUET_CODECS[fmt])


def read_format(spark: SparkSession, fmt: str, path: str, schema: T.StructType = TXN_SCHEMA) -> DataFrame:
    """Read back a folder written by ``write_format`` (one part file per write task)."""
    if fmt == "csv":
        return read_csv(spark, path, schema, multi_line=True)
    if fmt == "jsonl":
        return read_jsonl(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def fingerprint(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Order-free multiset fingerprint: row count and two independent 64-bit hash sums.

    Each row is hashed over every value and its null flag, so equal multisets always agree and
    different ones collide only with negligible probability. One pass, no shuffle.
    """
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    h1 = F.xxhash64(F.lit("a"), *parts)
    h2 = F.xxhash64(F.lit("b"), *parts)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h1.cast("decimal(20,0)")).alias("h1"),
        F.sum(h2.cast("decimal(20,0)")).alias("h2"),
    )


def format_round_trip(spark: SparkSession, tx: DataFrame, root: str, formats: Sequence[str] = FORMATS) -> DataFrame:
    """Write ``tx`` in each format under ``root/<format>``, read each back with the typed
    schema and report ``format, rows_written, rows_read, values_equal, two_column_rows, bytes``.
    """
    cols = list(TXN_COLUMNS)
    source = fingerprint(tx, cols).first()
    rows = []
    for fmt in formats:
        path = f"{root}/{fmt}"
        write_format(tx.select(*cols), fmt, path)
        back = read_format(spark, fmt, path)
        fp = fingerprint(back, cols).first()
        two = read_format(spark, fmt, path).select("amount", "category").count()
        equal = fp["rows"] == source["rows"] and fp["h1"] == source["h1"] and fp["h2"] == source["h2"]
        rows.append((fmt, int(source["rows"]), int(fp["rows"]), bool(equal), int(two), storage.data_bytes(spark, path)))
    schema = "format string, rows_written bigint, rows_read bigint, values_equal boolean, two_column_rows bigint, bytes bigint"
    return spark.createDataFrame(rows, schema)


def csv_data_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The data lines of a CSV export (every file's header line removed)."""
    return spark.read.text(path).where(F.col("value") != header).select(F.col("value").alias("line"))


def parse_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """A JSON Lines export read back: the eight typed columns plus ``null_keys`` (keys whose
    value is JSON null in that line)."""
    lines = spark.read.text(path)
    text_schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == "timestamp" else f.dataType) for f in TXN_SCHEMA.fields])
    doc = F.parse_json("value")
    nulls = sum((F.coalesce(F.is_variant_null(F.try_variant_get(doc, f"$.{c}", "variant")), F.lit(False)).cast("int") for c in TXN_COLUMNS), F.lit(0))
    parsed = lines.select(F.from_json("value", text_schema).alias("r"), nulls.cast("int").alias("null_keys"))
    return parsed.select(
        *[
            F.to_timestamp_ntz(F.col("r.timestamp"), F.lit(JSON_READ_TS)).alias("timestamp") if c == "timestamp" else F.col(f"r.{c}").alias(c)
            for c in TXN_COLUMNS
        ],
        "null_keys",
    )
