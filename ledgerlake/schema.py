"""Schemas, value domains and validation profiles of the transactions data model.

One flat fact table, ``transactions``, keyed by ``transaction_id``. Users and merchants
exist only as ids. Spark has no primary keys, so uniqueness and non-null columns are
enforced by the loaders, not by the storage.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight transaction columns, in schema order. Null checks name the first null in this order.
TXN_COLUMNS = (
    "transaction_id",
    "timestamp",
    "user_id",
    "merchant_id",
    "amount",
    "category",
    "country_code",
    "status",
)

TXN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# All eight columns as untyped text: the shape of an uploaded CSV row before extraction.
RAW_TXN_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TXN_COLUMNS])

# Merchant categories, case-sensitive.
CATEGORIES = (
    "Food",
    "Travel",
    "Electronics",
    "Health",
    "Entertainment",
    "Retail",
    "Transport",
    "Education",
    "Services",
    "Other",
)

# Country codes served by the processor.
COUNTRIES = ("MX", "CO", "BR", "AR", "CL", "PE", "EC", "VE", "BO", "PY", "UY", "CR", "GT", "PA", "DO")

# Payment outcomes.
STATUSES = ("completed", "failed", "pending")

# Expected status mix of a healthy export, and how far a share may drift.
STATUS_SHARES = {"completed": 0.85, "failed": 0.10, "pending": 0.05}
STATUS_SHARE_TOLERANCE = 0.03

USER_ID_RANGE = (1, 50_000)
MERCHANT_ID_RANGE = (1, 10_000)
AMOUNT_RANGE = (0.01, 5_000.0)

# Rejection types of the batch ETL rule chain, in the order the rules run.
REJECTION_TYPES = (
    "null_field",
    "invalid_transaction_id",
    "amount_out_of_range",
    "invalid_category",
    "invalid_country",
    "future_timestamp",
)

# Lower- or upper-case UUID version 4: third group starts with 4, fourth with 8, 9, a or b.
UUID4_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}\z"

# Rule profiles of the all-or-nothing batch-insert services.
STRICT_PROFILES = {
    "api": {"id_min_len": 10, "id_max_len": None, "amount_min": 0.0, "amount_min_inclusive": False},
    "backoffice": {"id_min_len": 10, "id_max_len": 36, "amount_min": 0.01, "amount_min_inclusive": True},
}
MAX_BATCH_ITEMS = 500

# Response-time limits of the report endpoints, in milliseconds, per cache condition.
SLA_LIMITS_MS = {"cold": 500.0, "warm": 20.0}
