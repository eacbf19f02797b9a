"""Payments that were probably charged twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import round_binary


def double_charges(tx: DataFrame, minutes: int = 10) -> DataFrame:
    """Completed payments that follow an alike one within ``minutes``, with that one's id.

    Payments are alike if user, merchant and rounded amount are equal. They are ordered by time and
    then id, and each is compared with the one before it. Payments are dealt out by time slot as well,
    so that one user and merchant with very many of them do not end in one task; the last payment
    of each slot is handed on to the next.
    """
    alike = ["user_id", "merchant_id", "amount"]
    slot = F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / (minutes * 60_000_000))
    paid = tx.where(F.col("status") == "completed").select(
        *alike[:2], round_binary(F.col("amount"), 2).alias("amount"), slot.alias("slot"), F.struct("timestamp", "transaction_id").alias("payment")
    )
    handed_on = paid.groupBy(*alike, "slot").agg(F.max("payment").alias("payment")).withColumn("slot", F.col("slot") + 1)
    rows = paid.withColumn("own", F.lit(True)).unionByName(handed_on.withColumn("own", F.lit(False)))
    before = F.lag("payment").over(Window.partitionBy(*alike, "slot").orderBy("payment"))
    close = F.col("payment.timestamp") <= F.col("before.timestamp") + F.make_dt_interval(mins=F.lit(minutes))
    return rows.withColumn("before", before).where(F.col("own") & close).select(
        F.col("payment.transaction_id").alias("transaction_id"), F.col("before.transaction_id").alias("earlier_id"), *alike
    )
