"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and ``root``, with a row for
    every node except the roots themselves. Links are turned into stars in rounds: first each
    node's larger neighbours, then its smaller ones, are linked to the least node among them.
    The number of rounds grows with the logarithm of a component's size, and no step holds a
    component in one task or a table of links in the driver. Every round is written, so a lost
    executor repeats at most one.
    """
    spark = links.sparkSession
    down = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    down, before = stage(spark, down, "links"), None
    while True:
        state = down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("root", "node") % 1_000_003)).first()
        if state == before:
            return down
        before = state
        both = down.union(down.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.filter("root > node").join(least.hint("merge"), "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least.hint("merge"), "node").filter("root <> least").select("root", "least")
        down = stage(spark, smaller.union(least).distinct().toDF("node", "root"), "links")
