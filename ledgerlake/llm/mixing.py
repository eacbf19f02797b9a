"""Mix sources to target weights by pivotal dependent rounding.

A source's target divided by its size says how often each of its documents should be taken, as a
whole number and a fraction. The fractions are settled in pairs: one document hands part of its
fraction to the other, weighed by their sizes so that the expected words stay the same, in a
random direction, until one of the two is taken once more or not. Blocks of a bounded number of documents are
settled side by side; the one fraction left in each block moves on to the next level of a
reduction tree, until one document per source is left and rounded by chance.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import pick_rows, row_key, stage
from ledgerlake.sources.tables import read_table

# Sources in order weigh 5, 2 and 1, again and again.
WEIGHTS = (5, 2, 1)
# No document, and so no source, is taken more often than this.
MAX_REPEATS = 3
# Documents a block holds on average.
BLOCK = 64
# Doublings of size that a band of documents spans.
BAND_DOUBLINGS = 4
SEED = 20_250_101
ITEM = ("size", "doc_id", "row_key", "source", "source_size", "target", "whole", "part")


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _ranked(sources: DataFrame) -> DataFrame:
    """Number sources from 0 by code point, null last, without gathering them in one task."""
    spark = sources.sparkSession
    ordered = stage(spark, sources.orderBy(F.asc_nulls_last("source")).withColumn("place", F.monotonically_increasing_id()), "sources")
    # The place holds the partition in its upper bits and the row within it in the lower 33.
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy(part.alias("part")).count().alias("own")
    before = sizes.join(sizes.alias("other"), F.col("other.part") < F.col("own.part"), "left").groupBy("own.part").agg(F.coalesce(F.sum("other.count"), F.lit(0)).alias("before"))
    row = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(before, part == F.col("part")).withColumn("rank", F.col("before") + row).drop("part", "before", "place")


def source_targets(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from rows with ``source`` and ``size``.

    All sizes are shared out by weight. A target stops at ``max_repeats`` times its source's size;
    what is left over is shared by weight among the others until none is above.
    """
    sources = _ranked(documents.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.col("rank") % len(weights)).cast("int")]
    sources = stage(documents.sparkSession, sources.select("source", "source_size", weight.alias("weight")), "source-weights")
    most, share = F.col("source_size") * max_repeats, 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while total:
        full = most <= F.col("weight") * share
        row = sources.agg(F.sum(F.when(full, most).otherwise(0)).alias("used"), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if not row.open or (total - row.used) / row.open <= share:
            break
        share = (total - row.used) / row.open
    return sources.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * share).alias("target"))


def _is_open(part: Column) -> Column:
    return (part > 0) & (part < 1)


def _settle_pair(state: Column, item: Column) -> Column:
    """Fold step: ``state.open`` is the document still in question, ``state.done`` the settled ones."""
    a, b = state["open"], item
    ratio = b["size"] / a["size"]
    # The most that the first can gain from the second, and the most it can hand over.
    gain, loss = F.least(1 - a["part"], b["part"] * ratio), F.least(a["part"], (1 - b["part"]) * ratio)
    chance = F.pmod(F.xxhash64(F.lit(SEED), a["row_key"], b["row_key"], a["part"]), F.lit(1 << 52)) / float(1 << 52)
    up = chance * (gain + loss) < loss
    part_a = F.when(up, F.when(1 - a["part"] <= b["part"] * ratio, 1.0).otherwise(a["part"] + gain)).otherwise(
        F.when(a["part"] <= (1 - b["part"]) * ratio, 0.0).otherwise(a["part"] - loss)
    )
    part_b = F.when(up, F.when(b["part"] * ratio <= 1 - a["part"], 0.0).otherwise(b["part"] - gain / ratio)).otherwise(
        F.when((1 - b["part"]) * ratio <= a["part"], 1.0).otherwise(b["part"] + loss / ratio)
    )
    new_a, new_b = a.withField("part", part_a), b.withField("part", part_b)
    pair = F.when(_is_open(part_a), F.array(new_a, new_b)).otherwise(F.array(new_b, new_a))
    pair = F.when(_is_open(a["part"]), pair).otherwise(F.array(b, a))
    return F.struct(pair[0].alias("open"), F.array_append(state["done"], pair[1]).alias("done"))


def _settle(items: DataFrame, *keys: Column | str) -> DataFrame:
    """Settle all documents of a group but one at most."""
    grouped = items.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*ITEM)), asc=False).alias("items"))
    start = F.struct(F.col("items")[0].alias("open"), F.slice("items", 1, 0).alias("done"))
    folded = grouped.select(F.aggregate(F.slice("items", 2, F.size("items")), start, _settle_pair).alias("state"))
    return folded.select(F.explode(F.array_append("state.done", F.col("state.open"))).alias("item")).select("item.*")


def _settle_all(items: DataFrame, most: int) -> DataFrame:
    """Settle every document, with ``most`` of a source at most, in a tree of blocks."""
    spark, open_part = items.sparkSession, _is_open(F.col("part"))
    settled, left = [], items
    while most > 1:
        most = math.ceil(most / BLOCK)
        block = F.pmod(F.xxhash64("row_key", F.lit(most)), F.lit(most))
        level = stage(spark, left.filter(~open_part).unionByName(_settle(left.filter(open_part), "source", block)), "settled")
        settled.append(level.filter(~open_part))
        left = level.filter(open_part)
    chance = F.pmod(F.xxhash64(F.lit(SEED), "row_key"), F.lit(1 << 52)) / float(1 << 52)
    settled.append(left.withColumn("part", F.when(open_part, (chance < F.col("part")).cast("double")).otherwise(F.col("part"))))
    return stage(spark, reduce(DataFrame.unionByName, settled), "settled")


def _copies(docs: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Each row's :data:`ITEM` columns and ``copies``, how often it is taken.

    Documents are settled in bands of similar size, the longest first. The words by which a band
    misses its share are made up for by the next one, whose fractions are shifted a little, so a
    source misses its target by a few words, not by a long document.
    """
    spark = docs.sparkSession
    sized = stage(spark, docs.select("doc_id", row_key(docs).alias("row_key"), "source", word_count(docs["text"]).alias("size")), "sizes")
    targets = stage(spark, source_targets(sized, weights, max_repeats), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    found = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    items = stage(spark, found.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.col("whole")).select(*ITEM), "items")
    question, band = _is_open(F.col("part")) & (F.col("size") > 0), F.floor(F.log2("size") / BAND_DOUBLINGS)
    bands = stage(spark, items.filter(question).groupBy("source", band.alias("band")).agg(F.count("*").alias("rows"), F.sum("size").alias("words")), "bands")
    settled = [items.filter(~question).withColumn("part", F.lit(0.0))]
    owed = items.select(F.col("source").alias("of"), F.lit(0.0).alias("owed")).limit(0)
    for row in bands.groupBy("band").agg(F.max("rows").alias("most")).orderBy(F.desc("band")).collect():
        of_band = bands.filter(F.col("band") == row.band).join(owed, F.col("source").eqNullSafe(F.col("of")), "left")
        shift = of_band.select(F.col("source").alias("of"), (F.coalesce("owed", F.lit(0.0)) / F.col("words")).alias("shift"))
        rows = items.filter(question & (band == row.band)).join(shift, F.col("source").eqNullSafe(F.col("of")))
        rows = rows.withColumn("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("part") + F.col("shift")))).select(*ITEM)
        settled.append(_settle_all(rows, row.most))
        missed = F.col("size") * (F.col("target") / F.col("source_size") - F.col("whole") - F.col("part"))
        owed = owed.union(settled[-1].select("source", missed)).groupBy("of").agg(F.sum("owed").alias("owed"))
        owed = stage(spark, owed, "owed")
    return reduce(DataFrame.unionByName, settled).withColumn("copies", (F.col("whole") + F.col("part")).cast("bigint"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How much of every document the mix takes, chosen the same way on every run.

    Returns a row per input row: ``doc_id``, ``size`` in words, ``source_size``, ``target`` (words
    wanted of its source) and ``taken`` (words taken, repeats counted). A null source is a source
    of its own. Null and empty texts have size 0. Other columns are not read.
    """
    return _copies(docs, weights, max_repeats).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs``, all columns as they are, each as often as the mix takes it."""
    return pick_rows(docs, _copies(docs, weights, max_repeats))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix(read_table(spark, tables_dir, "documents"))
