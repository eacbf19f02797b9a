"""Near-duplicate detection by SimHash fingerprints with pigeonring filtering.

A fingerprint has 64 bits, cut into a ring of ``max_distance + 1`` segments. If two fingerprints
differ in at most ``max_distance`` bits, some segment starts a chain in which every first l
segments differ in at most l - 1 bits. So the first segment of the chain is equal and the second
differs in one bit at most: both together are the key that finds candidates, with every one-bit
change of the second segment listed on one side. Longer chains then prune candidates before the
full distance is checked.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ledgerlake.llm.components import components
from ledgerlake.llm.staging import pick_rows, row_key, stage
from ledgerlake.sources.tables import read_table

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def text_fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words.

    A-Z count as lower case and words are separated by ASCII white space. A bit is set if it is
    set in over half of the shingles' XXH64 hashes. A shorter text is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    hashes = b"".join([xxh64_digest(joined[start:end], HASH_SEED) for start, end in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones.astype(np.int64) > len(ends)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column; null counts as empty."""

    @F.pandas_udf("bigint")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return run(F.coalesce(text, F.lit("")))


def _bits_of(mask: int) -> Column:
    """A 64-bit mask as a signed literal."""
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("bigint")


def links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``fingerprint`` values at most ``max_distance`` apart."""
    ring = [np.arange(BITS)[i :: max_distance + 1] for i in range(max_distance + 1)]
    masks = [sum(1 << int(b) for b in segment) for segment in ring]
    chain = lambda i, length: reduce(int.__or__, (masks[(i + k) % len(masks)] for k in range(length)))
    own = F.col("fingerprint")
    # A key is the fingerprint's bits in two neighbouring segments.
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), own.bitwiseAND(_bits_of(chain(i, 2))).alias("bits")) for i in range(len(ring))]))
    keyed = fingerprints.select(own, keys.alias("key")).select("fingerprint", "key.*")
    flips = F.array(*[F.array(F.lit(0).cast("bigint"), *[_bits_of(1 << int(b)) for b in ring[(i + 1) % len(ring)]]) for i in range(len(ring))])
    changed = keyed.select(F.col("fingerprint").alias("b"), "at", "bits", F.explode(flips[F.col("at")]).alias("flip"))
    changed = changed.select("b", "at", F.col("bits").bitwiseXOR(F.col("flip")).alias("bits"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    near = F.col("a") < F.col("b")
    for length in range(3, len(ring)):
        in_chain = F.array(*[_bits_of(chain(i, length)) for i in range(len(ring))])[F.col("x.at")]
        near &= F.bit_count(differ.bitwiseAND(in_chain)) < length
    near &= F.bit_count(differ) <= max_distance
    same = (F.col("x.at") == F.col("y.at")) & (F.col("x.bits") == F.col("y.bits"))
    # Spark takes the keys for as few as the fingerprints and would broadcast them; they are dozens of times as many.
    return keyed.withColumnRenamed("fingerprint", "a").alias("x").join(changed.alias("y").hint("merge"), same & near).select("a", "b").distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Each row's id, key and fingerprint with the first row of its group."""
    spark = docs.sparkSession
    rows = stage(spark, docs.select("doc_id", row_key(docs).alias("row_key"), fingerprint(docs["text"], shingle_words).alias("fingerprint")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    # Copies share a fingerprint, so links are sought between distinct fingerprints only.
    distinct = stage(spark, rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    roots = components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = stage(spark, distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted-fingerprints")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = stage(spark, rooted.drop("first").join(firsts.hint("merge"), "root").select("fingerprint", "first"), "fingerprint-groups")
    return rows.join(groups.hint("merge"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id in its group (null if the group has none). Texts that are null or without
    words have fingerprint zero and are linked like any other. Only ``doc_id`` and ``text`` are read.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return _grouped(docs, shingle_words, max_distance).select("doc_id", digits.alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, the one with the smallest id."""
    firsts = _grouped(docs, shingle_words, max_distance).select("first.*").distinct()
    return pick_rows(docs, firsts.withColumn("copies", F.lit(1)))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
