"""Finding passages that repeat across documents, by MinHash banding of paragraphs.

Texts are cut at line breaks, and long lines also at some of their sentence ends. Which ones
depends on the characters just before them, so a passage is cut alike whatever text surrounds it.
Every sentence of such a paragraph is also looked up on its own: paragraphs find long passages with
small changes, sentences find short ones inside other text.
Equal paragraphs form one group. Groups that share a band of MinHash values are compared by the
exact Jaccard similarity of their word shingles, and linked groups are clustered by connected
components. Of each cluster one occurrence stays.

A band may be shared by any number of variants of a passage. Each is compared first with two of
them, the most frequent one and the one with the smallest hash. Variants that this leaves in
different clusters are then compared with each other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest, xxh64_intdigest

from ledgerlake.llm.components import components
from ledgerlake.llm.staging import passing, row_key, stage
from ledgerlake.sources.tables import read_table

SIMILARITY = 0.8
SHINGLE_WORDS = 5
# Of pairs just as similar as SIMILARITY asks, two in a thousand share none of 6 bands of 2 values.
BANDS, BAND_VALUES = 6, 2
# A removed stretch of text has at least so many words; shorter repeats are common phrases.
LEAST_WORDS = 25
# Characters that may lie between two repeated sentences of one stretch.
GAP = 60
_BREAK = re.compile(r"\s*\n\s*|(?<=[.!?]) +")
PLACE = ("doc_id", "row_key", "start", "end")
PARAGRAPHS = "doc_id bigint, row_key bigint, start int, end int, words int, node bigint, shingles int, sketch bigint, bands array<bigint>, parts array<struct<start: int, end: int, words: int>>"
PARTS = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "end", "words")]))
_FACTORS = np.random.default_rng(3).integers(1, 1 << 62, (2, BANDS * BAND_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def cut(text: str) -> Iterator[list[tuple[int, int]]]:
    """Start and end of each sentence, by paragraph."""
    sentences, start = [], 0
    for found in _BREAK.finditer(text):
        at = found.start()
        sentences.append((start, at))
        start = found.end()
        if "\n" in found.group() or xxh64_intdigest(text[max(0, at - 12) : at].encode()) % 2:
            yield sentences
            sentences = []
    yield [*sentences, (start, len(text))]


def _passages(text: str) -> Iterator[tuple[int, int, list[str], list[tuple[int, int, int]] | None]]:
    """Start, end and words of each paragraph and of its sentences, if it has several. A paragraph
    comes with its sentences' starts, ends and numbers of words."""
    for sentences in cut(text):
        own = [(start, end, words) for start, end in sentences if (words := text[start:end].lower().split())]
        if len(own) > 1:
            yield own[0][0], own[-1][1], [w for _, _, words in own for w in words], [(start, end, len(words)) for start, end, words in own]
        for sentence in own:
            yield *sentence, None


def _shingles(words: list[str]) -> set[bytes]:
    return {xxh64_digest(" ".join(words[i : i + SHINGLE_WORDS]).encode()) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


def sketch(shingles: set[bytes]) -> int:
    """A bit for each of 64 classes of shingles, set if their number is odd. Sets that differ in some
    shingles differ in so many bits at most."""
    bits = 0
    for shingle in shingles:
        bits ^= 1 << (shingle[0] & 63)
    return bits - (1 << 64) if bits >> 63 else bits


def band_keys(shingles: set[bytes]) -> np.ndarray:
    """One number for each band of the shingles' MinHash values."""
    hashes = np.frombuffer(b"".join(shingles), np.uint64)[:, None]
    mixed = hashes * _FACTORS[0]
    least = ((mixed ^ (mixed >> np.uint64(29))) * _FACTORS[1]).min(axis=0).reshape(BANDS, BAND_VALUES)
    return (least * _FACTORS[0][:BAND_VALUES] + np.arange(BANDS, dtype=np.uint64)[:, None]).sum(axis=1, dtype=np.uint64).view(np.int64)


def _paragraphs(docs: DataFrame, similarity: float) -> DataFrame:
    """Every paragraph and sentence of SHINGLE_WORDS words or more, with its hash and its bands.

    Another text has at least one shingle more or less, if a word is added at an edge; a paragraph so
    short that this alone makes it too different has no bands.
    """
    fewest = SHINGLE_WORDS - 1 + similarity / (1 - similarity) - 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, sizes, nodes, counts, sketches, bands, parts = [], [], [], [], [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for start, end, words, sentences in _passages(text):
                    if len(words) >= SHINGLE_WORDS:
                        rows.append(i)
                        starts.append(start)
                        ends.append(end)
                        sizes.append(len(words))
                        nodes.append(xxh64_intdigest(" ".join(words).encode()))
                        shingles = _shingles(words) if len(words) >= fewest else set()
                        parts.append(sentences and [dict(zip(("start", "end", "words"), x)) for x in sentences])
                        counts.append(len(shingles))
                        sketches.append(sketch(shingles))
                        bands.append(band_keys(shingles) if shingles else None)
            ids = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "row_key")]
            numbers = [pa.array(x, pa.int32()) for x in (starts, ends, sizes)]
            node = pa.array(np.array(nodes, np.uint64).view(np.int64))
            marks = [pa.array(counts, pa.int32()), pa.array(sketches, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(parts, PARTS)]
            yield pa.RecordBatch.from_arrays([*ids, *numbers, node, *marks], names=[*PLACE, "words", "node", "shingles", "sketch", "bands", "parts"])

    return docs.select("doc_id", row_key(docs).alias("row_key"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, PARAGRAPHS)


def _near(a: str, b: str, similarity: float) -> Column:
    """Whether the sketches of two different groups allow the ``similarity``."""
    most = (F.col(f"{a}.shingles") + F.col(f"{b}.shingles")) * ((1 - similarity) / (1 + similarity)) + 1e-9
    return (F.col(f"{a}.node") != F.col(f"{b}.node")) & (F.bit_count(F.col(f"{a}.sketch").bitwiseXOR(F.col(f"{b}.sketch"))) <= most)


@F.pandas_udf(T.DoubleType())
def _jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Exact Jaccard similarity of two paragraphs' shingles."""
    sets = [(_shingles(x.lower().split()), _shingles(y.lower().split())) for x, y in zip(a, b)]
    return pd.Series([len(x & y) / len(x | y) for x, y in sets], dtype=float)


def _similar(docs: DataFrame, groups: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` that have at least the ``similarity``."""
    spark = docs.sparkSession
    with passing(spark) as keep:
        pairs = keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        places = groups.join(nodes, "node", "left_semi").select("node", "first.*")
        wanted = places.groupBy(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("row_key").alias("key")).agg(F.collect_list(F.struct("node", "start", "end")).alias("parts"))
        texts = docs.select(F.coalesce("doc_id", F.lit(0)).alias("id"), row_key(docs).alias("key"), "text").join(wanted, ["id", "key"])
        part = F.explode("parts").alias("p")
        found = texts.dropDuplicates(["id", "key"]).select("text", part)
        # Python and Spark both count characters as code points.
        paragraph = F.substring("text", F.col("p.start") + 1, F.col("p.end") - F.col("p.start"))
        paragraphs = keep(found.select("p.node", paragraph.alias("paragraph")), "texts")
        both = pairs.join(paragraphs.toDF("a", "text_a"), "a").join(paragraphs.toDF("b", "text_b"), "b")
        return stage(spark, both.filter(_jaccard("text_a", "text_b") >= similarity).select("a", "b"), "similar-paragraphs")


def _sharing(groups: DataFrame, keep: Callable[..., DataFrame]) -> DataFrame:
    """Groups ``x`` under the bands that they share with others, with two of those that have the band:
    the most frequent one and the one with the smallest hash."""
    member = F.struct("node", "shingles", "sketch")
    banded = groups.filter("bands is not null").select("n", member.alias("x"), F.explode("bands").alias("band"))
    # Most bands belong to one group only, so they go before centres are looked for.
    shared = banded.groupBy("band").agg(F.min("x.node").alias("a"), F.max("x.node").alias("b")).filter("a < b").select("band")
    with passing(groups.sparkSession) as keep_met:
        met = keep_met(banded.join(keep_met(shared, "bands", by="band"), "band", "left_semi"), "members", by="band")
        centres = met.groupBy("band").agg(F.max(F.struct("n", "x"))["x"].alias("often"), F.min("x").alias("least"))
        return keep(met.join(centres, "band").select("band", "x", "often", "least"), "shared", by="band")


def _linked(docs: DataFrame, groups: DataFrame, shared: DataFrame, similarity: float) -> DataFrame:
    """Every group that is linked to others, with the root of its component."""
    stars = shared.select("x", F.explode(F.array("often", "least")).alias("y")).filter(_near("x", "y", similarity))
    ends = F.col("x.node").alias("a"), F.col("y.node").alias("b")
    links = _similar(docs, groups, stars.select(*ends), similarity)
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.root") < F.col("y.root")) & _near("x", "y", similarity)
    with passing(docs.sparkSession) as keep:
        rooted = keep(shared.select("band", "x.*").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted")
        rest = rooted.alias("x").join(rooted.alias("y"), apart).select(*ends)
        return components(links.union(_similar(docs, groups, rest, similarity)))


def _overlap(a: str, b: str) -> Column:
    """Whether two places share text, as a paragraph and its own sentence do."""
    at = lambda place, c: F.col(f"{place}.{c}" if place else c)
    same = at(a, "doc_id").eqNullSafe(at(b, "doc_id")) & (at(a, "row_key") == at(b, "row_key"))
    return same & (at(a, "start") < at(b, "end")) & (at(a, "end") > at(b, "start"))


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """Stretches of text that occur elsewhere too, whole or nearly so.

    Returns a row per stretch: ``doc_id``, ``row_key``, ``start`` and ``end`` in characters,
    ``words``, ``removed`` (whether an earlier occurrence stays in its place) and ``same_as``, the ids
    of the documents that hold those occurrences. The earliest is the one in the smallest document
    id, and there the first.
    """
    spark = docs.sparkSession
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), *PLACE)
    first = F.min(place).alias("first")
    marks = [F.any_value(c).alias(c) for c in ("shingles", "sketch", "bands")]
    # Bands take most of the room, so they go as soon as the groups that share them are known.
    with passing(spark) as keep_sharing:
        with passing(spark) as keep_groups:
            with passing(spark) as keep_found:
                found = keep_found(_paragraphs(docs, similarity), "paragraphs")
                banded = keep_groups(found.groupBy("node").agg(F.count("*").alias("n"), first, F.max(place).alias("last"), *marks), "groups", by="node")
                paragraphs = stage(spark, found.select(*PLACE, "words", "node", "parts"), "paragraphs")
            groups = stage(spark, banded.select("node", "n", "first", "last"), "paragraph-groups")
            shared = _sharing(banded, keep_sharing)
        roots = _linked(docs, groups, shared, similarity)
    linked = groups.select("node", "n", "first", "last").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    spans = linked.groupBy("root").agg(F.min("first").alias("stays"), F.max("last").alias("last"), F.max("n").alias("n"))
    # A paragraph that resembles nothing but its own longest sentence does not repeat.
    several = spans.filter((F.col("n") > 1) | ~_overlap("stays", "last")).select("root", "stays")
    clusters = stage(spark, linked.select("node", "root").join(several, "root").select("node", "stays"), "paragraph-clusters")
    repeated = paragraphs.select(*PLACE, "words", "node", "parts").join(clusters, "node")
    whole = F.array(F.struct("start", "end", "words"))
    found = repeated.select("doc_id", "row_key", (~_overlap("", "stays")).alias("removed"), F.col("stays.doc_id").alias("keep_id"), F.explode(F.coalesce("parts", whole)).alias("part"))
    # A sentence goes if it repeats an earlier one, or stands in a paragraph that does.
    ids = [F.collect_set(F.when(F.col("removed") == gone, F.col("keep_id"))) for gone in (True, False)]
    marked = found.select("doc_id", "row_key", "part.*", "removed", "keep_id").groupBy(*PLACE, "words").agg(F.max("removed").alias("goes"), ids[0].alias("gone_ids"), ids[1].alias("own_ids"))
    marked = marked.select(*PLACE, "words", F.col("goes").alias("removed"), F.when(F.col("goes"), F.col("gone_ids")).otherwise(F.col("own_ids")).alias("keep_ids"))
    # Repeated sentences that follow each other, and agree in whether they go, form one stretch.
    own = Window.partitionBy("doc_id", "row_key").orderBy("start", "end")
    fresh = F.coalesce((F.col("start") > F.lag("end").over(own) + GAP) | (F.col("removed") != F.lag("removed").over(own)), F.lit(True))
    numbered = marked.withColumn("fresh", fresh.cast("int")).withColumn("stretch", F.sum("fresh").over(own))
    stretches = numbered.groupBy("doc_id", "row_key", "stretch", "removed").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.array_distinct(F.flatten(F.collect_list("keep_ids"))).alias("same_as")
    )
    return stretches.filter(F.col("words") >= least_words).drop("stretch")


def passages_by_document(docs: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """A row per document: what repeats in it and what of that should go.

    Columns: ``doc_id``, ``n_repeated`` and ``n_removed`` (stretches), ``removed`` (their ``start`` and
    ``end`` in characters) and ``same_as`` (ids of the documents that keep them). Null and empty texts
    have none; repeated rows are copies of one row, which get the same answer. Only ``doc_id`` and
    ``text`` are read.
    """
    found = repeated_passages(docs, similarity, least_words).groupBy(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("row_key").alias("key"))
    gone = F.array_sort(F.collect_list(F.when(F.col("removed"), F.struct("start", "end"))))
    others = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("removed"), F.col("same_as"))))))
    answers = found.agg(F.count("*").alias("n_repeated"), gone.alias("removed"), others.alias("same_as"))
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), row_key(docs).alias("key")).join(answers, ["id", "key"], "left")
    count = F.coalesce("n_repeated", F.lit(0)).alias("n_repeated")
    removed = F.coalesce("removed", F.array().cast("array<struct<start: int, end: int>>"))
    return rows.select("doc_id", count, F.size(removed).alias("n_removed"), removed.alias("removed"), F.coalesce("same_as", F.array().cast("array<bigint>")).alias("same_as"))


def repeated_passages_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeats in every document."""
    return passages_by_document(read_table(spark, tables_dir, "documents"))
