"""Removal of long byte strings that occur more than once, by a depth-limited radix sort.

Two suffixes matter to each other only if they agree in their first ``length`` bytes, so suffixes
are sorted no deeper than that, most significant digits first, and a suffix that is alone with its
digits so far is dropped from all further passes. What is equal at full depth is repeated.

Sorting every suffix of a corpus would move it hundreds of times over, so neighbouring suffixes
travel together. The first digit is a substring that every window of ``length`` bytes names by its
own content (the one with the smallest hash in it), so equal windows name equal substrings at equal
places. Windows in a row that name the same substring form a run: a few hundred suffixes in one
row. A pass compares ranges of windows by two hashes, of the bytes that all of the range's windows
share and of all its bytes together:

* all bytes occur twice: every window of the range is repeated;
* the shared bytes occur once: none is;
* otherwise the range is cut into smaller ones, which go to the next pass, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlake.llm.staging import row_key, stage
from ledgerlake.sources.tables import read_table

MIN_BYTES = 400
# Bytes of text whose windows are taken at a time.
CHUNK = 1 << 16
# A place within a chunk takes the lower bits of a ranked hash.
PLACE_BITS = 20
DOCUMENT = ("doc_id", "row_key")
# A range of windows: the first one's start, their number, and the start of the substring they name.
RANGE = ("start", "windows", "anchor")
RANGE_SCHEMA = "doc_id bigint, row_key bigint, start bigint, windows int, anchor bigint, shared bigint, whole bigint"


class Minimizers:
    """For each window of ``length`` bytes, the place of the smallest-hashed ``gram`` bytes in it."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram, self.grams = length, gram, length - gram + 1
        rng = np.random.default_rng(11)
        self.values = rng.integers(1, 1 << 63, 256, dtype=np.uint64)
        # Powers of an odd number and of its inverse: a substring's hash is a difference of sums.
        base, size = 0x9E3779B97F4A7C15, CHUNK + length
        self.powers, self.inverses = (self._powers(b, size) for b in (base, pow(base, -1, 1 << 64)))

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        factors = np.full(size + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def _hashes(self, chunk: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(self.values[chunk] * self.powers[: len(chunk)], out=sums[1:])
        hashes = (sums[self.gram :] - sums[: -self.gram]) * self.inverses[: len(chunk) - self.gram + 1]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        return hashes ^ (hashes >> np.uint64(32))

    def runs(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Starts, numbers of windows and anchors of a text's runs, chunk by chunk."""
        data, low = np.frombuffer(text, np.uint8), np.uint64((1 << PLACE_BITS) - 1)
        for at in range(0, len(data) - self.length + 1, CHUNK):
            hashes = self._hashes(data[at : at + CHUNK + self.length - 1])
            # Of equal hashes the leftmost counts as smallest.
            least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
            count, width = len(hashes) - self.grams + 1, 1
            while 2 * width <= self.grams:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            rest = self.grams - width
            least = np.minimum(least[:count], least[rest : rest + count])
            starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
            yield at + starts, np.diff(starts, append=count), at + (least[starts] & low).astype(np.int64)


@lru_cache(maxsize=2)
def _minimizers(length: int, gram: int) -> Minimizers:
    return Minimizers(length, gram)


def _signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _ranges(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """The runs of every document, with the substring they name as their shared bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _minimizers(length, gram)
        for batch in batches:
            rows, starts, counts, anchors, shared, whole = [], [], [], [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for start, count, anchor in own.runs(text):
                    rows.append(np.full(len(start), i))
                    starts.append(start)
                    counts.append(count)
                    anchors.append(anchor)
                    shared += [xxh3_64_intdigest(text[a : a + gram]) for a in anchor.tolist()]
                    whole += [xxh3_64_intdigest(text[a:b], 1) for a, b in zip(start.tolist(), (start + count + length - 1).tolist())]
            if rows:
                place = pa.array(np.concatenate(rows))
                columns = [batch.column("doc_id").take(place), batch.column("row_key").take(place), pa.array(np.concatenate(starts))]
                columns += [pa.array(np.concatenate(counts).astype(np.int32)), pa.array(np.concatenate(anchors)), _signed(shared), _signed(whole)]
                yield pa.RecordBatch.from_arrays(columns, names=[*DOCUMENT, *RANGE, "shared", "whole"])

    return docs.mapInArrow(cut, RANGE_SCHEMA)


def _smaller(pieces: DataFrame, length: int, size: int) -> DataFrame:
    """Cut ranges, given with their bytes, into those of at most ``size`` windows.

    Cuts lie at fixed distances before the anchor, so equal windows fall into ranges that share
    the same bytes.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, key, start, windows, anchor, data in batch.itertuples(index=False):
                nearest, furthest = anchor - (start + windows - 1), anchor - start
                for block in range(nearest // size, furthest // size + 1):
                    first, last = anchor - min(furthest, block * size + size - 1), anchor - max(nearest, block * size)
                    shared = data[anchor - block * size - start : anchor - (block * size + size - 1) + length - start]
                    whole = data[first - start : last + length - start]
                    found.append((doc_id, key, first, last - first + 1, anchor, xxh3_64_intdigest(shared), xxh3_64_intdigest(whole, 1)))
            result = pd.DataFrame(found, columns=[*DOCUMENT, *RANGE, "shared", "whole"])
            for name in ("shared", "whole"):
                result[name] = result[name].astype("uint64").to_numpy().view("int64")
            result["doc_id"] = result["doc_id"].astype("Int64")
            yield result

    return pieces.select(*DOCUMENT, *RANGE, "data").mapInPandas(cut, RANGE_SCHEMA)


def _sort_pass(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass: the ranges that are repeated as a whole, and those that must be cut further.

    Of ranges with equal bytes one goes on, to be compared with others that share some bytes.
    """
    spark = ranges.sparkSession
    # Both sides of these joins are written tables, so Spark can split the rows of a frequent string.
    shared = stage(spark, ranges.groupBy("shared").agg(F.count("*").alias("n")).filter("n > 1").select("shared"), "shared-bytes")
    ranges = stage(spark, ranges.join(shared, "shared", "left_semi"), "shared-ranges")
    same = stage(spark, ranges.groupBy("shared", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*DOCUMENT, *RANGE)).alias("one")), "equal-ranges")
    repeated = ranges.join(same.filter("n > 1").select("shared", "whole"), ["shared", "whole"], "left_semi")
    unsure = same.groupBy("shared").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 and least = 1")
    return repeated.select(*DOCUMENT, *RANGE), same.join(unsure.select("shared"), "shared", "left_semi").select("one.*")


def repeated_windows(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Ranges of windows of ``length`` bytes that occur elsewhere in ``docs`` (``doc_id``,
    ``row_key``, ``text``), as the document's id and key, first ``start`` and number of ``windows``."""
    spark, gram = docs.sparkSession, max(1, length // 6)
    repeated, unsure = _sort_pass(stage(spark, _ranges(docs, length, gram), "runs"))
    found = [repeated]
    # Bytes of the ranges still in question, so that further passes need no texts.
    wanted = unsure.groupBy(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("row_key").alias("key")).agg(F.collect_list(F.struct(*RANGE)).alias("ranges"))
    same = (F.coalesce("doc_id", F.lit(0)) == F.col("id")) & (F.col("row_key") == F.col("key"))
    pieces = docs.join(wanted, same).dropDuplicates(["id", "key"]).select(*DOCUMENT, F.encode("text", "utf-8").alias("bytes"), F.explode("ranges").alias("range"))
    data = F.substring("bytes", (F.col("range.start") + 1).cast("int"), (F.col("range.windows") + length - 1).cast("int"))
    pieces = stage(spark, pieces.select(*DOCUMENT, "range.*", data.alias("data")), "pieces")
    size = isqrt(length - gram)
    repeated, unsure = _sort_pass(stage(spark, _smaller(pieces, length, size), "ranges"))
    found.append(repeated)
    if size > 1:
        # The ranges in question lie in the pieces they were cut from.
        part = unsure.select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("row_key").alias("key"), F.col("anchor").alias("at"), F.col("start").alias("from"), F.col("windows").alias("many"))
        inside = same & (F.col("anchor") == F.col("at")) & (F.col("from") >= F.col("start")) & (F.col("from") < F.col("start") + F.col("windows"))
        data = F.substring("data", (F.col("from") - F.col("start") + 1).cast("int"), F.col("many") + length - 1)
        parts = pieces.join(part, inside).select(*DOCUMENT, F.col("from").alias("start"), F.col("many").alias("windows"), "anchor", data.alias("data"))
        single = stage(spark, _smaller(parts, length, 1), "windows")
        twice = single.groupBy("shared", "whole").agg(F.count("*").alias("n")).filter("n > 1").select("shared", "whole")
        found.append(single.join(stage(spark, twice, "repeated-bytes"), ["shared", "whole"], "left_semi").select(*DOCUMENT, *RANGE))
    return stage(spark, found[0].unionByName(found[1]).unionByName(found[-1]).drop("anchor"), "repeated-windows")


def _removed(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs that the intervals cover together."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return list(zip(starts[np.append(0, fresh)].tolist(), reach[np.append(fresh - 1, len(reach) - 1)].tolist()))


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Remove each byte that a string of ``length`` bytes covers which also starts anywhere else.

    Returns a row per input row: ``doc_id``, ``n_bytes`` of the text in UTF-8, ``spans`` (start and
    end of the maximal removed runs) and ``kept`` (the remaining bytes; a cut may split a
    character). Strings are judged on the input and never span two documents; every copy goes.
    A null text is empty; repeated rows are copies of each other. Other columns are not read.
    """
    texts = docs.select("doc_id", row_key(docs).alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    windows = repeated_windows(texts, length)
    spans = windows.groupBy(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("row_key").alias("key")).agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("windows") + length - 1).alias("ends")
    )
    found = texts.join(spans, (F.coalesce("doc_id", F.lit(0)) == F.col("id")) & (F.col("row_key") == F.col("key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                text = text.encode()
                removed = _removed(np.array(starts), np.array(ends)) if starts else []
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in removed])
                kept.append(b"".join([text[a:b] for a, b in zip([0, *[b for _, b in removed]], [*[a for a, _ in removed], len(text)])]))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    return found.select("doc_id", "text", "starts", "ends").mapInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated, and a digest of what is left."""
    rows = remove_repeats(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
