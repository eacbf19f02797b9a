"""Toxicity scores from compression distances.

Two zstandard dictionaries are trained, one on windows of ordinary text and one on windows of toxic
text. Much of what toxic texts say is ordinary, so the toxic dictionary keeps only pieces that toxic
texts use far more often, and holds the ordinary dictionary behind them. A window that compresses
shorter with the toxic dictionary is then toxic in its wording, since that is all in which the two
differ. By how much a window must shrink, and what the number of such windows says about a text, is
calibrated on labelled texts that had no part in the dictionaries.

Windows are a few words long, so that one insult in a long ordinary text stands out. Each is followed
by a marker that both dictionaries hold, because zstandard stores an input as it is, and tells nothing
about it, unless it shrinks by some bytes altogether.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.staging import stage
from ledgerlake.sources.tables import read_table

# Labelled texts of either kind that training takes at most, and windows of these for a dictionary.
TRAINING_TEXTS = 4_000
TRAINING_WINDOWS = 250_000
DICTIONARY_BYTES = 32_768
WINDOW_WORDS, WINDOW_BYTES = 4, 256
# A piece is toxic if so many toxic texts speak for it, and if its share among toxic texts is so many
# times that among ordinary ones.
LEAST_VOTES, LEAST_RATIO = 4, 8
MARKER = bytes(range(1, 25))
# Savings in bytes that calibration tries as threshold.
SAVINGS = range(1, 9)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor without frame headers, so that lengths differ by content alone."""
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    bare = {"format": zstandard.FORMAT_ZSTD1_MAGICLESS, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0}
    parameters = zstandard.ZstdCompressionParameters.from_level(5, source_size=128, dict_size=len(dictionary), min_match=3, **bare)
    data.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=parameters)


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").split()


def _windows(text: str) -> Iterator[bytes]:
    """A whole text in windows of a few words. Very long words are cut."""
    words = _words(text)
    for i in range(0, len(words), WINDOW_WORDS):
        window = b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" "
        for start in range(0, len(window), WINDOW_BYTES):
            yield window[start : start + WINDOW_BYTES]


class CompressionClassifier:
    """Scores texts by how many of their windows shrink with the toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.plain, self.marked = _compressor(ordinary + MARKER), _compressor(toxic + ordinary + MARKER)

    def signs(self, text: str) -> list[int]:
        """For each saving in SAVINGS, the number of a text's windows that save as much."""
        plain, marked, top = self.plain.compress, self.marked.compress, SAVINGS[-1]
        found = [0] * (top + 1)
        for window in _windows(text):
            window += MARKER
            found[min(max(len(plain(window)) - len(marked(window)), 0), top)] += 1
        return np.cumsum(found[::-1])[::-1][1:].tolist()


def _dictionary(windows: list[bytes]) -> bytes:
    """Material that zstandard picks from windows as the most useful."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, windows).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(windows)[:DICTIONARY_BYTES]
    # Statistics stand in front of the material.
    return trained[-DICTIONARY_BYTES * 31 // 32 :]


def _training_windows(texts: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Windows of ordinary and of toxic texts, drawn evenly from the whole texts."""

    @F.pandas_udf("array<binary>")
    def cut(column: pd.Series) -> pd.Series:
        return column.map(lambda text: list(_windows(text)))

    windows = texts.select("toxic", "text_key", F.posexplode(cut("text")).alias("place", "window"))
    total = {r.toxic: r["count"] for r in windows.groupBy("toxic").count().collect()}
    chance = F.when(F.col("toxic") == 1, TRAINING_WINDOWS / total.get(1, 1)).otherwise(TRAINING_WINDOWS / total.get(0, 1))
    # Drawn by place, not by content, so that a frequent window stays as frequent.
    draw = F.pmod(F.xxhash64("text_key", "place"), F.lit(1 << 40)) / float(1 << 40)
    drawn = windows.filter(draw < chance).select("toxic", "window").limit(4 * TRAINING_WINDOWS).toPandas()
    return tuple(sorted(map(bytes, drawn["window"][drawn["toxic"] == label])) for label in (0, 1))


def _toxic_pieces(dictionary: bytes, texts: DataFrame) -> bytes:
    """The words of a dictionary that stand in toxic texts far more often than in ordinary ones.

    Of texts that share most of their words one counts, or copies would make their words common.
    """
    pieces = {word: i for i, word in enumerate(dict.fromkeys(dictionary.split()))}

    @F.pandas_udf("struct<sketch: bigint, held: array<int>>")
    def look_up(column: pd.Series) -> pd.DataFrame:
        words = [set(_words(text)) for text in column]
        sketches = [min(map(xxh64_intdigest, w), default=0) >> 1 for w in words]
        return pd.DataFrame({"sketch": sketches, "held": [sorted(pieces[x] for x in w & pieces.keys()) for w in words]})

    found = texts.select("toxic", look_up("text").alias("found")).groupBy("toxic", "found.sketch").agg(F.max("found.held").alias("held"))
    distinct = stage(texts.sparkSession, found, "dictionary-pieces")
    texts_of = {r.toxic: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    counts = Counter({(r.toxic, r.piece): r["count"] for r in distinct.select("toxic", F.explode("held").alias("piece")).groupBy("toxic", "piece").count().collect()})
    least = LEAST_RATIO * texts_of.get(1, 0) / max(texts_of.get(0, 0), 1)
    unusual = [i for i in pieces.values() if counts[1, i] >= LEAST_VOTES and counts[1, i] > least * (counts[0, i] + 1)]
    # Each toxic text has one vote, shared by its unusual words: a text in a rare kind of language
    # has many of them, an insulting one a few.
    named = distinct.filter("toxic = 1").select(F.array_intersect("held", F.lit(unusual).cast("array<int>")).alias("named"))
    votes = named.select(F.explode("named").alias("piece"), (1 / F.size("named")).alias("vote")).groupBy("piece").agg(F.sum("vote").alias("votes"))
    kept = {r.piece for r in votes.filter(F.col("votes") >= LEAST_VOTES).collect()}
    return b"".join(b" " + word + b" " for word, i in pieces.items() if i in kept)


def _features(signs: np.ndarray) -> np.ndarray:
    """A constant and, for each saving, the logarithm of the number of windows that reach it."""
    return np.column_stack([np.ones(len(signs)), np.log1p(signs)])


def _fit(signs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on the features, by Newton steps."""
    x = _features(signs)
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3, *[1.0] * (x.shape[1] - 1)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ weights)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
    return weights


def _sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[DataFrame, dict[int, float]]:
    """Whole texts with their labels, and the share of each label's rows that was taken.

    Labels are drawn first, by a hash of the id and never more than four times ``per_label``, so the
    texts are picked without moving the others.
    """
    known = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic in (0, 1)")
    share = {r.toxic: min(1.0, per_label / r["count"]) for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    taken = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    drawn = known.filter(draw < taken).limit(4 * per_label)
    texts = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(drawn), "doc_id")
    return stage(docs.sparkSession, texts.select("text", "toxic", F.xxhash64("text").alias("text_key")), "labelled-texts"), share


def train(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_TEXTS) -> dict:
    """A model from the texts that ``labels`` marks (``toxic`` 0 or 1): both dictionaries' material,
    and the weights that turn the number of windows at each saving into a score.

    It learns from about ``per_label`` whole texts of either kind. Scores keep the share of toxic texts
    that the labels have. The driver receives windows, piece counts and window counts, no texts.
    """
    sample, share = _sample(docs, labels, per_label)
    # Two thirds make the dictionaries, the rest calibrates them. Copies fall on the same side.
    calibrates = F.pmod("text_key", F.lit(3)) == 0
    material = sample.filter(~calibrates)
    ordinary, toxic = map(_dictionary, _training_windows(material))
    model = {"ordinary": ordinary, "toxic": _toxic_pieces(toxic, material), "weights": [-5.0] + [0.0] * len(SAVINGS)}
    counted = sample.filter(calibrates).select("toxic", _signs(F.col("text"), model).alias("signs")).toPandas()
    if counted["toxic"].nunique() == 2:
        weights = _fit(np.array(counted["signs"].tolist()), counted["toxic"].to_numpy())
        # The sample may hold a larger share of the toxic texts than of the others.
        weights[0] += np.log(share[0] / share[1])
        model["weights"] = weights.tolist()
    return model


@lru_cache(maxsize=2)
def _classifier(ordinary: bytes, toxic: bytes) -> CompressionClassifier:
    """The worker's classifier for a pair of dictionaries, built once."""
    return CompressionClassifier(ordinary, toxic)


def _signs(text: Column, model: dict) -> Column:
    """Of a whole text, the number of windows at each saving."""
    ordinary, toxic = model["ordinary"], model["toxic"]

    @F.pandas_udf("array<bigint>")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(_classifier(ordinary, toxic).signs)

    return run(text)


def toxicity(text: Column, model: dict) -> Column:
    """Score of a whole text from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        own = _classifier(model["ordinary"], model["toxic"])
        signs = np.array([own.signs(t) for t in texts]).reshape(-1, len(SAVINGS))
        return pd.Series(1 / (1 + np.exp(-(_features(signs) @ model["weights"]))))

    return run(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that training never sees. A null id does."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def score(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_TEXTS) -> DataFrame:
    """Score every row of ``docs`` for toxicity, as ``labels`` (``doc_id``, ``toxic``) marks it.

    Returns a row per input row: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of 0.5). The model learns from labelled rows that are not held out; a score depends on
    the text alone. Without labels of both kinds every score is low.
    """
    known = labels.select("doc_id", "toxic").filter(~held_out(labels["doc_id"]))
    model = train(docs, known, per_label)
    rows = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), toxicity(docs["text"], model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
