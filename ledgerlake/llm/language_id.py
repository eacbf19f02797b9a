"""Language identification with a byte convolutional network.

A text is lower-cased, encoded in UTF-8 and cut into fixed-length windows. Filters of several
widths slide over a window's bytes; each keeps its largest response, and a softmax layer turns
these into language probabilities. As the input is single bytes, a filter is a table of one weight
per position and byte value, and sliding it is a sum of table lookups. The network is trained with
numpy on a bounded sample and then applied to whole texts in batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Labelled texts a language gives to training at most, each with one window.
TRAINING_TEXTS = 1_000
EPOCHS = 12
# Windows passed through the network at a time, so that its responses stay in the CPU's cache.
BATCH = 64


class ByteNetwork:
    """Filters, and the softmax layer over their largest responses."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    @staticmethod
    def _respond(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Responses of one width's filters at every position of every window."""
        places = windows.shape[1] - len(table) + 1
        response = table[0].take(windows[:, :places], axis=0)
        for k in range(1, len(table)):
            response += table[k].take(windows[:, k : k + places], axis=0)
        return response

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every window (rows of bytes)."""
        parts = []
        for at in range(0, len(windows), BATCH):
            batch = windows[at : at + BATCH]
            parts.append(self._softmax(np.hstack([self._respond(t, batch).max(axis=1) for t in self.tables])))
        return np.vstack(parts) if parts else np.empty((0, len(self.languages)), np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, seed: int = 7) -> None:
        """Fit all weights to windows and language numbers, with Adam on the cross-entropy."""
        rng = np.random.default_rng(seed)
        weights = [*self.tables, self.dense, self.bias]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                batch, truth = windows[order[at : at + BATCH]], labels[order[at : at + BATCH]]
                step += 1
                for w, g, m, s in zip(weights, self._gradients(batch, truth), mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, batch: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        responses = [self._respond(t, batch) for t in self.tables]
        places = [r.argmax(axis=1) for r in responses]
        pooled = np.hstack([np.take_along_axis(r, p[:, None], axis=1)[:, 0] for r, p in zip(responses, places)])
        error = self._softmax(pooled)
        error[np.arange(len(batch)), truth] -= 1
        error /= len(batch)
        back = (error @ self.dense.T) * (pooled > 0)
        gradients, rows, filters = [], np.arange(len(batch))[:, None], np.arange(FILTERS)
        for i, (table, place) in enumerate(zip(self.tables, places)):
            gradient, own = np.zeros_like(table), back[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(len(table)):
                np.add.at(gradient[k], (batch[rows, place + k], filters), own)
            gradients.append(gradient)
        return [*gradients, np.maximum(pooled, 0).T @ error, error.sum(axis=0)]


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover every text whole, the bytes of text in each, and each text's first window.
    The last window of a text is filled up with zeros; an empty text has one such window."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    counts = np.array([max(1, -(-len(b) // WINDOW)) for b in encoded], dtype=np.int64)
    filled = b"".join([b.ljust(n * WINDOW, b"\0") for b, n in zip(encoded, counts.tolist())])
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    sizes = np.full(int(counts.sum()), WINDOW, dtype=np.float32)
    sizes[first + counts - 1] = [max(1, len(b) - (n - 1) * WINDOW) for b, n in zip(encoded, counts.tolist())]
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), sizes, first


def train(docs: DataFrame, per_language: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """A network for the ``lang`` values of ``docs``, or None if no row has text and language.

    It learns from about ``per_language`` texts of each language, chosen by a hash of the text and
    never more than twice as many in all, and from one window of each at a place the hash names.
    """
    labelled = docs.select("lang", "text").filter("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])
    start = (F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - WINDOW)) + 1).cast("int")
    sample = (
        labelled.filter(draw < share[F.col("lang")] * float(1 << 40))
        .select("lang", F.substring("text", start, F.lit(WINDOW)).alias("piece"), draw.alias("draw"))
        .limit(2 * per_language * len(languages))
        .toPandas()
        .sort_values(["draw", "piece", "lang"])
    )
    pieces, truth = sample["piece"].tolist(), np.array([languages.index(x) for x in sample["lang"]], dtype=np.int64)
    # Every other piece is also shown cut short, as short texts are.
    pieces += [p[: 12 + d % 60] for p, d in zip(pieces[::2], sample["draw"].tolist()[::2])]
    truth = np.concatenate([truth, truth[::2]])
    windows, _, first = byte_windows(pieces)
    network = ByteNetwork(languages)
    network.train(windows[first], truth)
    return network


def predicted(text: Column, network: ByteNetwork | None) -> Column:
    """Struct of ``lang_pred`` and ``score``: the language with the largest mean probability over a
    text's windows, weighed by their bytes, and that mean. ``und`` with score 0 for a text that is
    null or has no letter, or without a network."""

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        result = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        known = [i for i, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))]
        if known and network is not None:
            windows, sizes, first = byte_windows([texts.iat[i] for i in known])
            sums = np.add.reduceat(network.probabilities(windows) * sizes[:, None], first, axis=0)
            shares = sums / np.add.reduceat(sizes, first)[:, None]
            best = shares.argmax(axis=1)
            result.iloc[known, 0] = [network.languages[b] for b in best]
            result.iloc[known, 1] = np.clip(shares[np.arange(len(best)), best].astype(float), 0, 1)
        return result

    return run(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that training never sees. A null id does not."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def identify(docs: DataFrame, per_language: int = TRAINING_TEXTS) -> DataFrame:
    """Predict the language of every row of ``docs``.

    Returns a row per input row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``. The network
    learns from rows with text and ``lang`` that are not held out; predictions read the text alone.
    """
    network = train(docs.filter(~held_out(docs["doc_id"])), per_language)
    rows = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), predicted(docs["text"], network).alias("p"))
    return rows.select("doc_id", "held_out", "p.lang_pred", "p.score")


def identified_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that have a known language.

    Only texts without letters go. Texts of several languages stay, and so do those whose prediction
    is unsure.
    """
    network = train(docs.filter(~held_out(docs["doc_id"])))
    found = docs.select(F.struct("*").alias("doc"), predicted(docs["text"], network).alias("language"))
    return found.filter(F.col("language.lang_pred") != UNDETERMINED).select("doc.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify(read_table(spark, tables_dir, "documents"))
