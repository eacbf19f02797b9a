"""SentencePiece BPE encoding through a table of last tokens, and decoding.

A BPE model gives every prefix of a text exactly one encoding, so each prefix has one last
token. That token is the vocabulary piece that ends there and is compatible with the last token
of the prefix before it: merging the two pieces' characters on their own must give back the same
two pieces. Filling this table from left to right and walking it backwards yields the ids in time
that grows with the length of the text, however long a word is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.memo import Memo
from ledgerlake.llm.portions import portions
from ledgerlake.sources.tables import read_table

SPACE = "▁"
# Packed token ids: little-endian unsigned 32-bit integers, the layout training shards use.
ID = np.dtype("<u4")
# Entries a worker remembers before it starts afresh: pieces of text, and pairs of tokens.
MEMO_ENTRIES = 690_000
# Longer words hardly repeat and are not remembered, so that memory has a bound in bytes too.
LONGEST_REMEMBERED = 40


class PieceCodec:
    """Encodes and decodes with one BPE model file, as the sentencepiece library does."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        for i in range(model.get_piece_size()):
            if model.is_unused(i):
                raise ValueError("models with unused pieces are not supported")
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
                piece = model.id_to_piece(i)
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.sizes = {i: len(piece) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (1 - len(piece), i))
        self.automaton.make_automaton()
        # No merge can cross the start of a run of spaces if no piece holds a space after another
        # character; words are then encoded on their own, and repeated words once.
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.split = (lambda text: [text]) if crossing else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.packed = [np.array([i], ID).tobytes() for i in range(model.get_piece_size())]
        self.begin, self.end = self.packed[model.bos_id()], self.packed[model.eos_id()]
        self.compatible = Memo(self._compatible, MEMO_ENTRIES)
        self.words = Memo(self._encode_word, MEMO_ENTRIES)

    def _merge(self, text: str) -> list[str]:
        """Plain BPE on a short text: join the best-scored pair, the leftmost on ties."""
        parts = list(text)
        while True:
            pairs = [(self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            k = -max(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _compatible(self, pair: tuple[int | None, int]) -> bool:
        """Whether the second token can follow the first; None stands for the start of the text
        or a character outside the vocabulary, which never merges."""
        kept = [self.pieces[i] for i in pair if i is not None]
        return self._merge("".join(kept)) == kept

    def _encode_word(self, word: str) -> bytes:
        # last[k] is the last token of the first k characters; None where no piece ends.
        last: list[int | None] = [None] * (len(word) + 1)
        compatible, done = self.compatible, -1
        for end, (before, piece) in self.automaton.iter(word):
            if end != done and compatible[last[end + before], piece]:
                last[end + 1], done = piece, end
        ids, at, sizes, packed = [], len(word), self.sizes, self.packed
        while at:
            if (piece := last[at]) is not None:
                ids.append(packed[piece])
                at -= sizes[piece]
            else:
                at -= 1
                ids.extend(packed[i] for i in reversed(self._unknown(word[at])))
        return b"".join(reversed(ids))

    def _unknown(self, char: str) -> list[int]:
        """Byte pieces of a character outside the vocabulary, or the unknown id without them."""
        ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in char.encode()]
        return ids if all(map(self.model.is_byte, ids)) else [self.model.unk_id()]

    def encode(self, text: str) -> bytes:
        """Packed token ids of a whole text between the begin and end ids."""
        words, encode = self.words, self._encode_word
        ids = [words[w] if len(w) <= LONGEST_REMEMBERED else encode(w) for w in self.split(self.model.normalize(text))]
        return b"".join([self.begin, *ids, self.end])

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, ID).tolist())


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The worker's codec for a model file, built once."""
    return PieceCodec(model_file)


def encoded(text: Column, model_file: str) -> Column:
    """Struct of ``ids`` (packed token ids) and ``decoded`` (the text those ids give back).
    Null counts as empty."""

    @F.pandas_udf("ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model_file)
        for texts in batches:
            for portion in portions(texts):
                ids = [own.encode(t) for t in portion]
                yield pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]})

    return run(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id``, packed token ``ids`` and the ``decoded`` text.

    Every row is encoded whole, repeated rows and null ids included; a null or empty text gives
    the begin and end ids and decodes to an empty text. Other columns are not read.
    """
    return docs.select("doc_id", encoded(F.col("text"), model_file).alias("e")).select("doc_id", "e.ids", "e.decoded")


def default_model_file() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    rows = encode_documents(read_table(spark, tables_dir, "documents"), model_file or default_model_file())
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
