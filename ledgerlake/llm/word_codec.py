"""BPE encoding of words through a trie that shares their prefixes, and decoding.

A BPE model gives every prefix of a word exactly one encoding, so each node of a trie of words has
one last token: the vocabulary token that ends there and is compatible with the last token of the
node where it starts (merging the characters of both on their own gives back the same two tokens).
The distinct words of a batch go into a trie, which is walked depth first with the last tokens of
the current path at hand. What words have in common is so encoded once, and a word's ids are read
backwards off its path.

Models mark a word's last character (``</w>``), so that character is a letter of its own here.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.memo import Memo
from ledgerlake.llm.portions import portions
from ledgerlake.sources.tables import read_table

# Packed token ids: little-endian unsigned 32-bit integers, the layout training shards use.
ID = np.dtype("<u4")
# Added to the code of a word's last character; the models' byte letters lie far below it.
LAST = 0x1000
# Text between ASCII white space. No rule of the model looks across such space.
chunks_of = re.compile(r"[^\x20\x09-\x0D]+").findall
# Printable ASCII text without apostrophes and angle brackets has no contractions or special tokens.
# The model's letters are the characters themselves there, and its rules come down to these.
is_plain = re.compile(r"[!-&(-;=?-~]+").fullmatch
plain_words = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+").findall
PLAIN_PROBE = "".join(c + "Ab12" for c in map(chr, range(33, 127)) if is_plain(c)) + "..."
# Characters of text whose ids a worker remembers, and pairs of tokens.
REMEMBERED_CHARS = 8_000_000
REMEMBERED_PAIRS = 1_000_000


class WordCodec:
    """Encodes and decodes with one BPE model with word ends, as the tokenizers library does."""

    def __init__(self, model_file: str):
        with open(model_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.suffix or model["continuing_subword_prefix"] or model["ignore_merges"]:
            raise ValueError("only BPE models with word ends and without prefixes are supported")
        self.library = Tokenizer.from_file(model_file)
        if self._library_words(PLAIN_PROBE) != plain_words(PLAIN_PROBE.lower()):
            raise ValueError("only models that lower-case text and split it into letters, digits and signs are supported")
        self.tokens = {i: token for token, i in self.library.get_vocab().items()}
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.special = {content: np.array([i], ID).tobytes() for content, i in special.items()}
        # With a group, splitting keeps the special tokens.
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")").split if special else lambda text: [text]
        self.ids = {self._letters(token): i for token, i in model["vocab"].items()}
        self.letters = {i: token for token, i in self.ids.items()}
        self.ranks = {tuple(self._pair(*(m.split(" ") if isinstance(m, str) else m))): rank for rank, m in enumerate(model["merges"])}
        self.sizes = {i: len(token) for token, i in self.ids.items()}
        self.longest = max(self.sizes.values())
        self.packed = {i: np.array([i], ID).tobytes() for i in self.letters}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (1 - len(token), i))
        self.automaton.make_automaton()
        self.compatible = Memo(self._compatible, REMEMBERED_PAIRS)
        self._forget()

    def _forget(self) -> None:
        """Start afresh with the ids of chunks and of their words. No word holds a whole special
        token: the model's pattern would have split it."""
        self.known: dict[str, bytes] = {}
        self.words, self.known_chars = dict(self.special), 0

    def _letters(self, token: str) -> str:
        """A token with its word end folded into its last letter."""
        word = token.removesuffix(self.suffix)
        return token if word in ("", token) else word[:-1] + chr(ord(word[-1]) + LAST)

    def _pair(self, left: str, right: str) -> tuple[str, str]:
        return self._letters(left), self._letters(right)

    def _merge(self, letters: str) -> list[str]:
        """Plain BPE on a short text: join the best-ranked pair, the leftmost on ties."""
        parts = list(letters)
        while True:
            pairs = [(self.ranks[pair], k) for k, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _compatible(self, pair: tuple[int | None, int]) -> bool:
        """Whether the second token can follow the first; None stands for the start of the word."""
        kept = [self.letters[i] for i in pair if i is not None]
        return self._merge("".join(kept)) == kept

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of words given in the model's letters, each found on one walk of their trie."""
        trie = ahocorasick.Automaton()
        for word in words:
            trie.add_word(word[:-1] + chr(ord(word[-1]) + LAST), word)
        # last[k] is the last token of the current path's first k letters.
        found, path, last, compatible, sizes, packed = {}, "", [None], self.compatible, self.sizes, self.packed
        for letters, word in trie.items():
            shared = len(os.path.commonprefix((path, letters)))
            del last[shared + 1 :]
            # Tokens that end beyond the shared letters; exactly one of those at each place fits.
            done = shared - 1
            for end, (before, token) in self.automaton.iter(letters, max(0, shared - self.longest)):
                if end > done and compatible[last[end + before], token]:
                    last.append(token)
                    done = end
            path, ids, at = letters, [], len(letters)
            while at:
                ids.append(packed[last[at]])
                at -= sizes[last[at]]
            found[word] = b"".join(reversed(ids))
        return found

    def _library_words(self, text: str) -> list[str]:
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def _parts(self, chunk: str) -> list[str]:
        """A chunk's words in the model's letters, and its special tokens as they are."""
        if is_plain(chunk):
            words = plain_words(chunk.lower())
            # Most chunks are a word as they stand; one string then serves both memories.
            return [chunk] if words == [chunk] else words
        parts = []
        for place, text in enumerate(self.split_special(chunk)):
            if place % 2:
                parts.append(text)
            elif text:
                parts += self._library_words(text)
        return parts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of whole texts, without begin and end tokens."""
        split = [chunks_of(text) for text in texts]
        if self.known_chars > REMEMBERED_CHARS:
            self._forget()
        new = [(chunk, self._parts(chunk)) for chunk in set().union(*split).difference(self.known)]
        words = self.words
        words |= self.encode_words({part for _, parts in new for part in parts}.difference(words))
        for chunk, parts in new:
            self.known[chunk] = words[parts[0]] if len(parts) == 1 else b"".join([words[part] for part in parts])
            self.known_chars += len(chunk)
        known = self.known.__getitem__
        return [b"".join(map(known, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The ids' tokens with a space between them; the model has no other rule for decoding."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, ID).tolist()))


@lru_cache(maxsize=2)
def codec(model_file: str) -> WordCodec:
    """The worker's codec for a model file, built once."""
    return WordCodec(model_file)


def encoded(text: Column, model_file: str) -> Column:
    """Struct of ``ids`` (packed token ids) and ``decoded`` (the text those ids give back).
    Null counts as empty."""

    @F.pandas_udf("ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model_file)
        for texts in batches:
            for portion in portions(texts):
                ids = own.encode(portion)
                yield pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]})

    return run(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id``, packed token ``ids`` and the ``decoded`` text.

    Every row is encoded whole, repeated rows and null ids included; a null or empty text, or one of
    white space, gives no ids and decodes to an empty text. The strings of special tokens stand for
    those tokens. Other columns are not read.
    """
    return docs.select("doc_id", encoded(F.col("text"), model_file).alias("e")).select("doc_id", "e.ids", "e.decoded")


def default_model_file() -> str:
    """The BPE model with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    rows = encode_documents(read_table(spark, tables_dir, "documents"), model_file or default_model_file())
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
