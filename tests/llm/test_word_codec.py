from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import word_codec

# Made-up texts.
TEXTS = [
    "", None, " \t\n", "The theory of everything, explained.", "don't WE'LL they'd x's", "tab\tand\nline\x0bfeed", "\x00 nul \x1c sep",
    "<|endoftext|>", "a<|startoftext|>b's <|end of text|>", "字字龘 😀🏽 é é ﬁ 　x İΣ Σ", "a" * 3000, "antidisestablishmentarianism" * 50,
    "word " * 20_000, "</w> a</w> 12.5% __init__", "theo then the they them",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_codec.default_model_file())


def test_ids_and_text_equal_the_library(spark, documents, folder, library):
    docs = documents(list(enumerate(TEXTS)) + [(None, "no id"), (3, TEXTS[3])]).withColumn("ids", F.lit("mine"))
    rows = word_codec.encode_documents(docs, word_codec.default_model_file()).collect()
    assert len(rows) == len(TEXTS) + 2
    digests = {r.doc_id: r for r in word_codec.token_digests(spark, folder(documents=docs)).collect()}
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)
        digest = digests[row.doc_id]
        assert digest.n_tokens == len(want)
        assert digest.ids_sha256 == hashlib.sha256(row.ids).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


def test_random_texts_equal_the_library_whatever_is_remembered(library, monkeypatch):
    monkeypatch.setattr(word_codec, "REMEMBERED_CHARS", 500)
    codec, rng = word_codec.WordCodec(word_codec.default_model_file()), random.Random(3)
    letters = "aabbeeéß'stdrevml  \t\ń \x85 0९<|endoftext>ﬁ字😀‍"
    for _ in range(200):
        texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(20)]
        assert [np.frombuffer(i, "<u4").tolist() for i in codec.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_shared_prefixes_are_encoded_once():
    """Every place where a token is accepted is one node of the trie."""
    codec, accepted = word_codec.WordCodec(word_codec.default_model_file()), []

    class Counted(dict):
        def __missing__(self, pair):
            return codec._compatible(pair)

        def __getitem__(self, pair):
            accepted.append(fits := super().__getitem__(pair))
            return fits

    codec.compatible = Counted()
    codec.encode_words({"there", "therefore", "thereby", "them"})
    assert sum(accepted) == len({w[:k] for w in ("therE", "thereforE", "therebY", "theM") for k in range(1, len(w) + 1)})


def test_empty_table(spark, documents):
    assert word_codec.encode_documents(documents([]), word_codec.default_model_file()).count() == 0
