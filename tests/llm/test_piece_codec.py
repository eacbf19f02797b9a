from __future__ import annotations

import hashlib

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from ledgerlake.llm import piece_codec

TEXTS = [
    "", None, " ", "  two  spaces ", "The theory of everything, explained.", "tab\tand\nline", "\x00 nul", "▁▁ mark▁s",
    "<s></s><0x41><unk>", "字字龘 😀🏽 é é ﬁ 　x", "a" * 3000, " " * 200, "antidisestablishmentarianism" * 50, "word " * 20_000,
]


def test_ids_and_text_equal_the_library(spark, documents, folder):
    model_file = piece_codec.default_model_file()
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = documents(list(enumerate(TEXTS)) + [(None, "no id"), (3, TEXTS[3])]).withColumn("ids", F.lit("mine"))
    rows = piece_codec.encode_documents(docs, model_file).collect()
    assert len(rows) == len(TEXTS) + 2
    digests = {r.doc_id: r for r in piece_codec.token_digests(spark, folder(documents=docs)).collect()}
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        want = model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == model.decode(want)
        digest = digests[row.doc_id]
        assert digest.n_tokens == len(want)
        assert digest.ids_sha256 == hashlib.sha256(row.ids).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


def test_empty_table(spark, documents):
    assert piece_codec.encode_documents(documents([]), piece_codec.default_model_file()).count() == 0
