from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import repeated_spans


def _by_hand(rows, length):
    """Count every window, then mark the bytes of those seen twice."""
    texts, seen = [(i, (t or "").encode()) for i, t in rows], {}
    for _, t in texts:
        for s in range(len(t) - length + 1):
            seen[t[s : s + length]] = seen.get(t[s : s + length], 0) + 1
    want = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if seen[t[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        want.append((str(i), len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(want)


def _rows(length):
    rng = random.Random(length)
    letters = "abcdefgh é"
    make = lambda n: "".join(rng.choices(letters, k=n))
    base = make(6 * length)
    rows = [(0, None), (1, ""), (2, "short"), (3, base), (None, base), (3, base), (4, "a" * (3 * length)), (5, "ab" * length), (6, make(length))]
    for i in range(10, 40):
        start, size = rng.randrange(4 * length), rng.randrange(length - 3, 2 * length)
        text = make(rng.randrange(2 * length)) + base[start : start + size] + make(rng.randrange(2 * length))
        if i % 3 == 0:
            k = rng.randrange(len(base))
            text += base[:k] + "X" + base[k + 1 :]
        rows.append((i, text))
    return [*rows, (50, make(70_000) + base), (51, rows[-1][1] * 2)]


@pytest.mark.parametrize("length", [400, 24, 3])
def test_equals_counting_every_window(spark, documents, length):
    rows = _rows(length) if length > 3 else [(1, "abcabc"), (2, "xxxx"), (3, "éé"), (4, "zab"), (5, "cab")]
    docs = documents(rows).withColumn("start", F.lit("mine")).withColumn("key", F.lit(0))
    got = [
        (str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest())
        for r in repeated_spans.remove_repeats(docs, length).collect()
    ]
    assert sorted(got) == _by_hand(rows, length)


def test_digests_of_a_table(spark, documents, folder):
    rows = _rows(400)
    got = repeated_spans.removed_repeats(spark, folder(documents=documents(rows))).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == _by_hand(rows, 400)


def test_empty_table(spark, documents):
    assert repeated_spans.remove_repeats(documents([])).count() == 0
