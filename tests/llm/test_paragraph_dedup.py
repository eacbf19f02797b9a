from __future__ import annotations

import random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake import storage
from ledgerlake.llm import paragraph_dedup


def _sentences(rng, n):
    return " ".join(" ".join(rng.choices("abcdefghijklmnop", k=1)[0] * rng.randint(1, 3) + str(rng.randrange(99)) for _ in range(9)).capitalize() + "." for _ in range(n))


def test_shared_passages_are_found_and_clean_texts_left(spark, documents, folder):
    rng = random.Random(7)
    passage, line = _sentences(rng, 12), _sentences(rng, 9).replace(".", "") + "."
    edited = line.replace(line.split()[40], "edited")
    rows = [(i, _sentences(rng, 20)) for i in range(100)]
    rows += [(i, f"{_sentences(rng, 3)[:-1]} {passage} {_sentences(rng, 4)}") for i in range(100, 110)]  # inside a line
    rows += [(200, f"{_sentences(rng, 3)}\n{line}\nEnd."), (201, f"{_sentences(rng, 5)}\n{edited}\n{_sentences(rng, 2)}")]
    rows += [(300, None), (301, ""), (302, "Too few words."), (303, "Too few words."), (None, rows[5][1]), (304, "word " * 50_000), (7, rows[7][1])]
    docs = documents(rows).withColumn("start", F.lit("mine")).withColumn("node", F.lit(0))
    got = paragraph_dedup.repeated_passages_by_document(spark, folder(documents=docs)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    texts = dict(rows)
    assert by_id[100].n_repeated and not by_id[100].n_removed
    for i in range(101, 110):
        assert by_id[i].same_as == [100]
        gone = " ".join(texts[i][s.start : s.end] for s in by_id[i].removed)
        assert gone in passage and len(gone) > 0.5 * len(passage)
    assert (by_id[200].n_removed, by_id[201].n_removed, by_id[201].same_as) == (0, 1, [200])
    assert by_id[None].same_as == [5]
    clean = [i for i in range(100) if i not in (5, 7)] + [300, 301, 302, 303, 304]
    assert all(by_id[i].n_repeated == 0 for i in clean)


def test_similar_paragraphs_share_a_band():
    rng, met = random.Random(1), 0
    for _ in range(300):
        words = [str(rng.random()) for _ in range(100)]
        other = [*words[:50], "new", "newer", *words[52:]]
        similarity = len(paragraph_dedup._shingles(words) & paragraph_dedup._shingles(other)) / len(paragraph_dedup._shingles(words) | paragraph_dedup._shingles(other))
        assert 0.85 < similarity < 0.95
        met += bool(set(paragraph_dedup.band_keys(paragraph_dedup._shingles(words))) & set(paragraph_dedup.band_keys(paragraph_dedup._shingles(other))))
    assert met > 295


def test_variants_far_from_the_most_frequent_one_are_linked(spark, documents):
    keys = lambda words: set(paragraph_dedup.band_keys(paragraph_dedup._shingles(words)).tolist())
    number = lambda words: xxh64_intdigest(" ".join(words).encode()) ^ 1 << 63
    rows = []
    for family in range(400):
        base = [f"f{family}w{i}" for i in range(120)]
        # Three changed words make two variants too different from the base, but not from each other.
        far = [f"{w}x" if i % 40 == 20 else w for i, w in enumerate(base)]
        other = [*far[:40], "other", *far[41:]]
        # Only families whose variants share no band without the base, which is its centre in both ways.
        if keys(far) & keys(other) and keys(far) & keys(other) <= keys(base) and number(base) < min(number(far), number(other)):
            rows += [" ".join(words) for words in (base, base, base, far, other)]
    assert len(rows) > 20
    docs = documents(list(enumerate(rows)))
    gone = {r.doc_id for r in paragraph_dedup.repeated_passages(docs).filter("removed").collect()}
    assert gone == {i for i in range(len(rows)) if i % 5 in (1, 2, 4)}


def test_short_passages_inside_lines_are_found_whole(spark, documents):
    rng, rows, passages = random.Random(9), [], []
    for _ in range(40):
        passages.append(_sentences(rng, 6))  # 54 words
        rows += [f"{_sentences(rng, 3)} {passages[-1]} {_sentences(rng, 3)}" for _ in range(2)]
    # A paragraph is not a repeat of the sentence that makes up most of it.
    rows.append(f"{_sentences(rng, 9).replace('.', '')}. Yes.")
    found = paragraph_dedup.repeated_passages(documents(list(enumerate(rows)))).collect()
    assert {(r.doc_id, r.removed, rows[r.doc_id][r.start : r.end]) for r in found} == {(i, i % 2 == 1, passages[i // 2]) for i in range(80)}


def test_short_lines_with_a_word_more_are_linked(spark, documents):
    lines = [[f"l{i}w{j}" for j in range(12)] for i in range(3)]
    rows = ["\n".join(" ".join([*line, *more]) for line in lines) for more in ([], ["more"])]
    found = paragraph_dedup.repeated_passages(documents(list(enumerate(rows)))).collect()
    assert {(r.doc_id, r.removed, r.words) for r in found} == {(0, False, 36), (1, True, 39)}


def test_bands_do_not_stay_on_disk(spark, documents):
    rng = random.Random(4)
    docs = documents([(i, "\n".join(" ".join(str(rng.randrange(10**9)) for _ in range(12)) for _ in range(200))) for i in range(100)])
    before = storage.data_bytes(spark, storage.checkpoint_root(spark))
    assert paragraph_dedup.repeated_passages(docs).count() == 0
    # Two tables of places remain. The bands of each paragraph were six numbers in two tables more.
    assert storage.data_bytes(spark, storage.checkpoint_root(spark)) - before < 100 * 200 * 2 * 6 * 8


def test_empty_table(spark, documents):
    assert paragraph_dedup.passages_by_document(documents([])).count() == 0
