from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerlake.llm import simhash
from ledgerlake.llm.components import components


def _fingerprint(text):
    """The definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(nodes, near):
    """Least node reachable from each node, by flooding."""
    root = {}
    for start in sorted(nodes):
        todo = [start] if start not in root else []
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += [n for n in nodes if n not in root and near(node, n)]
    return root


def test_links_are_all_pairs_within_the_distance(spark):
    rng = random.Random(3)
    values = {0, 2**64 - 1, 15, 2**63}
    for _ in range(25):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(7) for _ in range(3)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for distance in (0, 1, 4):
        got = {(r.a, r.b) for r in simhash.links(rows, distance).collect()}
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
        assert got == want


def test_keys_are_not_broadcast(spark, scratch):
    """The keys of a small file of fingerprints can be more than a driver holds."""
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(scratch)
    assert "Broadcast" not in simhash.links(spark.read.parquet(scratch))._jdf.queryExecution().executedPlan().toString()


def test_groups_equal_the_definition(spark, documents, folder):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(90, None), (91, ""), (92, "  \n"), (93, "One two"), (94, "one\tTWO"), (95, "É é"), (None, "one two")]
    for group in range(12):
        base = [rng.choice(words) for _ in range(150)]
        for copy in range(5):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(len(text))] = "changed"
            rows.append((group * 5 + copy, " ".join(text)))
    rows += [rows[7], (96, "long text " * 20_000)]
    docs = documents(rows).withColumn("component_id", F.lit("mine"))
    got = simhash.near_duplicate_groups(spark, folder(documents=docs)).collect()
    assert len(got) == len(rows)
    prints = {i: _fingerprint(t) for i, t in rows if i is not None}
    roots = _roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    for r in got:
        own = 93 if r.doc_id is None else r.doc_id
        assert (r.fingerprint, r.component_id) == (f"{prints[own]:016x}", roots[own])
    kept = simhash.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    rows = [(b, a) for a, b in chain] + star + star + [(5, 5), (-3, 160)]
    got = {r.node: r.root for r in components(spark.createDataFrame(rows, "a bigint, b bigint")).collect()}
    assert got == {i: -3 for i in range(100, 161)} | {i: 7 for i in range(200, 260)}


def test_empty_table(spark, documents):
    assert simhash.near_duplicates(documents([])).count() == 0
