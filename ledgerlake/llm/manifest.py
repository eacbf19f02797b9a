"""A Merkle tree over all documents, with a witness for each that proves it belongs to the corpus.

Every document is a leaf. The leaves of a language form a tree of their own, ordered by id, and the
languages' roots form the trunk above them. Eight nodes in a row make a parent.

Leaves are appended to blocks of whole subtrees, one block per group of rows, so blocks close
independently on the cluster and none depends on how rows were partitioned. A leaf's witness starts
as a partial one: the open run of siblings that it joined. All members of a run share it, so every
sibling that completes later extends the witness of everything below. The roots of closed blocks
are appended to the next layer of blocks in the same way, until a single root remains; their
witnesses then continue those of the leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.staging import stage

FANOUT = 8
# Layers of a block, which so has at most 4,096 leaves.
BLOCK_LAYERS = 4
BLOCK = FANOUT**BLOCK_LAYERS
DIGEST_CHARS = 64


class Node:
    """A digest, and the run of siblings that it joined."""

    __slots__ = ("digest", "run", "place", "path")

    def __init__(self, digest: str):
        self.digest, self.run, self.place, self.path = digest, None, 0, None


class Run:
    """Up to eight siblings. Once complete it has their digests in a row and their parent."""

    __slots__ = ("nodes", "digests", "parent")

    def __init__(self):
        self.nodes, self.digests, self.parent = [], "", None


class OpenTree:
    """A tree that grows by one leaf at a time."""

    def __init__(self, layers: int):
        self.layers, self.open = layers, [Run() for _ in range(layers + 1)]

    def append(self, digest: str, layer: int = 0) -> Node:
        """Add a node to the open run of a layer; completes the run if that was its last place."""
        node, run = Node(digest), self.open[layer]
        node.run, node.place = run, len(run.nodes)
        run.nodes.append(node)
        if len(run.nodes) == FANOUT and layer < self.layers:
            self._complete(layer)
        return node

    def _complete(self, layer: int) -> None:
        run, self.open[layer] = self.open[layer], Run()
        run.digests = "".join([node.digest for node in run.nodes])
        run.parent = self.append(sha256(run.digests.encode()).hexdigest(), layer + 1)

    def close(self) -> str:
        """Complete the runs that are still open, from the leaves up; returns the root's digest."""
        for layer in range(self.layers):
            if self.open[layer].nodes:
                self._complete(layer)
        return self.open[self.layers].nodes[0].digest

    def witness(self, node: Node) -> tuple[list[str], list[str]]:
        """Digests before and after the node and each of its ancestors, up to the closed root."""
        if node.path is None:
            run = node.run
            if run.parent is None:
                node.path = [], []
            else:
                before, after = self.witness(run.parent)
                at = node.place * DIGEST_CHARS
                node.path = [run.digests[:at], *before], [run.digests[at + DIGEST_CHARS :], *after]
        return node.path


def _grown(block: pd.DataFrame) -> tuple[OpenTree, list[Node]]:
    """A tree with a block's nodes appended in order, closed."""
    size, layers = int(block["size"].iloc[0]), 0
    while layers < BLOCK_LAYERS and FANOUT**layers < size:
        layers += 1
    tree = OpenTree(layers)
    nodes = [tree.append(digest) for digest in block["digest"]]
    tree.close()
    return tree, nodes


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` by the ``order`` columns, and the tree's ``size``.

    The rows are sorted across partitions. Places come from the row's number in its partition and
    the counts of the partitions before it, so no task sees a whole tree.
    """
    spark, part = rows.sparkSession, F.shiftright("row", 33).alias("part")
    keys = [F.col(c) for c in ("tree", *order)]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    ordered = stage(spark, ordered, "ordered-nodes")
    counts = ordered.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    placed = ordered.withColumn("part", part).join(stage(spark, counts, "node-counts"), ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """Close every block of the nodes; its root is a node of the next layer of blocks."""

    def close(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        tree, _ = _grown(block.sort_values("place"))
        size = -(-int(block["size"].iloc[0]) // BLOCK)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [size], "digest": [tree.close()]})

    return _blocks(nodes.select("tree", "place", "size", "digest")).applyInPandas(close, "tree string, place bigint, size bigint, digest string")


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those roots' blocks, and so on until each
    tree has a single one."""
    layers, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(layers) == 1 or largest > 1:
        layers.append(stage(nodes.sparkSession, _block_roots(layers[-1]), "block-roots"))
        largest = -(-largest // BLOCK)
    return layers


def _witnessed(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add every node's witness: within its block, then that of the block's root in ``above``, whose
    other columns are added too."""
    further = [f for f in above.schema.fields if f.name not in ("tree", "place", "before", "after")]
    path = [T.StructField(name, T.ArrayType(T.StringType())) for name in ("before", "after")]
    schema = T.StructType([*nodes.schema.fields, *path, *further])

    def extend(key: tuple, block: pd.DataFrame, root: pd.DataFrame) -> pd.DataFrame:
        block = block.drop(columns="block").sort_values("place")
        tree, leaves = _grown(block)
        root = root.iloc[0]
        paths = [tree.witness(leaf) for leaf in leaves]
        for at, side in enumerate(("before", "after")):
            block[side] = [[*path[at], *root[side]] for path in paths]
        return block.assign(**{f.name: root[f.name] for f in further})

    above = above.withColumnRenamed("place", "block").groupBy("tree", "block")
    return _blocks(nodes).cogroup(above).applyInPandas(extend, schema)


def leaf(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """A document's digest: SHA-256 in lowercase hex of its values, each as its length in bytes, a
    colon and the value, or ``-`` if null."""
    values = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """The tree over ``docs`` (``doc_id, source, lang, n_chars, text``), as a row per document.

    Returns ``doc_id``, its ``leaf``, the ``subroot`` of its language, the common ``root`` and its
    witness: for each layer from the leaf up, the digests ``before`` and ``after`` in its run, in a
    row. Further columns may be ``carried`` along. Leaves ascend by id, null first, and rows that
    repeat an id by digest; equal rows have equal leaves. A null language comes before all others.
    An only leaf is its language's root, and an only language's root the common one.
    """
    own = leaf(*[docs[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("digest")
    # A mark before each language keeps null apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), docs["lang"]), F.lit("")).alias("tree")
    branches = _layers(_numbered(docs.select("doc_id", tree, own, *[c.alias(n) for n, c in carried.items()]), "doc_id", "digest"))
    trunk = _layers(_numbered(branches[-1].select(F.lit("").alias("tree"), F.col("tree").alias("branch"), "digest"), "branch"))
    end = F.array().cast("array<string>")
    above = trunk[-1].select("tree", "place", end.alias("before"), end.alias("after"), F.col("digest").alias("root"))
    for nodes in reversed(trunk[:-1]):
        above = _witnessed(nodes, above)
    above = above.select(F.col("branch").alias("tree"), F.lit(0).cast("bigint").alias("place"), "before", "after", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(branches[1:-1]):
        above = _witnessed(nodes, above).select("tree", "place", "before", "after", "subroot", "root")
    rows = _witnessed(branches[0], above)
    return rows.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "before", "after", *carried)


def witness_digest(before: Column, after: Column) -> Column:
    """One digest of a whole witness: of all its digests from the leaf up, left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), "").cast("binary"), 256)


def folded(leaf_digest: Column, before: Column, after: Column) -> Column:
    """The root that a leaf leads to through a witness. It is the manifest's root only if the leaf is
    the one that the witness was made for."""
    parent = lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]).cast("binary"), 256)
    runs = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
    return F.aggregate(runs, leaf_digest, parent)
