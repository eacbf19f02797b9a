"""Exact search for the vectors with the largest inner products, by ball trees.

The vectors are dealt into shards of bounded size. In each shard a ball tree is built, and a query
descends it in the order of the nodes' upper bounds on the inner product, until no node can beat
its k-th best score. Queries first search one shard each; the k-th score found there is shared
with the search of all other shards, which then starts with most nodes already ruled out.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage
from ledgerlake.sources.tables import read_table

NEIGHBOURS = 5
# A component x becomes floor(SCALE * x).
SCALE = 256
# Vectors of a shard and queries of a block, on average; a task holds one of each.
SHARD_VECTORS = 4_096
BLOCK_QUERIES = 4_096
LEAF_VECTORS = 64
FOUND = "query_row bigint, query_id bigint, row bigint, vec_id bigint, score bigint"


class BallTree:
    """Nodes hold a range of the reordered vectors, and a ball around them."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((rows, ids))
        self.ids, self.rows, self.vectors = ids[order], rows[order], vectors[order]
        self.ranges, self.children, self.centres, self.radii, self.first_ids = [], [], [], [], []
        todo = [(0, len(ids), None)]
        while todo:
            start, end, parent = todo.pop()
            node, own = len(self.ranges), self.vectors[start:end]
            centre = own.mean(axis=0)
            away = np.sqrt(((own - centre) ** 2).sum(axis=1))
            self.ranges.append((start, end))
            self.children.append([])
            self.centres.append(centre)
            self.radii.append(away.max())
            self.first_ids.append(int(self.ids[start:end].min()))
            if parent is not None:
                self.children[parent].append(node)
            if end - start > LEAF_VECTORS:
                # Split at the median along the line between two vectors far apart.
                far = own[away.argmax()]
                other = own[((own - far) ** 2).sum(axis=1).argmax()]
                place = np.argsort(own @ (far - other), kind="stable")
                for part in (self.ids, self.rows, self.vectors):
                    part[start:end] = part[start:end][place]
                middle = (start + end) // 2
                todo += [(start, middle, node), (middle, end, node)]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For every query and node, a whole number that no inner product in the node exceeds."""
        reach = np.sqrt((queries**2).sum(axis=1))[:, None] * self.radii[None]
        bound = queries @ self.centres.T + reach
        return np.floor(bound + 1e-9 * (np.abs(bound) + reach) + 1e-6)

    def search(self, query: np.ndarray, row: int, bounds: np.ndarray, k: int, least: float) -> list[tuple[int, int, int]]:
        """The ``k`` best (score, -id, -row) other than ``row`` itself, best first, without those
        that score under ``least``."""
        best: list[tuple[int, int, int]] = []
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if -bound < least or len(best) == k and (-bound, -self.first_ids[node]) < best[0][:2]:
                if -bound < least:
                    break
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bounds[child], child))
                continue
            start, end = self.ranges[node]
            scores = self.vectors[start:end] @ query
            for i in np.flatnonzero(scores >= least).tolist():
                if self.rows[start + i] != row:
                    item = (int(scores[i]), -int(self.ids[start + i]), -int(self.rows[start + i]))
                    if len(best) < k:
                        heapq.heappush(best, item)
                    else:
                        heapq.heappushpop(best, item)
            if len(best) == k:
                least = max(least, best[0][0])
        return sorted(best, reverse=True)


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search one shard for one block of queries."""

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            tree = BallTree(vectors["vec_id"].to_numpy(), vectors["row"].to_numpy(), np.array(vectors["vector"].tolist(), dtype=np.float64))
            points = np.array(queries["vector"].tolist(), dtype=np.float64)
            bounds = tree.bounds(points)
            for i, q in enumerate(queries.itertuples(index=False)):
                for score, vec_id, row in tree.search(points[i], q.row, bounds[i], k, q.least):
                    found.append((q.row, q.vec_id, -row, -vec_id, score))
        return pd.DataFrame(found, columns=["query_row", "query_id", "row", "vec_id", "score"])

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """For every row that ``is_query`` picks, the ``k`` other rows with the largest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; components become whole numbers first, so scores
    are exact. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. Rows whose id or vector is null or empty, or holds a null or a component that is
    not finite, take no part; rows that repeat an id are rows of their own; vectors of different
    lengths are not compared. Other columns are not read.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    valid = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = stage(
        spark,
        valid.select("vec_id", F.monotonically_increasing_id().alias("row"), whole.alias("vector"), F.size("embedding").alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks")),
        "vectors",
    )
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asks")).first()
    shards, blocks = math.ceil(counts["all"] / SHARD_VECTORS) or 1, math.ceil(counts["asks"] / BLOCK_QUERIES) or 1
    deal = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "shard", "block"]
    stored = rows.select("vec_id", "row", "vector", "length", deal(shards, 1).alias("shard"), every(blocks).alias("block"))
    asked = rows.filter("asks").select("vec_id", "row", "vector", "length", deal(blocks, 2).alias("block"))
    home = F.col("block") % shards

    def search(queries: DataFrame, among: DataFrame) -> DataFrame:
        return among.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_searcher(k), FOUND)

    first = stage(spark, search(asked.withColumns({"shard": home, "least": F.lit(float("-inf"))}), stored.filter(F.col("shard") == home)), "first-shard")
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    shared = first.groupBy(F.col("query_row").alias("row")).agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("kth"))
    informed = stage(spark, asked.join(shared, "row", "left").withColumn("least", F.coalesce("kth", F.lit(float("-inf")))).drop("kth"), "informed-queries")
    others = informed.withColumn("shard", every(shards)).filter(F.col("shard") != home)
    rest = search(others, stored.filter(F.col("shard") != home))
    return _best(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other embeddings of every fiftieth one, searched among all."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
