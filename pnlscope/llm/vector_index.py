"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed in its
leaf.  A query walks the tree best bin first: a priority queue always opens
the branch whose centre has the largest inner product with the query, and
yields leaves in that order.  How many leaves to visit is measured: for some
vectors the exact neighbours are searched among all rows, and the number of
visits is widened until the wanted share of them lies in visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.llm.vectors import (CANDIDATES_PER_GROUP, group_search, inner_products, matrix,
                                  merge_lists, search_inner_products, usable_vectors)
from pnlscope.session import ship_package

SAMPLE = 20_000  # most vectors the tree is fitted on
PROBES = 200  # most vectors whose exact neighbours set the number of visits
BRANCHES = 8
LEAF = 64  # sampled vectors in a leaf


class Tree:
    """Centres of the branches of each inner node; a branch leads to a node or, if negative, a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self._rng = np.random.default_rng(seed)
        self.top = self._grow(sample)

    def _grow(self, rows: np.ndarray) -> int:
        if len(rows) > LEAF:
            centres, label = self._split(rows)
            if len(centres) > 1:
                branches = [self._grow(rows[label == k]) for k in range(len(centres))]
                self.nodes.append((centres, branches))
                return len(self.nodes) - 1
        self.leaves += 1
        return -self.leaves

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centres = np.unique(rows[self._rng.choice(len(rows), BRANCHES, replace=False)], axis=0)
        for _ in range(12):
            label = nearest(rows, centres)
            used = np.unique(label)
            centres = np.stack([rows[label == k].mean(axis=0) for k in used])
        label = nearest(rows, centres)
        used, label = np.unique(label, return_inverse=True)
        return centres[used], label

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector, from 0."""
        leaf = np.zeros(len(rows), np.int32)
        waiting = [(self.top, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if node < 0:
                leaf[own] = -node - 1
            elif len(own):
                centres, branches = self.nodes[node]
                label = nearest(rows[own], centres)
                waiting += [(b, own[label == k]) for k, b in enumerate(branches)]
        return leaf

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, self.top)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -node - 1
                continue
            centres, branches = self.nodes[node]
            for near, branch in zip((centres @ query).tolist(), branches):
                heapq.heappush(queue, (-near, branch))


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def visits_needed(tree: Tree, queries: np.ndarray, leaves: list[np.ndarray], recall: float) -> int:
    """The fewest leaves to visit so that ``recall`` of all true neighbours lie in them."""
    ranks = []
    for query, own in zip(queries, leaves):
        order = np.empty(tree.leaves, np.int64)
        order[np.fromiter(tree.walk(query), np.int64)] = np.arange(tree.leaves)
        ranks.append(order[own])
    ranks = np.sort(np.concatenate([*ranks, np.zeros(0, np.int64)]))
    return int(ranks[int(np.ceil(recall * len(ranks))) - 1]) + 1 if len(ranks) else tree.leaves


def _file(tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.file(matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)],
                                                 [*batch.schema.names, "leaf"])
    return run


def leaves_to_visit(tree: Tree, query: np.ndarray, visits: int, held: np.ndarray, k: int) -> list[int]:
    """The first ``visits`` leaves of the walk, and further ones until they hold more than ``k`` vectors."""
    leaves, found = [], 0
    for leaf in tree.walk(query):
        if len(leaves) >= visits and found > k:
            break
        leaves.append(leaf)
        found += int(held[leaf])
    return leaves


def _visit(tree: Tree, visits: int, held: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [leaves_to_visit(tree, query, visits, held, k) for query in matrix(batch.column("embedding"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "leaves"])
    return run


def nearest_neighbours(spark: SparkSession, queries: DataFrame, vectors: DataFrame, k: int,
                       recall: float = 0.95) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for every query.

    Both tables hold ``vec_id, embedding`` as from ``usable_vectors``, which
    makes one row of repeated ids.  Zero vectors take no part, and a query
    never finds its own id.  The tree holds vectors of the most frequent
    length; those of another length are compared with all of their length.
    ``recall`` is the share of true neighbours that the visited leaves held in
    the calibration.  Returns ``query_id, rank, vec_id, score`` with exact
    scores, ``k`` rows for each query or one for every other vector of its
    length if there are fewer; equal scores go by the smaller ``vec_id``.
    Empty tables give no rows.  At most ``SAMPLE`` vectors reach the driver,
    to fit the tree.
    """
    ship_package(spark)
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 0
    some, usual = F.exists("embedding", lambda x: x != 0), F.size("embedding") == length
    vectors, queries = vectors.filter(some), queries.filter(some)
    others = vectors.filter(~usual)
    apart = [search_inner_products(spark, queries.filter(~usual), others, k)] if not others.isEmpty() else []
    vectors, queries = vectors.filter(usual), queries.filter(usual)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    tree = Tree(matrix(sample.column("embedding")))
    filed = vectors.mapInArrow(_file(tree), "vec_id long, embedding array<float>, leaf int")

    probes = spark.createDataFrame(sample.slice(0, PROBES), "vec_id long, embedding array<float>")
    truth = (search_inner_products(spark, probes, vectors, k)
             .join(filed.select("vec_id", "leaf"), "vec_id")
             .groupBy("query_id").agg(F.collect_list("leaf").alias("leaves")).collect())
    leaves = {row["query_id"]: np.array(row["leaves"]) for row in truth}
    asked = [i for i, v in enumerate(sample.column("vec_id").to_pylist()[:PROBES]) if v in leaves]
    visits = visits_needed(tree, matrix(sample.column("embedding").take(pa.array(asked, pa.int64()))),
                           [leaves[sample.column("vec_id")[i].as_py()] for i in asked], recall)

    # Leaves are shelved together up to a group's size; a fuller leaf is cut into pieces.
    sizes = filed.groupBy("leaf").count().collect()
    shelf_of, shelves, room = {}, 0, 0
    for row in sorted(sizes, key=lambda r: r["leaf"]):
        pieces = -(-row["count"] // CANDIDATES_PER_GROUP)
        if pieces > 1 or row["count"] > room:
            shelf_of[row["leaf"]] = (shelves, pieces)
            shelves, room = shelves + pieces, CANDIDATES_PER_GROUP - row["count"] if pieces == 1 else 0
        else:
            shelf_of[row["leaf"]] = (shelves - 1, 1)
            room -= row["count"]
    places = spark.createDataFrame([(leaf, at, n) for leaf, (at, n) in shelf_of.items()],
                                   "leaf int, shelf long, pieces long")
    held = (filed.join(places, "leaf")
            .select("vec_id", "embedding", F.lit(False).alias("is_query"), F.array("leaf").alias("leaves"),
                    (F.col("shelf") + F.pmod(F.xxhash64("vec_id"), "pieces")).alias("node")))
    held_by_leaf = np.zeros(tree.leaves, np.int64)
    held_by_leaf[[row["leaf"] for row in sizes]] = [row["count"] for row in sizes]
    visited = queries.mapInArrow(_visit(tree, visits, held_by_leaf, k), "vec_id long, embedding array<float>, leaves array<int>")
    asks = (visited.select("vec_id", F.explode("leaves").alias("leaf")).join(places, "leaf")
            .select("vec_id", "leaf", F.explode(F.sequence(
                F.col("shelf"), F.col("shelf") + F.col("pieces") - 1)).alias("node"))
            .groupBy("vec_id", "node").agg(F.collect_list("leaf").alias("leaves"))
            .join(queries, "vec_id")
            .select("vec_id", "embedding", F.lit(True).alias("is_query"), "leaves", "node"))
    found = held.unionByName(asks).groupBy("node").applyInArrow(
        group_search(k, inner_products), "query_id long, vec_id long, score double, node long")
    found = merge_lists(found, k, max(shelves, 1))
    return found.unionByName(apart[0]) if apart else found


def indexed_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector among all vectors."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest_neighbours(spark, vectors.filter("vec_id % 20 = 0"), vectors, 20)
