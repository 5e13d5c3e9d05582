"""Exact search of the largest inner products, tile by tile.

Queries and candidates meet in groups of bounded size.  A group multiplies its
queries with its candidates in tiles, keeps each query's best of every tile,
and returns one short list per query.  The lists are then merged level by
level, each level taking a fixed number of lists, so no query's candidates
ever meet in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pnlscope.session import ship_package

TILE = 1024
CANDIDATES_PER_GROUP = 4096
QUERIES_PER_GROUP = 8192
MERGED_LISTS = 8

_FOUND = "query_id long, vec_id long, score {kind}, node long"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of each id with a non-empty vector of finite numbers only.

    Of rows that repeat a ``vec_id``, the one with the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                              F.col("embedding").cast("array<float>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of a double matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_of_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest scores of each row, ties to the smaller column."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        row, column = np.nonzero(scores >= least[:, None])
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    begin = np.searchsorted(row, np.arange(scores.shape[0]))
    kept = np.arange(len(row)) - begin[row] < k
    return row[kept], column[kept]


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products in double precision, the same whatever else is in the tile."""
    return np.einsum("qd,cd->qc", queries, candidates)


def whole_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they stay below 2**53."""
    return queries @ candidates.T


def group_search(k: int, products, prepare=lambda x: x, whole: bool = False):
    """Search one group: rows with ``is_query`` look through the candidates that share a leaf."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        asks = table.column("is_query").combine_chunks().to_numpy(zero_copy_only=False)
        node = table.column("node")[0].as_py()
        ids = table.column("vec_id").to_numpy()
        vectors = prepare(matrix(table.column("embedding")))
        leaves = table.column("leaves").combine_chunks()
        row_of_leaf = np.repeat(np.arange(len(ids)), np.diff(leaves.offsets.to_numpy()))
        leaf = leaves.flatten().to_numpy()
        found = [(ids[:0], ids[:0], np.zeros(0))]
        for one in np.unique(leaf):
            rows = row_of_leaf[leaf == one]
            queries, candidates = rows[asks[rows]], rows[~asks[rows]]
            for a in range(0, len(queries), TILE):
                for b in range(0, len(candidates), TILE):
                    q, c = queries[a:a + TILE], candidates[b:b + TILE]
                    scores = products(vectors[q], vectors[c])
                    scores[ids[q][:, None] == ids[c][None, :]] = -np.inf
                    row, column = best_of_tile(scores, k)
                    row, column = row[keep := scores[row, column] > -np.inf], column[keep]
                    found.append((ids[q[row]], ids[c[column]], scores[row, column]))
        query, near, score = map(np.concatenate, zip(*found))
        order = np.lexsort((near, -score, query))
        query, near, score = query[order], near[order], score[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.table({"query_id": query[kept], "vec_id": near[kept],
                         "score": score[kept].astype(np.int64) if whole else score[kept],
                         "node": np.full(int(kept.sum()), node, np.int64)})
    return run


def merge_lists(found: DataFrame, k: int, nodes: int) -> DataFrame:
    """Merge per-query lists of ``nodes`` groups, a few at a time, into ``query_id, rank, vec_id, score``."""
    while True:
        nodes = -(-nodes // MERGED_LISTS)
        best = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "vec_id")
        found = (found.withColumn("node", F.floor(F.col("node") / MERGED_LISTS))
                 .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))
        if nodes <= 1:
            return found.select("query_id", "rank", "vec_id", "score")


def search_inner_products(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int,
                          whole: bool = False) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both tables hold ``vec_id, embedding`` as from ``usable_vectors``; a query
    never finds its own id, and vectors of different length never meet.  With
    ``whole``, each component ``x`` counts as ``floor(64 * x)``.  Returns
    ``query_id, rank, vec_id, score``; equal scores go by the smaller
    ``vec_id``.
    """
    ship_package(spark)
    cells = candidates.count() // CANDIDATES_PER_GROUP + 1
    blocks = queries.count() // QUERIES_PER_GROUP + 1
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    common = ["vec_id", "embedding", F.size("embedding").alias("length"), F.array(F.lit(0)).alias("leaves")]
    rows = (queries.select(*common, F.lit(True).alias("is_query"), share(blocks).alias("block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))).alias("node"))
            .unionByName(candidates.select(
                *common, F.lit(False).alias("is_query"), share(cells).alias("node"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))))
    search = (group_search(k, whole_products, lambda x: np.floor(64 * x), True) if whole
              else group_search(k, inner_products))
    found = rows.groupBy("length", "block", "node").applyInArrow(
        search, _FOUND.format(kind="long" if whole else "double"))
    return merge_lists(found, k, cells)


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best whole-number matches of every twentieth vector among all vectors."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return search_inner_products(spark, vectors.filter("vec_id % 20 = 0"), vectors, 20, whole=True)
