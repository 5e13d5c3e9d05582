"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlscope.llm.staging import stage


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a long, b long``) to the smallest node it can reach.

    Returns ``id, root`` for each node that has an edge to another node.  Each
    step hooks the neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones, until every component is a star.  Only
    minima and edges are shuffled; a node with millions of edges is
    pre-aggregated and its join is split by adaptive execution.  The edge
    table of each step is written to the shared checkpoint folder.
    """
    def state(df: DataFrame) -> tuple:
        row = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        return tuple(row)

    links = stage(spark, edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.join(low, "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        hooked = larger.join(low, "a")
        links = stage(spark, hooked.select("a", F.col("low").alias("b")).unionByName(
            hooked.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .filter("a != b").distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
