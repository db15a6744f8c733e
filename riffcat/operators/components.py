"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest of them, until all edges lead to the smallest node of their
    component. Edges are written to the shared folder after each round, so a lost executor costs one round at most. Repeated edges and loops do no harm.
    """
    def store(df: DataFrame) -> DataFrame:
        path = run_dir(df.sparkSession, "component-edges")
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    def hang(pairs: DataFrame) -> DataFrame:
        """``pairs`` of a node and its neighbour, with the smallest of a node's neighbours and itself."""
        least = pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        return pairs.join(least, "node")

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).where("node is not null").distinct()
    rows = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := digest(rows)) != before:
        before = now
        both = rows.select(F.col("a").alias("node"), F.col("b").alias("near")).union(rows.select("b", "a"))
        large = hang(both).where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
        small = hang(large.select(F.col("a").alias("node"), F.col("b").alias("near")))
        rows = store(small.select(F.col("near").alias("a"), F.col("least").alias("b")).union(small.select("node", "least")).where("a != b").distinct())
    return nodes.join(rows.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
