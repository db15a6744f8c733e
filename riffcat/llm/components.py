"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.llm.stored import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its smallest node.

    A distributed union-find: each node takes the smallest root among its own and its neighbours', then the root of that root, until nothing
    changes. Roots are written to the shared folder after each round. Both sides of each join are plain shuffles of stored rows,
    so Spark can split the rows of a node with very many neighbours. Loops and repeated edges do no harm.
    """
    both = store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    roots = store(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hooked = store(roots.join(near, "node").select("node", F.least("root", "near").alias("root"), (F.col("near") < F.col("root")).alias("moved")), "roots")
        above = hooked.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = store(hooked.join(above, "root").select("node", F.col("above").alias("root"), (F.col("moved") | (F.col("above") < F.col("root"))).alias("moved")), "roots")
        roots = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return roots.withColumnRenamed("root", "component")
