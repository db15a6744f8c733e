"""A Merkle manifest of a dataset: one digest that vouches for every row, and short proofs for single rows.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree. Up to eight neighbours share a parent. Of the levels
only every third is stored: a node between two stored levels belongs to an aligned subtree of at most 512 stored nodes, from which it is made
again when a proof needs it, and is then forgotten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffcat.llm.stored import join_groups, store
from riffcat.operators.indexing import dense_index

#: Children of a node, and the levels from one stored level to the next.
CHILDREN, STEP = 8, 3
SUBTREE = CHILDREN ** STEP
#: Letters of a digest in hexadecimal.
LETTERS = 64

PATH = "array<struct<at: int, others: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row. Each value has its length in UTF-8 bytes before it, so no two rows are written alike; ``-`` is a null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(F.concat(*map(written, values)))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(1), F.size(nodes), F.lit(CHILDREN))
    return F.transform(runs, lambda first: digest(F.array_join(F.slice(nodes, first, F.lit(CHILDREN)), "")))


def _subtrees(level: DataFrame) -> DataFrame:
    """``tree, place, size, nodes, level_0`` to ``level_3``: each aligned subtree above a stored level, ``place`` being that of its top.

    A tree grows until one node is left, so a level is only added where the tree, which has ``size`` nodes in the stored level, still has several.
    """
    others = [c for c in level.columns if c not in ("tree", "place", "size")]
    grown = level.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("place")).agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), *others))).alias("nodes"))  # 512 nodes at most
    grown = grown.withColumn("level_0", F.col("nodes.digest"))
    for k in range(STEP):
        nodes = F.col(f"level_{k}")
        grown = grown.withColumn(f"level_{k + 1}", F.when(F.col("size") > CHILDREN ** k, _parents(nodes)).otherwise(nodes))
    return grown


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from ``tree, place, size, digest`` of their leaves; a tree ends at the level where its ``size`` is 1."""
    levels = [leaves]
    while not (several := levels[-1].filter("size > 1")).isEmpty():
        above = _subtrees(several.select("tree", "place", "size", "digest"))
        levels.append(store(above.select("tree", "place", F.ceil(F.col("size") / SUBTREE).alias("size"), F.col(f"level_{STEP}")[0].alias("digest")), "manifest-level"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    found = [level.filter("size = 1").select("tree", "digest") for level in levels]
    return store(found[0].sparkSession.createDataFrame([], found[0].schema).union(_union(found)), "manifest-roots")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _steps(place: Column) -> Column:
    """The siblings of a stored node and of those above it in its subtree, from the nodes made anew."""
    def step(k: int) -> Column:
        at = F.floor(place / CHILDREN ** k)
        run, own, nodes = at - at % CHILDREN, at % CHILDREN, F.col(f"level_{k}")
        others = F.concat(F.array_join(F.slice(nodes, (run + 1).cast("int"), own.cast("int")), ""),
                          F.array_join(F.slice(nodes, (at + 2).cast("int"), (CHILDREN - 1 - own).cast("int")), ""))
        return F.when(F.col("size") > CHILDREN ** k, F.array(F.struct(own.cast("int").alias("at"), others.alias("others")))).otherwise(F.array().cast(PATH))
    return F.concat(*map(step, range(STEP)))


def _paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``path, top``: siblings on the way up, those of the leaf first. ``roots`` has ``tree, path, top`` for each tree's root."""
    above = None
    for level in reversed(levels):
        ended = level.filter("size = 1").join(roots, "tree")
        if above is not None:
            others = [c for c in level.columns if c not in ("tree", "place", "size")]
            subtrees = _subtrees(level.filter("size > 1")).join(above.select("tree", "place", "path", "top"), ["tree", "place"])
            nodes = F.transform("nodes", lambda node, k: F.struct(node["at"].alias("place"), *[node[c].alias(c) for c in others], F.concat(_steps(k), F.col("path")).alias("path")))
            ended = ended.unionByName(subtrees.select("tree", "size", "top", F.inline(nodes)))
        above = ended
    return above


@dataclass
class Manifest:
    """Stored levels of the groups' trees and of the tree above them. ``root`` is the digest of the whole dataset, or ``None`` for an empty one."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def build_manifest(rows: DataFrame, id_col: str, group_col: str, values: Sequence[str], keep: Sequence[str] = ()) -> Manifest:
    """A manifest of ``rows``, whose digests cover the columns ``values``.

    The rows of a group are ordered by ``id_col``, those without an id first, and rows that share an id by their digests. Groups are ordered by the bytes of their name; rows without a
    group come first, as a group of their own. Columns in ``keep`` are stored beside the leaves and come back with the proofs; they aren't vouched for.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = store(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest(*map(F.col, values)).alias("digest"), *[F.col(c).alias(f"kept_{c}") for c in keep]), "row-digests")
    groups = _grow(_place(leaves, "tree", "id", "digest"))
    subroots = _roots(groups).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    top = _grow(_place(subroots, "tree", "id"))
    root = _roots(top).first()
    return Manifest(groups, top, root and root["digest"])


def _place(leaves: DataFrame, *order: str) -> DataFrame:
    """Number each tree's leaves from 0, whatever share of all rows it has."""
    numbered = dense_index(leaves, order, "row")
    trees = store(numbered.groupBy("tree").agg(F.min("row").alias("first"), F.count("*").alias("size")), "trees")
    placed = join_groups(numbered, trees, "tree", "size", leaves.count())
    return store(placed.withColumn("place", F.col("row") - F.col("first")).drop("row", "first"), "manifest-leaves")


def prove_rows(manifest: Manifest, id_col: str) -> DataFrame:
    """``id_col, leaf, subroot, path`` and the kept columns for every row.

    ``path`` has a step for each level up to the root: the place of the row's own node among its siblings, and their digests in a row. Filter by
    id to prove some rows only.
    """
    root = manifest.top[0].sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(PATH).alias("path"), F.lit(manifest.root).alias("top"))
    subroots = _paths(manifest.top, root).select(F.col("id").alias("tree"), "path", F.col("digest").alias("top"))
    rows = _paths(manifest.groups, store(subroots, "subroot-paths"))
    kept = [F.col(c).alias(c.removeprefix("kept_")) for c in rows.columns if c.startswith("kept_")]
    return rows.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "path", *kept)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to; it is the manifest's only if the row is as it was."""
    def up(node: Column, step: Column) -> Column:
        before = step["at"] * LETTERS
        return digest(F.concat(F.substring(step["others"], F.lit(1), before), node, F.substring(step["others"], before + 1, F.lit(CHILDREN * LETTERS))))
    return F.aggregate(path, leaf, up)
