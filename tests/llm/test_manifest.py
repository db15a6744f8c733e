"""Proofs from stored and recomputed tree levels, held against a tree that keeps every level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from riffcat.llm.manifest import build_manifest, digest, fold, prove_rows, row_digest

VALUES = ["doc_id", "lang", "text"]


def digest_of(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest_of(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """``(root, siblings on the way up for each leaf)``."""
    paths, below, nodes = [[] for _ in leaves], [[k] for k in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for k, own in enumerate(below):
            run = nodes[k // 8 * 8:k // 8 * 8 + 8]
            for leaf in own:
                paths[leaf].append((k % 8, "".join(run[:k % 8] + run[k % 8 + 1:])))
        nodes, below = [digest_of(*nodes[k:k + 8]) for k in runs], [sum(below[k:k + 8], []) for k in runs]
    return nodes[0], paths


def plain_proofs(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf_of(r) for r in groups[g]]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    return root, sorted(((r[0], leaf_of(r), trees[g][0], path + top) for g, top in zip(names, tops) for r, path in zip(groups[g], trees[g][1])), key=repr)


@pytest.mark.parametrize("counts", [{"a": 1}, {None: 3, "a": 8, "": 9, "b": 64, "é": 65}, {"a": 1100, "b": 2, **{f"g{k}": 1 for k in range(9)}}])
def test_proofs_equal_those_of_a_whole_tree(spark, counts):
    rows = [(None if k == 5 else k // 2 if k < 4 else k, lang, None if k == 2 else f"Text {lang} {k} é") for lang, n in counts.items() for k in range(n)]
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, place int").withColumn("changed", row_digest(F.col("doc_id"), F.col("lang"), F.lower("text")))
    manifest = build_manifest(docs, "doc_id", "lang", VALUES, keep=["changed"])
    proven = prove_rows(manifest, "doc_id").withColumns({"same": fold(F.col("leaf"), F.col("path")), "other": fold(F.col("changed"), F.col("path"))}).collect()
    root, want = plain_proofs(rows)
    assert manifest.root == root
    assert sorted(((r.doc_id, r.leaf, r.subroot, [tuple(s) for s in r.path]) for r in proven), key=repr) == want
    assert all(r.same == root and (r.other == root) == (r.changed == r.leaf) for r in proven)


def test_an_empty_dataset_has_no_root(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    manifest = build_manifest(docs, "doc_id", "lang", VALUES)
    assert manifest.root is None and prove_rows(manifest, "doc_id").count() == 0


def test_values_cannot_run_into_each_other(spark):
    row = spark.range(1).select(row_digest(F.lit("a"), F.lit("1:b")).alias("x"), row_digest(F.lit("a1:b"), F.lit("")).alias("y"), row_digest(F.lit(None), F.lit("-")).alias("z"), digest(F.lit("-1:-")).alias("w")).first()
    assert len({row.x, row.y, row.z}) == 3 and row.z == row.w
