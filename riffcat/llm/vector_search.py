"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A rotated unit vector is kept as the signs of its components, together with how well they represent it. From packed
signs and that factor the inner product with a query is estimated, and the error has a known bound. Only candidates that the bounds
leave in question are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffcat.llm.stored import store

#: Candidates and queries that one task compares.
CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 2_048
#: Half-width of an estimate's confidence interval, in standard deviations of its error.
ERROR_WIDTH = 3.0
#: Best estimates that are compared first, for each neighbour wanted.
LIKELY = 16
#: Candidates compared exactly at once.
PAIRS_AT_ONCE = 100_000


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(packed signs, lengths, agreements)``; agreement is the inner product of a unit vector with its signs' unit vector."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn / lengths[:, None]
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def estimate(query: np.ndarray, codes: np.ndarray, lengths: np.ndarray, agreement: np.ndarray, error_width: float) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of rotated queries with coded vectors, and the bounds of their errors."""
    dims = query.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1) / np.sqrt(dims)
    values = (query.astype(np.float32) @ signs.T) * (lengths / agreement).astype(np.float32)
    spread = np.sqrt(np.maximum(0, 1 - agreement ** 2)) / agreement / np.sqrt(max(1, dims - 1))
    bound = error_width * np.linalg.norm(query, axis=1)[:, None] * (lengths * spread)[None, :] + 1e-5 * lengths
    return values, bound.astype(np.float32)


def best_rows(vectors: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int, rounding: float) -> np.ndarray:
    """Those of ``rows`` whose vectors may have one of the ``k`` largest inner products with ``query``, which are right but for ``rounding``."""
    if len(rows) <= k:
        return rows
    score = vectors[rows] @ query
    return rows[~(score < np.partition(score, -k)[-k] - rounding)]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, error_width: float) -> pd.DataFrame:
    """The best ``k`` of a block for each query: exact scores of all candidates that may be among them."""
    turn = rotation(vectors.shape[1])
    code = encode(vectors, turn)
    found = []
    for part in np.array_split(np.arange(len(query_ids)), len(query_ids) // 64 + 1):
        if not len(part):
            continue
        values, bound = estimate(queries[part] @ turn, *code, error_width)
        own = query_ids[part][:, None] == ids[None, :]
        values[own] = -np.inf
        asked, least = queries[part], np.full(len(part), -np.inf)
        if len(ids) > k:
            # The k-th best exact score among the best estimates is the mark that any other candidate must be able to reach.
            likely = np.argpartition(values, -min(len(ids), LIKELY * k), axis=1)[:, -LIKELY * k:]
            exact = np.einsum("qd,qkd->qk", asked, vectors[likely])
            exact[np.isinf(np.take_along_axis(values, likely, 1))] = -np.inf
            least = np.partition(exact, -k, axis=1)[:, -k]
        in_question = (values + bound >= least[:, None] - 1e-9) & ~own
        rounding = 1e-12 * np.linalg.norm(asked, axis=1) * code[1].max()
        best = [best_rows(vectors, np.flatnonzero(x), query, k, r) for x, query, r in zip(in_question, asked, rounding)]
        # Few are left to sort, with scores that don't depend on where a vector stands, so that equal vectors have equal ones.
        q, c = np.repeat(np.arange(len(part)), [len(x) for x in best]), np.concatenate(best)
        score = np.concatenate([np.einsum("nd,nd->n", asked[q[a:a + PAIRS_AT_ONCE]], vectors[c[a:a + PAIRS_AT_ONCE]])
                                for a in range(0, len(q), PAIRS_AT_ONCE)] or [np.empty(0)])
        order = np.lexsort((ids[c], -score, q))
        heads = np.flatnonzero(np.diff(q[order], prepend=-1))
        rank = np.arange(len(order)) - np.repeat(heads, np.diff(heads, append=len(order)))
        top = order[rank < k]
        found.append(pd.DataFrame({"query_id": query_ids[part][q[top]], "vec_id": ids[c[top]], "score": score[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       error_width: float = ERROR_WIDTH) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that ``is_query`` marks, the ``k`` rows with the largest inner products.

    Rows that share an id count as one, which has the largest of their vectors, and asks if one of them does; rows without an id take no part. A row is never its own neighbour. Equal scores go by the smaller id. Vectors that are null, empty or zero, or hold a null or a
    non-finite component, take no part, nor do those of another length than most. Queries and candidates are cut into blocks, and a task compares one block of each, so
    no task and no broadcast grows with the table. A candidate is passed over only if it lies more than ``error_width`` standard
    deviations below ``k`` candidates of its block; with a width of 100 that never happens to a true neighbour.
    """
    usable = (F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector_col, lambda x: x != 0)
    # Single precision is shuffled and stored as it is, in half the room, and widened where vectors are compared.
    stored_type = "array<float>" if vectors.select(vector_col).dtypes[0][1] == "array<float>" else "array<double>"
    named = vectors.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(stored_type).alias("vector"), is_query.alias("asks"))
    rows = store(named.groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    usual = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "dims").first()
    schema = "query_id long, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == usual.dims)
    blocks, asking = -(-usual.n // CANDIDATES_PER_BLOCK), max(1, -(-usual.asking // QUERIES_PER_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    ask = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(asking))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    candidates = rows.select("id", "vector", block.alias("block"), every(asking).alias("ask"))
    queries = rows.filter("asks").select("id", "vector", every(blocks).alias("block"), ask.alias("ask"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        known, asked = (np.stack(side["vector"], dtype=float) for side in (left, right))
        return search_block(left["id"].to_numpy(), known, right["id"].to_numpy(), asked, k, error_width)

    found = candidates.groupBy("block", "ask").cogroup(queries.groupBy("block", "ask")).applyInPandas(compare, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
