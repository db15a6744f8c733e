"""Keyed reductions shared by many operators: latest row per key, first k per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values, all columns kept.

    This is an aggregate (``max_by``), so each task keeps only its best row per key
    before the shuffle; a key holding a large share of the rows costs no more
    than any other.  Ties on ``order`` are broken by a hash of the whole row, so
    the choice is the same when a task is recomputed.  Pass only the columns you need:
    all of them are read and shuffled.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order], F.xxhash64(*[F.col(c) for c in cols]).alias("_tie"))
    return df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row")).select("_row.*")


def top_k_per_key(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` as a window group limit on both sides of the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left equi-join that spreads rows with a null key instead of piling them up.

    A null key never matches, but a shuffled join still sends every such row to
    the one partition that null hashes to; when most rows have no key (bands
    without a match, albums without tracks) that task would hold them all.  Here
    a null key is replaced, for the join only, by a value no key can equal (a
    NUL character and a hash of the row), so those rows spread over all
    partitions and still find no partner.
    """
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string"))
    keyed = left.withColumn("_join_key", F.coalesce(F.col(key).cast("string"), salt))
    other = right.withColumn("_join_key", F.col(key).cast("string")).drop(key)
    return keyed.join(other, "_join_key", "left").drop("_join_key")
