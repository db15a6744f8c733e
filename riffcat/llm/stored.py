"""Intermediate tables in the shared folder, and joins that stand up to very common keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.session import run_dir

#: Keys that hold more than one row in so many are joined by broadcast; there are at most as many of them.
COMMON_SHARE = 1000


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps start from the written files, so a lost executor costs a re-read.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key``.

    ``size`` is the column of ``groups`` that counts a key's rows, ``total`` the sum over all
    keys. A key with more than a thousandth of all rows would overload the task it hashes to, so such
    keys are broadcast instead: their sizes add up to at most ``total``, hence they are fewer
    than a thousand.
    """
    is_common = F.col(size) * COMMON_SHARE > F.lit(total)
    common = F.broadcast(groups.filter(is_common))
    usual = rows.join(common.select(key), key, "left_anti").join(groups.filter(~is_common), key)
    return rows.join(common, key).unionByName(usual)


def new_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
