"""Repeatable samples and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.functions.hashing import seeded_uniform

PROFILE_STATS = ("count", "mean", "stddev", "min", "max")


def sample_rows(df: DataFrame, key: Sequence[str], seed: int, n: int = 50) -> DataFrame:
    """A Bernoulli sample at ``min(1, n / count)``, of which at most ``n`` rows are shown.

    Whether a row is kept depends only on the seed and its key, so the sample is
    the same under any partitioning; fewer than ``n`` rows may come back.  The
    cut to ``n`` takes the kept rows with the smallest draws, a top-n that needs
    no full sort.
    """
    total = df.count()
    if total == 0:
        return df.limit(0)
    fraction = min(1.0, n / total)
    u = seeded_uniform(seed, *[F.col(k) for k in key])
    kept = df.withColumn("_u", u).where(F.col("_u") < F.lit(fraction))
    return kept.orderBy("_u", *key).limit(n).drop("_u")


def profile_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every column, as text.

    ``min`` and ``max`` compare values in their own type (code-point order for
    text).  Mean and deviation use only values that read as numbers and are null
    when none do.  One aggregation pass computes all of it.
    """
    columns = list(columns or df.columns)
    aggs = []
    for c in columns:
        num = F.col(c).try_cast("double")
        num = F.when(~F.isnan(num), num)  # a name such as "nan" is no number
        aggs += [F.count(c).cast("string").alias(f"count|{c}"),
                 F.avg(num).cast("string").alias(f"mean|{c}"),
                 F.stddev_samp(num).cast("string").alias(f"stddev|{c}"),
                 F.min(c).cast("string").alias(f"min|{c}"),
                 F.max(c).cast("string").alias(f"max|{c}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(s).alias("summary"),
                              *[F.col(f"`{s}|{c}`").alias(c) for c in columns]) for s in PROFILE_STATS])
    return one.select(F.inline(rows))
