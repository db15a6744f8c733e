"""Seeded hashes: repeatable randomness that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def seeded_hash(seed, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns.

    Unlike ``rand(seed)``, the value depends only on the row's own values, so a
    recomputed task or a different partitioning gives the same result.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(seed).cast("bigint")
    return F.xxhash64(seed_col, *cols)


def seeded_uniform(seed, *cols: Column | str) -> Column:
    """A number in [0, 1) derived from ``seeded_hash``, uniform over rows."""
    return (F.pmod(seeded_hash(seed, *cols), F.lit(1 << 62)).bitwiseAND(F.lit(_MANTISSA))
            .cast("double") / float(1 << 53))
