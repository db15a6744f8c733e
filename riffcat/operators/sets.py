"""Stacking tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_sources(frames: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """``UNION ALL`` of tables of one shape, by position or by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f) if by_name else out.union(f)
    return out
