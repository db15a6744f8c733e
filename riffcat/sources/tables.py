"""Access to the Parquet tables the jobs receive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "genre_lines",
    "artist_catalog",
    "search_responses",
    "album_catalog",
    "album_responses",
    "tracks",
    "track_features",
    "phrase_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table as ``<tables_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown available to every job.
    """
    return spark.read.parquet(table_path(tables_dir, name))
