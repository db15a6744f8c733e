"""Inputs shared by the jobs, each built from the tables by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffcat.functions.text import strip_ws
from riffcat.operators.catalog import current_albums, current_artists
from riffcat.operators.indexing import dense_index
from riffcat.operators.matching import match_candidates, outcomes_from_candidates
from riffcat.operators.rollup import band_genres, distinct_names, gather_band_names
from riffcat.sources.genre_files import scan_genre_files
from riffcat.sources.replies import parse_artist_responses
from riffcat.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def list_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, file_name, mad_band_name, genre`` of list files only."""
    return scan_genre_files(table(spark, tables_dir, "genre_lines"))


def rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return band_genres(list_lines(spark, tables_dir))


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names to look up, numbered; for jobs that cut them into batches or write them in order."""
    return gather_band_names(list_lines(spark, tables_dir))


def looked_up_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names to look up, without numbers."""
    return distinct_names(list_lines(spark, tables_dir))


#: What candidate search needs to know of an artist.
ARTIST_COLUMNS = ("artist_id", "name", "genres", "followers", "popularity")


def artists_with(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The current catalogue with only the given columns, for a job that reads it once."""
    rows = table(spark, tables_dir, "artist_catalog").select("artist_id", "snapshot_at", *columns)
    return current_artists(rows)


def artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalogue (latest snapshot per artist), reduced once and stored.

    Candidate search reads it twice (the first hits per name and the hit count),
    so it is written to the shared folder instead of being reduced twice.
    """
    from riffcat.session import run_dir
    return materialize(artists_with(spark, tables_dir, *ARTIST_COLUMNS[1:]),
                       f"{run_dir(spark, 'current_artists')}/artists")


def albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_albums(table(spark, tables_dir, "album_catalog"))


def reply_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_artist_responses(table(spark, tables_dir, "search_responses"))


def reply_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_candidates(reply_candidates(spark, tables_dir))


def reply_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes_from_candidates(reply_candidates(spark, tables_dir))


def searched_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct stripped names of the search log, numbered in name order."""
    keys = (table(spark, tables_dir, "search_responses")
            .select(strip_ws(F.col("query")).alias("mad_artist_name")).distinct())
    return dense_index(keys, ["mad_artist_name"], "seq")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it read back.

    Later steps then start from the written table instead of recomputing the
    plan, and a lost executor costs a re-read rather than a rerun.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
