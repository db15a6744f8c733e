"""What a catalogue still lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_lookups(artists: DataFrame, known_artists: DataFrame, albums: DataFrame, tracks: DataFrame, features: DataFrame) -> DataFrame:
    """``kind, id, n_missing``: each lookup that is still needed to complete the dataset, once.

    * ``albums``: an artist of ``artists`` (``artist_id``) that ``known_artists`` lacks; how many albums are missing isn't known.
    * ``tracks``: an album of ``albums`` (``album_id, total_tracks``) with fewer tracks than it states.
    * ``features``: a track of these albums without a row in ``features``. A row of null values counts as present.

    ``albums`` has one row per album. Copies of a track count once.
    """
    without_albums = artists.select("artist_id").distinct().join(known_artists, "artist_id", "left_anti").select(
        F.lit("albums").alias("kind"), F.col("artist_id").alias("id"), F.lit(None).cast("bigint").alias("n_missing"))
    held = tracks.select("album_id", "track_id").distinct()
    counts = held.groupBy("album_id").agg(F.count("track_id").alias("n"))
    lacking = F.col("total_tracks").cast("bigint") - F.coalesce("n", F.lit(0))
    short = albums.join(counts, "album_id", "left").select(F.lit("tracks").alias("kind"), F.col("album_id").alias("id"), lacking.alias("n_missing"))
    unheard = (held.join(albums, "album_id", "left_semi").select("track_id").distinct().join(features, "track_id", "left_anti")
               .select(F.lit("features").alias("kind"), F.col("track_id").alias("id"), F.lit(1).cast("bigint").alias("n_missing")))
    return without_albums.union(short.filter("n_missing > 0")).union(unheard)
