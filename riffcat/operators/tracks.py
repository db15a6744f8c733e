"""Tracks of albums and their audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.operators.catalog import dedupe_tracks, latest_track_features

FEATURE_COLUMNS = ("danceability", "energy", "valence", "acousticness", "instrumentalness", "liveness",
                   "speechiness", "tempo", "loudness", "musical_key", "mode", "time_signature")


def album_tracks(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Tracks of the given albums; exact duplicate track rows count once."""
    t = dedupe_tracks(tracks).select(
        F.col("album_id").alias("sp_album_id"), "track_id", "disc_number", "track_number",
        F.col("name").alias("track_name"), "duration_ms", "explicit")
    return t.join(albums.select("sp_album_id").distinct(), "sp_album_id", "left_semi")


def attach_track_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Each track once with its latest features; tracks without features keep nulls."""
    t = dedupe_tracks(tracks).select("track_id", "album_id")
    f = latest_track_features(features).select("track_id", *FEATURE_COLUMNS)
    return t.join(f, "track_id", "left")
