"""Recordings that an artist released more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.functions.text import strip_ws


def reissued_recordings(album_catalog: DataFrame, tracks: DataFrame, within_ms: int = 2000) -> DataFrame:
    """``track_id, n_copies, original_track_id`` for every track.

    Tracks are copies if they have an artist in common, stand on different albums, have equal names apart from case and outer white space, and last equally long up to
    ``within_ms``. The original is the one with the earliest release among a track and its copies, then the smallest id. Albums of unknown date (``0000``) come last.

    Durations are cut into bins of that width, and a track only meets those of its artist and name in its own bin and the two beside it.
    """
    date = F.when(F.col("release_date") == "0000", "~").otherwise(F.col("release_date"))  # sorts behind all digits
    albums = album_catalog.groupBy("album_id").agg(F.min(date).alias("released"), F.collect_set("artist_id").alias("artists"))
    once = tracks.groupBy("track_id").agg(F.max(F.struct("album_id", "name", "duration_ms")).alias("t")).select("track_id", "t.*")
    known = once.join(albums, "album_id").where("duration_ms is not null").select(
        "track_id", "album_id", "duration_ms", "released", F.explode("artists").alias("artist_id"), F.upper(strip_ws(F.col("name"))).alias("title"),
        F.floor(F.col("duration_ms") / within_ms).alias("bin"))
    other = known.select("artist_id", "title", F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)).alias("bin"),
                         *[F.col(c).alias(f"other_{c}") for c in ("track_id", "album_id", "duration_ms", "released")])
    pairs = known.join(other, ["artist_id", "title", "bin"]).where(
        (F.col("album_id") != F.col("other_album_id")) & (F.abs(F.col("duration_ms") - F.col("other_duration_ms")) <= within_ms))
    # Two tracks may have several artists in common.
    copies = pairs.select("track_id", "released", "other_track_id", "other_released").distinct().groupBy("track_id").agg(
        F.count("*").alias("n_copies"), F.least(F.min(F.struct("other_released", "other_track_id")), F.min(F.struct(F.col("released").alias("other_released"), F.col("track_id").alias("other_track_id")))).alias("first"))
    return once.select("track_id").join(copies, "track_id", "left").select(
        "track_id", F.coalesce("n_copies", F.lit(0).cast("bigint")).alias("n_copies"), F.coalesce("first.other_track_id", "track_id").alias("original_track_id"))
