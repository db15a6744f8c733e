"""Jobs that look across the tables: changes over time, artists and recordings that are the same, and how artists sound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riffcat.operators.confidence import agreements, match_confidence
from riffcat.operators.identity import artist_identity_groups
from riffcat.operators.recordings import reissued_recordings
from riffcat.operators.rollup import stripped_names
from riffcat.operators.snapshots import catalogue_at_request_time
from riffcat.operators.sound import genre_fit_from_sound, similar_sounding_artists, sound_profiles
from riffcat.operators.uploads import list_upload_changes
from riffcat.plans.common import list_lines, materialize, reply_candidates, table
from riffcat.session import run_dir


def run_catalogue_at_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the catalogue knew of each searched name when it was searched, and how much of that the reply found."""
    return catalogue_at_request_time(table(spark, tables_dir, "search_responses"), table(spark, tables_dir, "artist_catalog"))


def run_reissued_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original recording of every track."""
    return reissued_recordings(table(spark, tables_dir, "album_catalog"), table(spark, tables_dir, "tracks"))


def run_artist_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A common id for all ids of one artist."""
    return artist_identity_groups(table(spark, tables_dir, "artist_catalog"), table(spark, tables_dir, "album_catalog"))


def run_match_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each recorded search hit is the band searched for."""
    pairs = agreements(reply_candidates(spark, tables_dir), stripped_names(list_lines(spark, tables_dir)))
    return match_confidence(materialize(pairs, f"{run_dir(spark, 'match_confidence')}/pairs"))


def run_list_upload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that each upload of a genre list adds and removes."""
    return list_upload_changes(table(spark, tables_dir, "genre_lines"))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = sound_profiles(*(table(spark, tables_dir, name) for name in ("album_catalog", "tracks", "track_features")))
    return materialize(profiles, f"{run_dir(spark, 'sound_profiles')}/profiles")


def run_similar_sounding_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists that sound most like each artist."""
    return similar_sounding_artists(_profiles(spark, tables_dir))


def run_genre_fit_from_sound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether artists without genres sound like the allowed ones."""
    return genre_fit_from_sound(table(spark, tables_dir, "artist_catalog"), _profiles(spark, tables_dir))
