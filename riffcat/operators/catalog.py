"""Current catalogue tables from repeated snapshots and fetches, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.functions.text import strip_ws
from riffcat.operators.keyed import latest_per_key


def current_artists(artist_catalog: DataFrame) -> DataFrame:
    """One row per ``artist_id``: its latest snapshot.  Exact copies collapse."""
    return latest_per_key(artist_catalog, ["artist_id"], ["snapshot_at"])


def current_albums(album_catalog: DataFrame) -> DataFrame:
    """One row per ``album_id``: its latest fetch."""
    return latest_per_key(album_catalog, ["album_id"], ["fetched_at"])


def latest_track_features(track_features: DataFrame) -> DataFrame:
    """One row per ``track_id``: the latest audio analysis, nulls kept."""
    return latest_per_key(track_features, ["track_id"], ["analyzed_at"])


def dedupe_tracks(tracks: DataFrame) -> DataFrame:
    """Remove exact duplicate track rows."""
    return tracks.dropDuplicates()


def dedupe_redelivered_lines(genre_lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)``: the first arrival, then the lowest id."""
    row = F.struct("file_path", "line_no", "line_id", "line", "ingested_at")
    first = genre_lines.groupBy("file_path", "line_no").agg(
        F.min_by(row, F.struct("ingested_at", "line_id")).alias("_row"))
    return first.select("_row.*")


def artist_genre_pairs(artists: DataFrame) -> DataFrame:
    """Each artist once under each distinct genre it lists."""
    return (artists.select("artist_id", F.explode(F.array_distinct("genres")).alias("genre"))
            .where(F.col("genre").isNotNull()))


def top_catalogue_genres(artists: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` genres listed by the most artists: ``rank, genre, n_artists``.

    Counting is a partial aggregation; the final top-n needs no global sort.
    """
    counts = artist_genre_pairs(artists).groupBy("genre").agg(F.count("*").alias("n_artists"))
    top = counts.orderBy(F.col("n_artists").desc(), F.col("genre").asc()).limit(n)
    ranked = top.groupBy().agg(F.sort_array(F.collect_list(
        F.struct((-F.col("n_artists")).alias("k"), "genre", "n_artists"))).alias("t"))
    return ranked.select(F.posexplode("t").alias("p", "x")).select(
        (F.col("p") + 1).cast("int").alias("rank"), F.col("x.genre").alias("genre"),
        F.col("x.n_artists").alias("n_artists"))


def approx_follower_quantiles(artists: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Follower quartiles per genre, with rank error at most ``1 / accuracy``."""
    pairs = (artists.where(F.col("followers.total").isNotNull())
             .select("artist_id", F.col("followers.total").alias("followers"),
                     F.explode(F.array_distinct("genres")).alias("genre"))
             .where(F.col("genre").isNotNull()))
    q = F.percentile_approx("followers", [0.25, 0.5, 0.75], accuracy)
    agg = pairs.groupBy("genre").agg(F.count("*").alias("n_artists"), q.alias("q"))
    return agg.select("genre", "n_artists",
                      F.col("q")[0].cast("bigint").alias("p25"),
                      F.col("q")[1].cast("bigint").alias("p50"),
                      F.col("q")[2].cast("bigint").alias("p75"))


def artist_homonyms(artists: DataFrame) -> DataFrame:
    """Catalogue names, upper-cased and stripped, held by two or more artist ids."""
    keyed = artists.select(strip_ws(F.upper(F.col("name"))).alias("name_key"), "artist_id")
    grouped = keyed.groupBy("name_key").agg(F.array_sort(F.collect_set("artist_id")).alias("artist_ids"))
    return grouped.select("name_key", F.size("artist_ids").cast("bigint").alias("n_artists"), "artist_ids").where(
        F.col("n_artists") >= 2)
