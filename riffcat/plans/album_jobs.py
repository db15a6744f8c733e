"""Jobs over albums, tracks and features, and the wide catalogue dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffcat.operators import albums as A
from riffcat.operators.keyed import left_join_skipping_nulls, top_k_per_key
from riffcat.operators.matching import enrich_bands, match_artists
from riffcat.operators.catalog import current_albums, dedupe_tracks, latest_track_features
from riffcat.operators.tracks import album_tracks, attach_track_features
from riffcat.plans.common import albums, artists, looked_up_names, materialize, reply_matches, reply_outcomes, rollup, table
from riffcat.session import run_dir
from riffcat.sources.replies import (
    albums_from_replies,
    failed_album_artists,
    latest_album_replies,
    parse_album_responses,
)

WIDE_COLUMNS = ("mad_band_name", "mad_genres", "sp_artist_id", "sp_artist_name", "sp_album_id", "album_name",
                "album_release_date", "track_id", "track_number", "track_name", "duration_ms", "danceability",
                "energy", "valence", "tempo", "loudness")


def run_filter_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.filter_albums(table(spark, tables_dir, "album_catalog")).select(
        "album_id", "artist_id", "album_group", "name", "release_date", "fetched_at")


def run_project_album(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.project_album(albums(spark, tables_dir))


def run_top_k_per_key(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    current = albums(spark, tables_dir)
    ranked = top_k_per_key(current, ["artist_id"], [F.col("release_date").desc(), F.col("album_id").asc()], k)
    return ranked.select("artist_id", F.col("rank").cast("int").alias("rank"), "album_id")


def run_artist_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.artist_albums(albums(spark, tables_dir))


def run_single_artist_albums(spark: SparkSession, tables_dir: str, artist_id: str | None = None) -> DataFrame:
    """One artist's first 50 US albums and singles.

    Without an ``artist_id`` the job lists the artist with the most album rows,
    the largest single discography in the table.
    """
    rows = table(spark, tables_dir, "album_catalog")
    if artist_id is None:
        top = (current_albums(rows.select("album_id", "artist_id", "fetched_at")).groupBy("artist_id").count().orderBy(F.col("count").desc(), F.col("artist_id"))
               .select("artist_id").first())
        artist_id = top["artist_id"] if top else ""
    one = spark.range(1).select(F.lit(artist_id).alias("sp_artist_id"))
    # An album may have moved to another artist since, so its latest fetch decides.
    listed = rows.where(F.col("artist_id") == artist_id).select("album_id").distinct()
    current = current_albums(rows.join(listed, "album_id", "left_semi").select(*rows.columns))
    return A.artist_albums(current.where(F.col("artist_id") == artist_id), one)


def run_similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.similar_titles(A.artist_albums(albums(spark, tables_dir)))


def _listed_once(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """The first albums of every artist, written once: the grouping reads them three times."""
    return materialize(A.artist_albums(albums(spark, tables_dir)), f"{run_dir(spark, label)}/artist_albums")


def _grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = _listed_once(spark, tables_dir, "edition_groups")
    return A.group_editions(listed, A.similar_titles(listed))


def run_group_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _grouped(spark, tables_dir).select("sp_artist_id", "rank", "sp_album_id", "album_name",
                                              "leader_rank", "related_albums")


def run_album_edition_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _grouped(spark, tables_dir)


def run_drop_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edition groups built on normalised titles, one album kept per group."""
    listed = _listed_once(spark, tables_dir, "drop_editions")
    normalised = listed.withColumn("_title", A.normalise_title(F.col("album_name")))
    pairs = A.similar_titles(normalised, title_col="_title")
    return A.drop_editions(A.group_editions(listed, pairs))


def run_parse_album_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_album_responses(table(spark, tables_dir, "album_responses"))


def run_discography_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums of every searched artist from its latest reply; failed artists listed."""
    out = run_dir(spark, "discography_search")
    latest = materialize(latest_album_replies(table(spark, tables_dir, "album_responses")), f"{out}/latest")
    failed_album_artists(latest).write.parquet(f"{out}/failed_artists")
    return materialize(albums_from_replies(latest), f"{out}/albums")


def run_all_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums of every artist matched against the catalogue, with the band name."""
    matches = match_artists(looked_up_names(spark, tables_dir), artists(spark, tables_dir), limit=10)
    listed = A.artist_albums(albums(spark, tables_dir))
    return matches.select("mad_artist_name", "sp_artist_id").join(listed, "sp_artist_id").select(
        "mad_artist_name", "sp_artist_id", "rank", "album_group", "sp_album_id", "album_name",
        "album_release_date", "track_count")


def run_album_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return album_tracks(A.artist_albums(albums(spark, tables_dir)), table(spark, tables_dir, "tracks"))


def run_attach_track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_track_features(table(spark, tables_dir, "tracks"), table(spark, tables_dir, "track_features"))


def full_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bands, matched artists, their first albums, tracks and latest features.

    A chain of left equi-joins, each on a key that is unique on its right side
    (artist and rank, album id, track id), so no join multiplies rows beyond
    the child rows it attaches.  Rows without a key (unmatched bands, albums
    without tracks) skip each join rather than piling into one task.
    """
    merged = enrich_bands(rollup(spark, tables_dir), reply_matches(spark, tables_dir))
    # Every artist's first albums; the left join below keeps the matched ones.  Restricting
    # the listing to matched artists first would compute the band roll-up twice.
    listed = A.artist_albums(albums(spark, tables_dir))
    tracks = dedupe_tracks(table(spark, tables_dir, "tracks")).select(
        F.col("album_id").alias("sp_album_id"), "track_id", "track_number", F.col("name").alias("track_name"),
        "duration_ms")
    feats = latest_track_features(table(spark, tables_dir, "track_features").select(
        "track_id", "danceability", "energy", "valence", "tempo", "loudness", "analyzed_at")).drop("analyzed_at")
    with_albums = left_join_skipping_nulls(
        merged, listed.select("sp_artist_id", "sp_album_id", "album_name", "album_release_date"), "sp_artist_id")
    with_tracks = left_join_skipping_nulls(with_albums, tracks, "sp_album_id")
    wide = left_join_skipping_nulls(with_tracks, feats, "track_id")
    return wide.select(*WIDE_COLUMNS)


def run_full_catalogue_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "full_catalogue_dataset")
    return materialize(full_dataset(spark, tables_dir), f"{out}/wide")


def run_genre_audio_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average features of the distinct tracks of each list genre's bands."""
    wide = full_dataset(spark, tables_dir).where(F.col("track_id").isNotNull())
    per_genre = (wide.select(F.explode(F.array_distinct(F.split("mad_genres", "//", -1))).alias("genre"),
                             "track_id", "energy", "valence", "tempo", "loudness")
                 .dropDuplicates(["genre", "track_id"]))
    return per_genre.groupBy("genre").agg(
        F.count("*").alias("n_tracks"),
        F.avg("energy").alias("avg_energy"), F.avg("valence").alias("avg_valence"),
        F.avg("tempo").alias("avg_tempo"), F.avg("loudness").alias("avg_loudness"))


def run_band_discography_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and matched artist: albums, tracks and total playing time."""
    wide = full_dataset(spark, tables_dir).where(F.col("sp_artist_id").isNotNull())
    keys = ["mad_band_name", "sp_artist_id"]
    tracks = F.collect_set(F.when(F.col("track_id").isNotNull(), F.struct("track_id", "duration_ms")))
    per = wide.groupBy(*keys).agg(F.size(F.collect_set("sp_album_id")).alias("n_albums"), tracks.alias("t"))
    total = F.aggregate("t", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["duration_ms"], F.lit(0)))
    return per.select(*keys, F.col("n_albums").cast("bigint").alias("n_albums"),
                      F.size("t").cast("bigint").alias("n_tracks"), total.cast("bigint").alias("total_ms"))


def run_match_rate_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list genre, how its distinct stripped names fared in matching."""
    from riffcat.operators.rollup import stripped_names
    from riffcat.plans.common import list_lines
    pairs = stripped_names(list_lines(spark, tables_dir)).distinct()
    joined = pairs.join(reply_outcomes(spark, tables_dir).select("mad_artist_name", "outcome"),
                        "mad_artist_name", "left")
    o = F.col("outcome")

    def n(value):
        return F.sum((o == value).cast("int")).cast("bigint")

    agg = joined.groupBy("genre").agg(
        F.count("*").alias("n_names"), F.count("outcome").alias("n_searched"),
        n("single").alias("n_single"), n("multiple").alias("n_multiple"), n("filtered").alias("n_filtered"),
        n("no_results").alias("n_no_results"), n("error").alias("n_error"))
    fill = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
            ("n_single", "n_multiple", "n_filtered", "n_no_results", "n_error")]
    filled = agg.select("genre", "n_names", "n_searched", *fill)
    rate = F.when(F.col("n_searched") > 0,
                  (F.col("n_single") + F.col("n_multiple")) / F.col("n_searched"))
    return filled.withColumn("match_rate", rate)


def run_genre_release_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums and tracks of matched bands per list genre and release year.

    Shows which genres the catalogue covers in which years.  Distinct counts run
    as two-phase aggregations, so a genre and year holding many albums is not
    gathered in one task.
    """
    wide = full_dataset(spark, tables_dir).where(F.col("sp_album_id").isNotNull())
    per_genre = wide.select(F.explode(F.array_distinct(F.split("mad_genres", "//", -1))).alias("genre"),
                            F.substring("album_release_date", 1, 4).alias("release_year"), "sp_album_id",
                            "track_id")
    return per_genre.groupBy("genre", "release_year").agg(
        F.count_distinct("sp_album_id").alias("n_albums"), F.count_distinct("track_id").alias("n_tracks"))
