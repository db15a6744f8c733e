"""Jobs that keep current catalogue tables and check incoming rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffcat.operators import catalog as C
from riffcat.operators import quality as Q
from riffcat.operators.keyed import latest_per_key
from riffcat.plans.common import artists_with, table
from riffcat.session import run_dir


BUCKET_COL = "_bucket"
DEFAULT_BUCKETS = 16


def upsert_latest(spark: SparkSession, target: str, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``target``: the latest row per key wins.

    The table is partitioned into ``buckets`` by a hash of the key; the number
    must stay the same for the life of a table, since it decides where each key
    lives, so choose it for the table's final size.  A merge reads
    only the buckets the updates touch, reduces them with the updates to the
    latest row per key, stages the result in a new folder and swaps those buckets
    in with dynamic partition overwrite; untouched buckets are not rewritten.
    Re-applying rows already merged gives the same table, in any merge order.
    Returns the current table without the bucket column.
    """
    from riffcat.session import run_dir
    from riffcat.streaming.changelog import path_exists
    cols = updates.columns
    bucketed = updates.withColumn(BUCKET_COL, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)))
    if path_exists(spark, target):
        touched = [r[0] for r in bucketed.select(BUCKET_COL).distinct().collect()]
        current = spark.read.parquet(target).where(F.col(BUCKET_COL).isin(touched))
        bucketed = current.select(*cols, BUCKET_COL).unionByName(bucketed)
    merged = latest_per_key(bucketed, [*keys, BUCKET_COL], order)
    stage = run_dir(spark, "upsert-stage")
    # Each bucket is written by as many tasks as there are shuffle partitions for it.
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)
    part = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(1)), F.lit(tasks))
    merged.repartition(F.col(BUCKET_COL), part).write.partitionBy(BUCKET_COL).parquet(stage)
    (spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COL).parquet(target))
    return spark.read.parquet(target).drop(BUCKET_COL).select(*cols)


def _merge_in_snapshots(spark: SparkSession, frame: DataFrame, time_col: str, keys: Sequence[str],
                        label: str) -> DataFrame:
    """Apply a table as successive yearly snapshots."""
    target = f"{run_dir(spark, label)}/current"
    year = F.year(time_col)
    years = [r[0] for r in frame.select(year.alias("y")).distinct().orderBy("y").collect()]
    if not years:
        return latest_per_key(frame, keys, [time_col])
    for y in years:
        result = upsert_latest(spark, target, frame.where(year == y), keys, [time_col])
    return result


def run_upsert_artist_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _merge_in_snapshots(spark, table(spark, tables_dir, "artist_catalog"), "snapshot_at", ["artist_id"],
                               "artist_catalog")


def run_upsert_album_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _merge_in_snapshots(spark, table(spark, tables_dir, "album_catalog"), "fetched_at", ["album_id"],
                               "album_catalog")


def run_latest_track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.latest_track_features(table(spark, tables_dir, "track_features")).select(
        "track_id", "danceability", "energy", "valence", "tempo", "loudness", "musical_key", "mode",
        "analyzed_at")


def run_dedupe_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedupe_tracks(table(spark, tables_dir, "tracks"))


def run_artist_homonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.artist_homonyms(artists_with(spark, tables_dir, "name"))


def run_top_catalogue_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.top_catalogue_genres(artists_with(spark, tables_dir, "genres"))


def run_approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.approx_follower_quantiles(artists_with(spark, tables_dir, "genres", "followers"))


def _with_quarantine(spark: SparkSession, checked: DataFrame, flagged, label: str) -> DataFrame:
    out = run_dir(spark, label)
    checked.write.parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where(flagged).write.parquet(f"{out}/quarantine")
    return stored


def run_validate_genre_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = Q.validate_genre_lines(table(spark, tables_dir, "genre_lines"))
    flagged = F.col("reason").isNotNull() & (F.col("reason") != "padded")
    return _with_quarantine(spark, checked, flagged, "validate_genre_lines")


def run_validate_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = Q.validate_search_responses(table(spark, tables_dir, "search_responses"))
    return _with_quarantine(spark, checked, F.col("reason").isNotNull(), "validate_search_responses")


def run_validate_album_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = Q.validate_album_catalog(table(spark, tables_dir, "album_catalog"))
    flagged = F.col("bad_date") | F.col("bad_group") | F.col("no_markets")
    return _with_quarantine(spark, checked, flagged, "validate_album_catalog")


def run_search_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.search_error_report(table(spark, tables_dir, "search_responses"))
