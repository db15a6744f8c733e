"""Jobs that link band names to catalogue artists and report on the matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffcat.functions.genres import DEFAULT_ALLOWLIST, genre_passes
from riffcat.functions.text import strip_ws
from riffcat.operators import matching as M
from riffcat.operators.catalog import current_artists
from riffcat.operators.indexing import slice_batches
from riffcat.plans.common import (
    ARTIST_COLUMNS,
    artists,
    artists_with,
    looked_up_names,
    materialize,
    names,
    reply_candidates,
    reply_matches,
    reply_outcomes,
    rollup,
    searched_names,
    table,
)
from riffcat.session import run_dir
from riffcat.sinks.files import append_matches, write_csv_parts, write_indexed_csv
from riffcat.sources.csv import scan_csv_parts
from riffcat.sources.replies import resolve_search_retries

MATCH_SCHEMA = ("mad_artist_name string, sp_artist_name string, sp_artist_id string, "
                "sp_genres array<string>, sp_followers bigint, sp_popularity int")
INDEXED_SCHEMA = ("row_index bigint, mad_band_name string, mad_genres string, sp_artist_name string, "
                  "sp_artist_id string, sp_genres array<string>, sp_followers bigint, sp_popularity int")
ENRICHED_COLUMNS = ("mad_band_name", "mad_genres", "sp_artist_name", "sp_artist_id", "sp_genres",
                    "sp_followers", "sp_popularity")


def run_search_candidates(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return M.search_candidates(looked_up_names(spark, tables_dir), artists(spark, tables_dir), limit)


def run_match_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.match_artists(looked_up_names(spark, tables_dir), artists(spark, tables_dir), limit=10)


def run_enrich_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.enrich_bands(rollup(spark, tables_dir), run_match_artists(spark, tables_dir))


def run_enrich_from_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole enrichment run against the catalogue table.

    Writes the matches, one outcome per name, the run totals and the merged
    table (as a headed CSV with a row index), and returns the merged rows.
    """
    out = run_dir(spark, "enrich_from_catalogue")
    candidates = materialize(M.search_candidates(looked_up_names(spark, tables_dir), artists(spark, tables_dir), 10),
                             f"{out}/candidates")
    matches = materialize(M.match_candidates(candidates), f"{out}/matches")
    outcomes = materialize(M.match_outcomes(candidates, matches), f"{out}/outcomes")
    M.match_report(outcomes).write.parquet(f"{out}/report")
    merged = materialize(M.enrich_bands(rollup(spark, tables_dir), matches), f"{out}/enriched")
    write_indexed_csv(merged, f"{out}/merged_csv", ["mad_band_name", "sp_artist_id"])
    return merged


def run_single_artist_search(spark: SparkSession, tables_dir: str, name: str | None = None,
                             limit: int = 50) -> DataFrame:
    """Search one name and tell which candidates match.

    Without a ``name`` the job searches the catalogue name shared by the most
    artists, the hardest single search in the table.
    """
    if name is None:
        top = (artists_with(spark, tables_dir, "name").groupBy(M.search_key(F.col("name")).alias("k"))
               .agg(F.count("*").alias("n"), F.min("name").alias("name"))
               .orderBy(F.col("n").desc(), F.col("k")).select("name").first())
        name = top["name"] if top else ""
    one = spark.range(1).select(strip_ws(F.lit(name)).alias("mad_artist_name"))
    # Any snapshot of that name is enough to tell whose latest snapshots to look at.
    rows = table(spark, tables_dir, "artist_catalog").select(*ARTIST_COLUMNS, "snapshot_at")
    named = rows.where(M.search_key(F.col("name")) == M.search_key(strip_ws(F.lit(name)))).select("artist_id").distinct()
    cands = M.search_candidates(one, current_artists(rows.join(named, "artist_id", "left_semi")), limit)
    return single_search_result(cands)


def single_search_result(candidates: DataFrame, allowlist=DEFAULT_ALLOWLIST) -> DataFrame:
    """Candidates of one search with a ``matched`` flag; an empty search keeps one row."""
    passes = genre_passes(F.col("genres"), allowlist) & F.col("id").isNotNull()
    return candidates.select(
        "mad_artist_name", "rank",
        F.col("name").alias("sp_artist_name"), F.col("id").alias("sp_artist_id"),
        F.col("genres").alias("sp_genres"), F.col("followers.total").cast("bigint").alias("sp_followers"),
        F.col("popularity").cast("int").alias("sp_popularity"),
        passes.alias("matched"))


def run_resolve_search_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_search_retries(table(spark, tables_dir, "search_responses"))


def run_parse_artist_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reply_candidates(spark, tables_dir)


def run_filter_exact_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.filter_exact_name(reply_candidates(spark, tables_dir)).select(
        "mad_artist_name", "rank", "id", "name", "genres", "popularity")


def run_filter_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.filter_genres(table(spark, tables_dir, "artist_catalog")).select(
        "artist_id", "name", "genres", "popularity", "snapshot_at")


def run_project_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.project_artist(reply_candidates(spark, tables_dir).where(F.col("id").isNotNull()))


def run_match_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reply_outcomes(spark, tables_dir)


def run_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.match_report(reply_outcomes(spark, tables_dir))


def run_dedupe_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dedupe_artists(reply_matches(spark, tables_dir))


def run_bulk_artist_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches from the recorded search replies, with outcomes and totals written."""
    out = run_dir(spark, "bulk_artist_matching")
    candidates = materialize(reply_candidates(spark, tables_dir), f"{out}/candidates")
    matches = materialize(M.match_candidates(candidates), f"{out}/matches")
    outcomes = materialize(M.match_outcomes(candidates, matches), f"{out}/outcomes")
    M.match_report(outcomes).write.parquet(f"{out}/report")
    return matches


def run_scan_csv_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the matches as headed CSV parts, then read every part back."""
    out = run_dir(spark, "csv_parts")
    matches = reply_matches(spark, tables_dir)
    write_csv_parts(matches, f"{out}/matches", header=True)
    return scan_csv_parts(spark, f"{out}/matches", MATCH_SCHEMA)


def run_append_matches(spark: SparkSession, tables_dir: str, size: int = 1250) -> DataFrame:
    """Append the matches batch by batch of names, then read the result back.

    Every batch, including the last partial one, goes to its own partition in
    one write.  The first batch is then appended a second time, as a replay after
    a failure would, and replaces only its own partition.
    """
    out = run_dir(spark, "append_matches")
    batches = slice_batches(searched_names(spark, tables_dir), size=size)
    matches = reply_matches(spark, tables_dir).join(batches.select("mad_artist_name", "batch"),
                                                    "mad_artist_name")
    stored = materialize(matches, f"{out}/batched_matches")
    append_matches(stored, f"{out}/all_artists")
    append_matches(stored.where(F.col("batch") == 0), f"{out}/all_artists")
    return read_appended(spark, f"{out}/all_artists")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv_parts(spark, path, MATCH_SCHEMA)


def run_merge_bands_with_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the roll-up with the matches read from CSV parts; write one indexed CSV."""
    out = run_dir(spark, "merge_bands")
    write_csv_parts(reply_matches(spark, tables_dir), f"{out}/all_artists", header=True)
    matches = scan_csv_parts(spark, f"{out}/all_artists", MATCH_SCHEMA)
    merged = M.enrich_bands(rollup(spark, tables_dir), matches)
    write_indexed_csv(merged, f"{out}/merged_mp_py_artists", ["mad_band_name", "sp_artist_id"])
    return scan_csv_parts(spark, f"{out}/merged_mp_py_artists", INDEXED_SCHEMA)


def run_resume_matching_batches(spark: SparkSession, tables_dir: str, size: int = 1250) -> DataFrame:
    """Batch-mode resumable matching: the first batch, then a second run for the rest.

    The second run skips the names the first one settled, so together they give
    the outcomes of a single run over all names that have a search reply.
    """
    from riffcat.sources.replies import _resolved_with_parsed
    from riffcat.streaming.matching_stream import current_outcomes, match_in_batches
    out = run_dir(spark, "resume_matching_batches")
    resolved = materialize(_resolved_with_parsed(table(spark, tables_dir, "search_responses")), f"{out}/replies")
    numbered = materialize(names(spark, tables_dir), f"{out}/names")
    match_in_batches(numbered, resolved, f"{out}/state", start=0, stop=0, size=size)
    match_in_batches(numbered, resolved, f"{out}/state", start=0, stop=None, size=size)
    return current_outcomes(spark, f"{out}/state/outcomes")


def run_catalogue_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run totals of matching every looked-up name against the catalogue table."""
    candidates = M.search_candidates(looked_up_names(spark, tables_dir), artists(spark, tables_dir), 10)
    return M.match_report(M.outcomes_from_candidates(candidates))
