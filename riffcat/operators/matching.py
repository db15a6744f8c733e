"""Entity matching: link band names to catalogue artists by name and genre.

A name's candidates are the catalogue artists whose upper-cased name equals the
upper-cased band name.  A candidate matches when one of its genres has a token in
the allowlist.  Outcomes label each name, and the run report sums them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.functions.genres import DEFAULT_ALLOWLIST, genre_passes
from riffcat.functions.text import strip_ws
from riffcat.operators.keyed import top_k_per_key

MATCH_COLUMNS = ("mad_artist_name", "sp_artist_name", "sp_artist_id", "sp_genres", "sp_followers",
                 "sp_popularity")
CANDIDATE_COLUMNS = ("mad_artist_name", "n_candidates", "rank", "id", "name", "genres", "followers",
                     "popularity")
OUTCOMES = ("single", "multiple", "filtered", "no_results", "error")


def search_key(col) -> F.Column:
    """Names are searched by their Unicode upper case ('ß' becomes 'SS')."""
    return F.upper(col)


def search_candidates(names: DataFrame, catalog: DataFrame, limit: int = 50) -> DataFrame:
    """Up to ``limit`` catalogue artists per name, as a table-level search.

    ``catalog`` holds one row per artist.  Candidates are ordered by popularity
    descending (nulls last), then ``artist_id``.  A name without candidates keeps
    one row with null ``rank`` and artist fields and ``n_candidates`` 0.

    The limit and the count are taken per search key on the catalogue side before
    the join, so a name shared by very many artists sends at most ``limit`` rows
    through the join.
    """
    keyed = catalog.select(search_key(F.col("name")).alias("_key"),
                           F.col("artist_id").alias("id"), "name", "genres", "followers", "popularity")
    order = [F.col("popularity").desc_nulls_last(), F.col("id").asc()]
    top = top_k_per_key(keyed, ["_key"], order, limit)
    counts = keyed.groupBy("_key").agg(F.count("*").alias("_n"))
    per_key = top.join(counts, "_key")
    joined = (names.select("mad_artist_name").withColumn("_key", search_key(F.col("mad_artist_name")))
              .join(per_key, "_key", "left"))
    return joined.select(
        "mad_artist_name",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_candidates"),
        F.col("rank").cast("int").alias("rank"), "id", "name", "genres", "followers", "popularity")


def filter_exact_name(candidates: DataFrame) -> DataFrame:
    """Keep hits whose upper-cased name equals the upper-cased searched name.

    No accent folding and no trimming of the hit's name: only case is ignored.
    """
    return candidates.where(F.col("id").isNotNull()
                            & (search_key(F.col("name")) == search_key(F.col("mad_artist_name"))))


def filter_genres(df: DataFrame, allowlist: Iterable[str] = DEFAULT_ALLOWLIST,
                  genres_col: str = "genres") -> DataFrame:
    """Keep rows with at least one genre token in ``allowlist``."""
    return df.where(genre_passes(F.col(genres_col), allowlist))


def project_artist(candidates: DataFrame, keep_rank: bool = True) -> DataFrame:
    """Shape hits into the match record."""
    cols = [F.col("mad_artist_name")]
    if keep_rank:
        cols.append(F.col("rank"))
    cols += [
        F.col("name").alias("sp_artist_name"),
        F.col("id").alias("sp_artist_id"),
        F.col("genres").alias("sp_genres"),
        F.col("followers.total").cast("bigint").alias("sp_followers"),
        F.col("popularity").cast("int").alias("sp_popularity"),
    ]
    return candidates.select(*cols)


def match_candidates(candidates: DataFrame, allowlist: Iterable[str] = DEFAULT_ALLOWLIST) -> DataFrame:
    """Matches among candidates: same name ignoring case and an allowed genre.

    One row per name and artist id; an id listed twice in one reply keeps its
    first position.
    """
    passing = filter_genres(filter_exact_name(candidates), allowlist)
    record = F.struct(*[F.col(c) for c in ("name", "genres", "followers", "popularity")])
    first = passing.groupBy("mad_artist_name", "id").agg(F.min_by(record, F.col("rank")).alias("r"))
    return first.select(
        "mad_artist_name",
        F.col("r.name").alias("sp_artist_name"),
        F.col("id").alias("sp_artist_id"),
        F.col("r.genres").alias("sp_genres"),
        F.col("r.followers.total").cast("bigint").alias("sp_followers"),
        F.col("r.popularity").cast("int").alias("sp_popularity"))


def match_artists(names: DataFrame, catalog: DataFrame, allowlist: Iterable[str] = DEFAULT_ALLOWLIST,
                  limit: int = 10) -> DataFrame:
    """Link each name to every same-named catalogue artist with an allowed genre.

    The candidate limit applies before the genre test, as in a search service
    that returns the first ``limit`` hits.
    """
    return match_candidates(search_candidates(names, catalog, limit), allowlist)


def match_outcomes(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Label each searched name: single, multiple, filtered, no_results or error.

    ``candidates`` has one or more rows per name with ``n_candidates`` (null when
    the search failed); ``matches`` has one row per name and artist.
    """
    per_name = candidates.groupBy("mad_artist_name").agg(F.max("n_candidates").alias("n_candidates"),
                                                         F.max(F.col("n_candidates").isNull().cast("int"))
                                                         .alias("_failed"))
    counts = matches.groupBy("mad_artist_name").agg(F.count_distinct("sp_artist_id").alias("n_matches"))
    joined = per_name.join(counts, "mad_artist_name", "left")
    n_matches = F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint")
    outcome = (F.when(F.col("_failed") == 1, F.lit("error"))
               .when(F.col("n_candidates") == 0, F.lit("no_results"))
               .when(n_matches == 1, F.lit("single"))
               .when(n_matches > 1, F.lit("multiple"))
               .otherwise(F.lit("filtered")))
    return joined.select("mad_artist_name", F.col("n_candidates").cast("bigint").alias("n_candidates"),
                         n_matches.alias("n_matches"), outcome.alias("outcome"))


def outcomes_from_candidates(candidates: DataFrame,
                             allowlist: Iterable[str] = DEFAULT_ALLOWLIST) -> DataFrame:
    """``match_outcomes`` in one aggregation over the candidate rows.

    The matched ids of a name are gathered as a set while its candidates are
    counted, so the candidates are read once and no join is needed.
    """
    passes = (F.col("id").isNotNull() & (search_key(F.col("name")) == search_key(F.col("mad_artist_name")))
              & genre_passes(F.col("genres"), allowlist))
    per_name = candidates.groupBy("mad_artist_name").agg(
        F.max("n_candidates").alias("n_candidates"),
        F.max(F.col("n_candidates").isNull().cast("int")).alias("_failed"),
        F.size(F.collect_set(F.when(passes, F.col("id")))).cast("bigint").alias("n_matches"))
    outcome = (F.when(F.col("_failed") == 1, F.lit("error"))
               .when(F.col("n_candidates") == 0, F.lit("no_results"))
               .when(F.col("n_matches") == 1, F.lit("single"))
               .when(F.col("n_matches") > 1, F.lit("multiple"))
               .otherwise(F.lit("filtered")))
    return per_name.select("mad_artist_name", F.col("n_candidates").cast("bigint").alias("n_candidates"),
                           "n_matches", outcome.alias("outcome"))


def match_report(outcomes: DataFrame) -> DataFrame:
    """The run totals in one row; every total is 0 on empty input.

    ``multiple_matched`` sums the surplus matches ``n_matches - 1`` of names with
    several matches; it is not a count of names.
    """
    o = F.col("outcome")

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("bigint")

    return outcomes.agg(
        total((o == "single").cast("int")).alias("regular_matched"),
        total(o.isin("filtered", "error").cast("int")).alias("non_matched"),
        total((o == "no_results").cast("int")).alias("no_results"),
        total(F.when(o == "multiple", F.col("n_matches") - 1)).alias("multiple_matched"),
        total((o == "error").cast("int")).alias("errors"))


def dedupe_artists(matches: DataFrame) -> DataFrame:
    """One row per artist id: the match whose name comes last.

    Names are looked up in code-point order, so the last name is the greatest one.
    """
    record = F.struct(*[F.col(c) for c in MATCH_COLUMNS])
    last = matches.groupBy("sp_artist_id").agg(F.max_by(record, F.col("mad_artist_name")).alias("r"))
    return last.select("sp_artist_id", *[F.col(f"r.{c}").alias(c) for c in MATCH_COLUMNS if c != "sp_artist_id"])


def enrich_bands(bands: DataFrame, matches: DataFrame) -> DataFrame:
    """Left-join rolled-up bands to matches on the stripped band name, case-sensitive.

    Every band stays; a band with n matches gives n rows; blank names match nothing.
    """
    key = strip_ws(F.col("mad_band_name"))
    left = bands.withColumn("_key", F.when(key != "", key))
    right = matches.select(F.col("mad_artist_name").alias("_key"), *[c for c in MATCH_COLUMNS
                                                                       if c != "mad_artist_name"])
    return left.join(right, "_key", "left").select(
        "mad_band_name", "mad_genres", "sp_artist_name", "sp_artist_id", "sp_genres", "sp_followers",
        "sp_popularity")
