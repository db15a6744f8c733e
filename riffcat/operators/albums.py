"""Discographies: album filters, first albums per artist, similar titles, editions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from riffcat.functions import similarity
from riffcat.functions.similarity import similar_pairs
from riffcat.functions.text import strip_ws
from riffcat.operators.keyed import top_k_per_key

# Ship the scorer with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(similarity)

ALBUM_COLUMNS = ("sp_artist_id", "rank", "album_group", "sp_album_id", "album_name", "album_release_date",
                 "track_count")

# Tokens that mark a title as another edition of the same album; they are removed
# before titles are compared when edition copies are to be dropped.
EDITION_TOKENS = ("the", "a", "an", "deluxe", "edition", "remastered", "remaster", "live", "expanded",
                  "anniversary", "reissue", "bonus", "tracks", "demo")


def filter_albums(albums: DataFrame, market: str = "US", groups: Sequence[str] = ("album", "single")) -> DataFrame:
    """Keep albums and singles offered in ``market``; null markets or group reject."""
    return albums.where(F.col("album_group").isin(*groups)).where(F.array_contains("markets", market))


def project_album(albums: DataFrame) -> DataFrame:
    """Catalogue albums in the canonical album record."""
    return albums.select(
        F.col("artist_id").alias("sp_artist_id"), "album_group",
        F.col("album_id").alias("sp_album_id"), F.col("name").alias("album_name"),
        F.col("release_date").cast("string").alias("album_release_date"),
        F.col("total_tracks").cast("int").alias("track_count"))


def album_order() -> list[Column]:
    """Newest first by release date text, then album id."""
    return [F.col("album_release_date").desc(), F.col("sp_album_id").asc()]


def artist_albums(current_albums: DataFrame, artists: DataFrame | None = None, limit: int = 50,
                  market: str = "US", groups: Sequence[str] = ("album", "single")) -> DataFrame:
    """The first ``limit`` qualifying albums of each artist, ranked newest first.

    ``current_albums`` has one row per album.  ``artists`` (a column
    ``sp_artist_id``) restricts the artists with a semi-join.  The limit is a
    window group limit, so an artist owning a large share of all albums is cut to
    ``limit`` rows in every task before its rows meet.
    """
    projected = project_album(filter_albums(current_albums, market, groups))
    if artists is not None:
        projected = projected.join(artists.select("sp_artist_id").distinct(), "sp_artist_id", "left_semi")
    ranked = top_k_per_key(projected, ["sp_artist_id"], album_order(), limit)
    return ranked.select(*ALBUM_COLUMNS).withColumn("rank", F.col("rank").cast("int"))


def normalise_title(title: Column, drop_tokens: Iterable[str] = EDITION_TOKENS) -> Column:
    """Lower-case, turn non-alphanumerics into spaces, drop edition words and numbers."""
    cleaned = F.regexp_replace(F.lower(title), "[^\\p{L}\\p{Nd} ]", " ")
    tokens = F.split(cleaned, " ")
    stop = F.array(*[F.lit(t) for t in drop_tokens])
    kept = F.filter(tokens, lambda t: (t != "") & ~F.array_contains(stop, t) & ~t.rlike("^\\p{Nd}+$"))
    return F.array_join(kept, " ")


_PAIRS_TYPE = ArrayType(StructType([
    StructField("i", IntegerType()),
    StructField("j", IntegerType()),
    StructField("score", DoubleType()),
]))


@F.pandas_udf(_PAIRS_TYPE)
def _score_title_lists(titles: pd.Series, threshold: pd.Series) -> pd.Series:
    """For each list of titles, the index pairs (i != j) scoring above the threshold."""
    out = []
    for ts, t in zip(titles, threshold):
        pairs = similar_pairs(list(ts), float(t), include_self=False)
        out.append([{"i": i, "j": j, "score": round(sc, 2)} for i, j, sc in pairs])
    return pd.Series(out)


def similar_titles(albums: DataFrame, threshold: float = 90.0, title_col: str = "album_name") -> DataFrame:
    """Pairs of one artist's albums whose title similarity is above ``threshold``.

    Output: ``sp_artist_id, rank, other_rank, score``, a title with itself
    included.  Each artist's titles (at most the album limit of
    ``artist_albums``) are gathered into one array; a title with tokens always
    scores 100 with itself, which the JVM settles, and the other pairs are scored
    by a vectorised pandas function, many artists per Arrow batch.  Only pairs
    above the threshold come back.  Pairs that share a token score 100 without a string
    comparison, and a character-count bound skips pairs that cannot pass.
    """
    titles = albums.select("sp_artist_id", "rank", F.col(title_col).alias("title"))
    lists = (titles.groupBy("sp_artist_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "title"))).alias("t")))
    positions = F.sequence(F.lit(0), F.size("t") - 1)
    with_tokens = F.filter(positions, lambda i: strip_ws(F.coalesce(F.col("t")[i]["title"], F.lit(""))) != "")
    selves = F.transform(with_tokens, lambda i: F.struct(i.cast("int").alias("i"), i.cast("int").alias("j"),
                                                         F.lit(100.0).alias("score")))
    others = _score_title_lists(F.col("t.title"), F.lit(float(threshold)))
    scored = lists.select("sp_artist_id", F.col("t.rank").alias("ranks"),
                          F.explode(F.concat(selves, others)).alias("p"))
    return scored.select(
        "sp_artist_id",
        F.element_at("ranks", F.col("p.i") + 1).cast("int").alias("rank"),
        F.element_at("ranks", F.col("p.j") + 1).cast("int").alias("other_rank"),
        F.col("p.score").alias("score"))


def group_editions(albums: DataFrame, pairs: DataFrame) -> DataFrame:
    """Greedy edition groups per artist, in album rank order.

    Visiting albums by rank, an album in no earlier group becomes a leader and its
    group is all its similar titles, grouped already or not (groups may overlap);
    a leader always belongs to its own group.  Each album's ``leader_rank`` is the
    smallest leader whose group holds it, and ``related_albums`` lists that group's
    titles by score with the leader descending, then rank.

    Each artist becomes one row holding its albums (at most the album limit) with
    their scored neighbours; the fold, the group lookups and the ordering are
    higher-order functions on that row, inside the JVM.
    """
    nb_type = "array<struct<other_rank:int,score:double>>"
    nb = pairs.groupBy("sp_artist_id", "rank").agg(
        F.collect_list(F.struct(F.col("other_rank").cast("int").alias("other_rank"),
                                F.col("score").cast("double").alias("score"))).alias("nb"))
    cols = albums.columns
    rows = albums.join(nb, ["sp_artist_id", "rank"], "left")
    item = F.struct(F.col("rank").cast("int").alias("r"), F.struct(*[F.col(c) for c in cols]).alias("row"),
                    F.coalesce(F.col("nb"), F.array().cast(nb_type)).alias("nb"))
    per_artist = rows.groupBy("sp_artist_id").agg(F.array_sort(F.collect_list(item)).alias("items"))

    def members(x):
        return F.array_union(F.transform(x["nb"], lambda n: n["other_rank"]), F.array(x["r"]))

    items = F.transform("items", lambda x: F.struct(x["r"].alias("r"), x["row"].alias("row"),
                                                    x["nb"].alias("nb"), members(x).alias("m")))
    init = F.struct(F.array().cast("array<int>").alias("covered"), F.array().cast("array<int>").alias("leaders"))

    def step(acc, x):
        return F.when(F.array_contains(acc["covered"], x["r"]), acc).otherwise(F.struct(
            F.array_union(acc["covered"], x["m"]).alias("covered"),
            F.concat(acc["leaders"], F.array(x["r"])).alias("leaders")))

    def title_of(rank):
        return F.filter(F.col("items"), lambda y: y["r"] == rank)[0]["row"]["album_name"]

    def related(leader):
        scored = F.array_union(leader["nb"], F.when(
            F.array_contains(F.transform(leader["nb"], lambda n: n["other_rank"]), leader["r"]),
            F.array().cast(nb_type)).otherwise(F.array(F.struct(leader["r"].alias("other_rank"),
                                                                F.lit(0.0).alias("score")))))
        ordered = F.array_sort(F.transform(scored, lambda n: F.struct((-n["score"]).alias("k"),
                                                                      n["other_rank"].alias("r"))))
        names = F.transform(ordered, lambda e: title_of(e["r"]))
        return F.struct(names.alias("related_album_names"), F.size(names).cast("int").alias("count"))

    with_items = per_artist.select(items.alias("items"))
    with_leaders = with_items.select("items", F.aggregate("items", init, step)["leaders"].alias("leaders"))
    groups = F.transform("leaders", lambda l: F.filter(F.col("items"), lambda y: y["r"] == l)[0])
    with_groups = with_leaders.select("items", F.transform(groups, lambda g: F.struct(
        g["r"].alias("l"), g["m"].alias("m"), related(g).alias("rel"))).alias("groups"))

    def label(x):
        mine = F.filter(F.col("groups"), lambda g: F.array_contains(g["m"], x["r"]))
        leader = F.array_min(F.transform(mine, lambda g: g["l"]))
        rel = F.filter(F.col("groups"), lambda g: g["l"] == leader)[0]["rel"]
        return F.struct(x["row"].alias("row"), leader.alias("leader_rank"), rel.alias("related_albums"))

    labelled = with_groups.select(F.explode(F.transform("items", label)).alias("o"))
    return labelled.select(*[F.col(f"o.row.{c}").alias(c) for c in cols],
                           F.col("o.leader_rank").cast("int").alias("leader_rank"),
                           F.col("o.related_albums").alias("related_albums"))


def drop_editions(grouped: DataFrame) -> DataFrame:
    """Keep one album per edition group: earliest release, then shortest title, then id."""
    pick = F.struct("album_release_date", F.length("album_name").alias("len"), "sp_album_id", "album_name")
    kept = grouped.groupBy("sp_artist_id", "leader_rank").agg(F.min(pick).alias("p"))
    return kept.select("sp_artist_id", F.col("leader_rank").cast("int").alias("leader_rank"),
                       F.col("p.sp_album_id").alias("sp_album_id"), F.col("p.album_name").alias("album_name"),
                       F.col("p.album_release_date").alias("album_release_date"))
