"""Help with names that exact matching leaves open: which of several artists, and which nearly equal one."""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffcat.functions import name_keys
from riffcat.functions.genres import GENRE_TOKEN_SPLIT

# Ship the key function with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(name_keys)

#: Keys shorter than this must be equal: one typing error turns too many short names into each other.
LEAST_LETTERS = 6
#: Keys are cut into so many parts to find those that agree in all but one. More parts mean more rows to shuffle, and fewer keys that are compared in vain.
PARTS = 5


def genre_words(genres: Column) -> Column:
    """The distinct words of an array of genres; null genres have none."""
    words = F.flatten(F.transform(genres, lambda g: F.split(g, GENRE_TOKEN_SPLIT)))
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def resolve_multiple_matches(matches: DataFrame, listed: DataFrame) -> DataFrame:
    """One artist for each matched name: the one whose genres share the most words with the lists that hold the name.

    ``listed`` has ``mad_artist_name, genre``, repeats allowed. Ties go to the artist with more followers, then to the smaller
    id. A name with one match keeps it, whatever its genres.
    """
    lists = listed.groupBy("mad_artist_name").agg(F.collect_set("genre").alias("list_genres"))
    none = F.array().cast("array<string>")
    shared = F.size(F.array_intersect(genre_words(F.coalesce("list_genres", none)),
                                      genre_words(F.filter(F.coalesce("sp_genres", none), lambda g: g.isNotNull()))))
    scored = matches.join(lists, "mad_artist_name", "left").withColumn("shared_tokens", shared)
    order = F.struct(-F.col("shared_tokens"), F.col("sp_followers").isNull(), -F.col("sp_followers"), "sp_artist_id")
    best = scored.groupBy("mad_artist_name").agg(
        F.min_by(F.struct("sp_artist_id", "sp_artist_name", "shared_tokens"), order).alias("best"),
        F.count_distinct("sp_artist_id").alias("n_matches"))
    return best.select("mad_artist_name", "best.sp_artist_id", "best.sp_artist_name", "n_matches", "best.shared_tokens")


def _with_key(df: DataFrame, col: str) -> DataFrame:
    @F.pandas_udf("string")
    def key(texts: pd.Series) -> pd.Series:
        return texts.map(name_keys.plain_key, na_action="ignore")
    return df.withColumn("key", key(col)).filter("key != ''")


def _with_gaps(key: Column, longer: int = 0) -> Column:
    """Hashes of the key with one of its parts left out, for each part; null for a key that is too short to allow for an error.

    The parts are those of a key that has ``longer`` letters fewer, and the part left out makes up for the difference. One typing error
    falls into one part. So of two keys that are one error apart, one has a hash in common with the other, if that is taken as ``longer``
    by the difference of their lengths.
    """
    length = F.char_length(key) - longer
    end = lambda part: F.floor(length * part / PARTS).cast("int")
    rests = [F.xxhash64(length, F.lit(part), F.substring(key, F.lit(1), end(part)), F.substring(key, end(part + 1) + longer + 1, F.char_length(key)))
             for part in range(PARTS)]
    return F.when(F.char_length(key) >= LEAST_LETTERS, F.array(*rests))


def suggest_near_matches(names: DataFrame, artists: DataFrame) -> DataFrame:
    """The nearest artist for each of ``names`` that some artist fits: ``mad_artist_name, sp_artist_id, sp_artist_name, distance``.

    Names are compared by :func:`~riffcat.functions.name_keys.plain_key`. Equal keys fit (distance 0), and so do keys of six letters or more that are one
    insertion, deletion or replacement apart (distance 1). The nearest artist wins, then the most popular, then the
    smallest id. Only the best artist of each key takes part in the comparison, and only keys that agree in all but one of their parts are compared.
    """
    named = _with_key(names.select("mad_artist_name"), "mad_artist_name")
    rank = F.struct(F.col("popularity").isNull().alias("unrated"), (-F.col("popularity")).alias("rating"), "artist_id", "name")
    best = _with_key(artists.select("artist_id", "name", "popularity"), "name").groupBy("key").agg(F.min(rank).alias("artist"))

    # Spark estimates sizes from compressed files and leaves out that each key has several hashes. It would take the names
    # for a small table and send them all through the driver, hence the hints.
    keys = named.select("key").distinct()
    equal = keys.hint("merge").join(best, "key").select("key", F.lit(0).alias("distance"), "artist")
    # The artists' keys are compared without what else is known of the artists, which is looked up for the few that fit.
    left = keys.select("key", F.explode(_with_gaps(F.col("key"))).alias("rest"))
    right = best.select(F.col("key").alias("other"), F.explode(F.concat(*[_with_gaps(F.col("key"), n) for n in (-1, 0, 1)])).alias("rest"))
    pairs = left.hint("merge").join(right, "rest").filter(F.levenshtein("key", "other", 1) == 1).select("key", "other")
    near = pairs.hint("merge").join(best.withColumnRenamed("key", "other"), "other").select("key", F.lit(1).alias("distance"), "artist")
    chosen = equal.union(near).groupBy("key").agg(F.min(F.struct("distance", "artist")).alias("best"))
    return named.hint("merge").join(chosen, "key").select("mad_artist_name", F.col("best.artist.artist_id").alias("sp_artist_id"),
                                            F.col("best.artist.name").alias("sp_artist_name"), "best.distance")
