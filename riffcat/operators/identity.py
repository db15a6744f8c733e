"""Artists that the catalogue lists under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffcat.functions.text import strip_ws
from riffcat.operators.components import connected_components


def artist_identity_groups(artist_catalog: DataFrame, album_catalog: DataFrame) -> DataFrame:
    """``artist_id, group_id, n_ids`` for every catalogue artist; ids of one artist share the smallest of them as ``group_id``.

    Two ids are linked if they share a name and also an album title or a genre, whichever snapshot says so. Case and outer white space don't count, and blank texts are never shared.
    Ids with the same name and the same title or genre are each linked with the smallest of them only, so a common combination gives no pairs.
    """
    def plain(text: Column) -> Column:
        return F.upper(strip_ws(text))

    names = artist_catalog.select("artist_id", plain(F.col("name")).alias("name")).where("name != ''").distinct()
    genres = artist_catalog.select("artist_id", F.explode("genres").alias("shared")).select("artist_id", F.lit("genre").alias("kind"), plain(F.col("shared")).alias("shared"))
    titles = album_catalog.select("artist_id", F.lit("title").alias("kind"), plain(F.col("name")).alias("shared"))
    both = names.join(genres.union(titles).where("shared != ''").distinct(), "artist_id")
    smallest = both.groupBy("name", "kind", "shared").agg(F.min("artist_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = both.join(smallest, ["name", "kind", "shared"]).select(F.col("artist_id").alias("a"), "b").where("a != b").distinct()
    groups = artist_catalog.select("artist_id").distinct().join(connected_components(links).withColumnRenamed("node", "artist_id"), "artist_id", "left").select(
        "artist_id", F.coalesce("component", "artist_id").alias("group_id"))
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("n_ids")), "group_id").select("artist_id", "group_id", "n_ids")
