"""The catalogue as it stood at the time of each search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffcat.functions.text import strip_ws
from riffcat.operators.matching import search_key
from riffcat.operators.quality import search_reasons


def artist_states(artist_catalog: DataFrame) -> DataFrame:
    """``artist_id, name, since, until``: what each snapshot says holds until the artist's next one (``until`` is null for the last).

    Of rows with the same time one counts.
    """
    once = artist_catalog.groupBy("artist_id", F.col("snapshot_at").alias("since")).agg(F.max("name").alias("name"))
    return once.withColumn("until", F.lead("since").over(Window.partitionBy("artist_id").orderBy("since")))


def catalogue_at_request_time(responses: DataFrame, artist_catalog: DataFrame) -> DataFrame:
    """``request_id, n_known, last_snapshot_at, n_found`` for every recorded search.

    An as-of join: a search meets the artists that had its name, ignoring case, when it was made. ``n_found`` counts those that the reply lists; it
    is null for a reply that can't be used. Snapshots taken later change nothing. Searches and states meet by name, so no others are compared.
    """
    searches = responses.join(search_reasons(responses).select("request_id", "reason", "item_ids"), "request_id").select(
        "request_id", "requested_at", "reason", "item_ids", search_key(strip_ws(F.col("query"))).alias("key"))
    states = artist_states(artist_catalog).select(search_key(F.col("name")).alias("key"), "artist_id", "since", "until")
    then = (searches.key == states.key) & (states.since <= searches.requested_at) & (states.until.isNull() | (searches.requested_at < states.until))
    found = F.coalesce(F.array_contains("item_ids", F.col("artist_id")), F.lit(False)).cast("long")
    # A flag rather than the reason's text: with text among the results Spark would sort all pairs, each with the reply's list of ids.
    usable = F.first(F.col("reason").isNull())
    return searches.join(states, then, "left").groupBy("request_id").agg(
        F.count("artist_id").alias("n_known"), F.max("since").alias("last_snapshot_at"),
        F.when(usable, F.sum(found)).alias("n_found"))
