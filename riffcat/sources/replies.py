"""Recorded service replies: artist searches and album lists.

Replies arrive as JSON text.  They are parsed once with ``from_json`` against a
fixed schema; a corrupt-record column tells truncated or non-JSON bodies apart
from well-formed ones, so no Python runs on this path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riffcat.functions.text import strip_ws

CORRUPT = "_corrupt_record"

FOLLOWERS = StructType([StructField("href", StringType()), StructField("total", LongType())])

ARTIST_ITEM = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("genres", ArrayType(StringType())),
    StructField("followers", FOLLOWERS),
    StructField("popularity", IntegerType()),
    StructField("type", StringType()),
])

SEARCH_BODY = StructType([
    StructField("artists", StructType([
        StructField("items", ArrayType(ARTIST_ITEM)),
        StructField("limit", IntegerType()),
        StructField("offset", IntegerType()),
        StructField("total", LongType()),
    ])),
    StructField(CORRUPT, StringType()),
])

ALBUM_ITEM = StructType([
    StructField("album_group", StringType()),
    StructField("album_type", StringType()),
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("release_date", StringType()),
    StructField("total_tracks", IntegerType()),
])

ALBUM_BODY = StructType([
    StructField("items", ArrayType(ALBUM_ITEM)),
    StructField("limit", IntegerType()),
    StructField("offset", IntegerType()),
    StructField("total", LongType()),
    StructField("next", StringType()),
    StructField(CORRUPT, StringType()),
])

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_json(body: Column | str, schema: StructType) -> Column:
    """Parse a JSON body; the result is null when the body is null or malformed."""
    parsed = F.from_json(body, schema, _JSON_OPTIONS)
    return F.when(parsed.isNotNull() & parsed[CORRUPT].isNull(), parsed)


def latest_first(*order: str) -> list[Column]:
    return [F.col(c).desc() for c in order]


def _resolved_with_parsed(responses: DataFrame) -> DataFrame:
    """Final reply per stripped query, with the parsed body kept for later steps."""
    ranked = (responses.withColumn("key", strip_ws(F.col("query")))
              .withColumn("_rn", F.row_number().over(
                  Window.partitionBy("key").orderBy(*latest_first("requested_at", "request_id"))))
              .where(F.col("_rn") <= 2))
    whole_seconds = F.coalesce(F.col("retry_after").rlike("^[0-9]+$"), F.lit(False))
    prev_retry = (F.col("_rn") == 2) & (F.col("http_status") == 429) & whole_seconds
    latest = F.struct("http_status", "body", "requested_at", "request_id")
    grouped = ranked.groupBy("key").agg(
        F.min_by(latest, F.col("_rn")).alias("r"),
        F.max(prev_retry.cast("int")).alias("_retry"))
    parsed = parse_json(F.col("r.body"), SEARCH_BODY)
    status = F.col("http_status")
    error = (F.when(status.isNull(), F.lit("no_reply"))
             .when(status == 429, F.lit("rate_limited"))
             .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
             .when(F.col("parsed").isNull(), F.lit("bad_body")))
    return (grouped.select(
        "key",
        F.col("r.http_status").alias("http_status"),
        F.col("r.body").alias("body"),
        (F.col("_retry") + 1).cast("int").alias("attempts"),
        F.col("r.requested_at").alias("requested_at"),
        F.col("r.request_id").alias("request_id"),
        parsed.alias("parsed"))
        .withColumn("error", error))


def resolve_search_retries(responses: DataFrame) -> DataFrame:
    """One final reply per searched name: ``key, http_status, body, attempts, error``.

    The key is the query stripped of surrounding whitespace.  The final reply is the
    latest request (``requested_at``, then the higher ``request_id``).  ``attempts``
    is 2 when the request just before it was a rate-limited 429 carrying a whole
    number of seconds in ``retry_after``, which is when one retry is made.  Only the
    last two requests of a key are kept before the shuffle, so a name searched many
    times costs no more than one searched twice.
    """
    return _resolved_with_parsed(responses).select("key", "http_status", "body", "attempts", "error")


def _candidates_from(resolved: DataFrame) -> DataFrame:
    ok = F.col("error").isNull()
    items = F.when(ok, F.col("parsed.artists.items"))
    n = F.when(ok, F.coalesce(F.size(items), F.lit(0))).cast("bigint")
    exploded = resolved.select(F.col("key").alias("mad_artist_name"), n.alias("n_candidates"),
                               F.posexplode_outer(items).alias("pos", "item"))
    return exploded.select(
        "mad_artist_name", "n_candidates",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.id").alias("id"),
        F.col("item.name").alias("name"),
        F.col("item.genres").alias("genres"),
        F.col("item.followers").alias("followers"),
        F.col("item.popularity").alias("popularity"))


def parse_artist_responses(responses: DataFrame) -> DataFrame:
    """One row per searched name and hit, in reply order, from the raw request log.

    A reply with no items keeps one row with null ``rank`` and item fields and
    ``n_candidates`` 0; a failed reply keeps such a row with ``n_candidates`` null.
    """
    return _candidates_from(_resolved_with_parsed(responses))


def parse_album_responses(album_responses: DataFrame) -> DataFrame:
    """One row per album item of every well-formed 200 reply, in reply order."""
    parsed = parse_json(F.col("body"), ALBUM_BODY)
    ok = album_responses.where(F.col("http_status") == 200).withColumn("parsed", parsed).where(
        F.col("parsed").isNotNull())
    exploded = ok.select("request_id", F.col("artist_id").alias("sp_artist_id"),
                         F.posexplode(F.col("parsed.items")).alias("pos", "item"))
    return exploded.select("request_id", "sp_artist_id", *_album_item_columns())


def _album_item_columns() -> list[Column]:
    return [
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.album_group").alias("album_group"),
        F.col("item.id").alias("sp_album_id"),
        F.col("item.name").alias("album_name"),
        F.col("item.release_date").alias("album_release_date"),
        F.col("item.total_tracks").alias("track_count"),
    ]


def latest_album_replies(album_responses: DataFrame) -> DataFrame:
    """The latest album-list reply per artist, with ``parsed`` null when unusable."""
    latest = F.struct("requested_at", "request_id", "http_status", "body")
    per_artist = album_responses.groupBy("artist_id").agg(
        F.max_by(latest, F.struct("requested_at", "request_id")).alias("r"))
    ok = (F.col("r.http_status") == 200)
    return per_artist.select(
        F.col("artist_id").alias("sp_artist_id"),
        F.col("r.request_id").alias("request_id"),
        F.col("r.http_status").alias("http_status"),
        F.when(ok, parse_json(F.col("r.body"), ALBUM_BODY)).alias("parsed"))


def albums_from_replies(latest_replies: DataFrame) -> DataFrame:
    """Album rows of the usable latest replies: one per artist and item, rank 1-based."""
    exploded = latest_replies.where(F.col("parsed").isNotNull()).select(
        "sp_artist_id", F.posexplode(F.col("parsed.items")).alias("pos", "item"))
    return exploded.select("sp_artist_id", *_album_item_columns())


def failed_album_artists(latest_replies: DataFrame) -> DataFrame:
    """Artists whose latest album reply failed or did not parse."""
    return latest_replies.where(F.col("parsed").isNull()).select("sp_artist_id", "request_id", "http_status")
