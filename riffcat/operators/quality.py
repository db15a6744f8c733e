"""Row checks that split usable input from rows to quarantine, with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffcat.functions.text import NULL_LIKE_VALUES, file_name_of, strip_ws
from riffcat.sources.genre_files import is_list_file
from riffcat.sources.replies import SEARCH_BODY, parse_json

ALBUM_GROUPS = ("album", "single", "compilation", "appears_on")

# Release date shape for each precision.
DATE_PATTERNS = {"year": ("^[0-9]{4}$", "yyyy"), "month": ("^[0-9]{4}-[0-9]{2}$", "yyyy-MM"),
                 "day": ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")}


def validate_genre_lines(genre_lines: DataFrame) -> DataFrame:
    """``line_id, reason, clean_name`` for every line.

    Reasons, first that applies: not_a_list, blank, null_like, padded; null when
    the line is clean.  ``clean_name`` is the stripped text of clean and padded
    lines.
    """
    stripped = strip_ws(F.col("line"))
    is_list = is_list_file(file_name_of(F.col("file_path")))
    reason = (F.when(~is_list, F.lit("not_a_list"))
              .when(stripped == "", F.lit("blank"))
              .when(F.lower(stripped).isin(*NULL_LIKE_VALUES), F.lit("null_like"))
              .when(stripped != F.col("line"), F.lit("padded")))
    out = genre_lines.select("line_id", reason.alias("reason"), stripped.alias("_s"))
    return out.select("line_id", "reason",
                      F.when(F.col("reason").isNull() | (F.col("reason") == "padded"), F.col("_s"))
                      .alias("clean_name"))


def validate_search_responses(responses: DataFrame) -> DataFrame:
    """``request_id, reason, n_items`` for every search request."""
    return search_reasons(responses).select("request_id", "reason", "n_items")


def search_reasons(responses: DataFrame) -> DataFrame:
    """``request_id, requested_at, reason, n_items, item_ids``; ``reason`` is null for a reply that can be used."""
    parsed = parse_json(F.col("body"), SEARCH_BODY)
    status = F.col("http_status")
    items = F.col("_p.artists.items")
    reason = (F.when(status.isNull(), F.lit("no_reply"))
              .when(status == 429, F.lit("rate_limited"))
              .when((status >= 500) & (status <= 599), F.lit("server_error"))
              .when(status != 200, F.lit("other_status"))
              .when(F.col("_p").isNull(), F.lit("bad_json"))
              .when(items.isNull(), F.lit("no_items")))
    return responses.select("request_id", "requested_at", "http_status", parsed.alias("_p")).select(
        "request_id", "requested_at", reason.alias("reason"), F.size(items).cast("int").alias("n_items"), items["id"].alias("item_ids"))


def _bad_date() -> F.Column:
    d, p = F.col("release_date"), F.col("release_date_precision")
    ok = F.lit(False)
    for precision, (shape, fmt) in DATE_PATTERNS.items():
        valid = d.rlike(shape) & F.try_to_timestamp(d, F.lit(fmt)).isNotNull()
        ok = F.when(p == precision, valid).otherwise(ok)
    return ~F.coalesce(ok, F.lit(False)) | F.coalesce(F.substring(d, 1, 4) == "0000", F.lit(True))


def validate_album_catalog(album_catalog: DataFrame) -> DataFrame:
    """Per album row: ``bad_date``, ``bad_group`` and ``no_markets`` flags."""
    bad_group = ~F.coalesce(F.col("album_group").isin(*ALBUM_GROUPS), F.lit(False))
    no_markets = F.coalesce(F.size("markets") == 0, F.lit(True))
    return album_catalog.select("album_id", "fetched_at", _bad_date().alias("bad_date"),
                                bad_group.alias("bad_group"), no_markets.alias("no_markets"))


def _utc_day(time_col: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time_col) / 86_400_000_000).cast("int"))


def search_error_report(responses: DataFrame) -> DataFrame:
    """Daily search counts by result, to watch rate limits and failures."""
    checked = search_reasons(responses)
    r = F.col("reason")

    def n(cond):
        return F.sum(cond.cast("int")).cast("bigint")

    return checked.groupBy(_utc_day("requested_at").alias("day")).agg(
        F.count("*").alias("n_requests"),
        n(r.isNull()).alias("n_ok"),
        n(F.coalesce(r == "rate_limited", F.lit(False))).alias("n_rate_limited"),
        n(F.coalesce(r == "server_error", F.lit(False))).alias("n_server_error"),
        n(F.coalesce(r == "no_reply", F.lit(False))).alias("n_no_reply"),
        n(F.coalesce(r == "bad_json", F.lit(False))).alias("n_bad_json"))
