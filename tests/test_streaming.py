"""Streaming jobs over small arriving files: restarts and late rows change nothing."""

import datetime as dt
import json
import tempfile

import pytest

from riffcat.operators.matching import match_candidates, match_outcomes, outcomes_from_candidates
from riffcat.operators.rollup import band_genres
from riffcat.sources.genre_files import scan_genre_files
from riffcat.streaming.rollup_stream import current_rollup, stream_genre_rollup

LINE_SCHEMA = "line_id long, file_path string, line_no int, line string, ingested_at timestamp"
REPLY_SCHEMA = ("request_id long, query string, item_limit int, requested_at timestamp, http_status int, "
                "retry_after string, body string")


def _t(day):
    return dt.datetime(2024, 1, day)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_rollup_stream_resumes_and_ignores_repeats(spark):
    d = tempfile.mkdtemp(prefix="stream-")
    first = [(1, "l/a/black_metal_bands.txt", 1, "Ember", _t(1)), (2, "l/a/doom_bands.txt", 1, "Ember", _t(2)),
             (3, "l/a/notes.txt", 1, "Skip", _t(2))]
    second = [(4, "l/a/black_metal_bands.txt", 1, "Ember", _t(9)),  # a late re-delivery
              (5, "l/a/bands.txt", 1, "Tomb", _t(3)), (6, "l/a/doom_bands.txt", 2, "Tomb", _t(4))]
    _lines(spark, first).write.mode("append").parquet(f"{d}/in")
    stream_genre_rollup(spark, f"{d}/in", _lines(spark, []).schema, f"{d}/out", f"{d}/ck", max_files=1)
    _lines(spark, second).coalesce(2).write.mode("append").parquet(f"{d}/in")
    stream_genre_rollup(spark, f"{d}/in", _lines(spark, []).schema, f"{d}/out", f"{d}/ck", max_files=1)
    got = {r.mad_band_name: r.mad_genres for r in current_rollup(spark, f"{d}/out").collect()}
    assert got == {"Ember": "black metal//doom", "Tomb": "//doom"}
    batch = band_genres(scan_genre_files(_lines(spark, first + second)))
    assert got == {r.mad_band_name: r.mad_genres for r in batch.collect()}


def _reply(rid, query, day, status, items):
    """A made-up search reply for the tests."""
    body = None if items is None else json.dumps({"artists": {"items": items}})
    return (rid, query, 10, _t(day), status, None, body)


def _hit(i, name, genres):
    return {"id": i, "name": name, "genres": genres, "followers": None, "popularity": 1}
