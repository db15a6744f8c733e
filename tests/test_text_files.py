"""Text written to CSV and list files comes back as it was."""

import datetime as dt
import tempfile

import pytest

from riffcat.operators.quality import search_error_report
from riffcat.operators.sampling import profile_table
from riffcat.plans import rollup_jobs
from tests.conftest import data_root

SCHEMA = "name string, genres string"
# Made-up names with line ends, marks and markers that file formats give a meaning to.
NAMES = ["Ember\r", "Tomb", "Ash\rFall", "\\N", "", " pad ", 'say "doom"', "\ufeffMark", "a,b", "x\r"]


def test_random_band_acronym_takes_a_word_of_each_letter(spark):
    tables = f"{data_root()}/sf0.001"
    words = {(r.letter, r.word) for r in rollup_jobs.run_scan_word_lists(spark, tables).collect()}
    first, again = (rollup_jobs.run_random_band_acronym(spark, tables, seed=5).collect() for _ in range(2))
    assert first == again and len(first) == 1
    phrase = next(v for v in first[0] if isinstance(v, str) and " " in v)
    assert [(w[0], w) in words for w in phrase.split(" ")] == [True] * 4
    assert [w[0] for w in phrase.split(" ")] == list("TRVE")


def test_profile_takes_nan_for_a_name(spark):
    got = {r.summary: r.v for r in profile_table(spark.createDataFrame([("1",), ("3",), ("nan",)], "v string")).collect()}
    assert (got["count"], got["mean"]) == ("3", "2.0")


def test_error_report_uses_utc_days(spark):
    row = (1, "Ember", 10, dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc), 503, None, None)
    schema = "request_id long, query string, item_limit int, requested_at timestamp, http_status int, retry_after string, body string"
    log = spark.createDataFrame([row], schema)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert str(search_error_report(log).first().day) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
