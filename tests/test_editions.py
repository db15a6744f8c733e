"""Edition groups of made-up discographies, and the one album kept of each."""

import os

from riffcat.operators import albums as A
from riffcat.plans import album_jobs
from tests.conftest import data_root

GROUPED = "sp_artist_id string, leader_rank int, sp_album_id string, album_name string, album_release_date string"


def test_earliest_then_shortest_then_lowest_id_stays(spark):
    rows = [("a", 1, "x", "Ash (Deluxe Edition)", "1999"), ("a", 1, "y", "Ash", "2001"),  # the earliest, though longer
            ("a", 2, "p", "Ruin - Live", "2003"), ("a", 2, "q", "Ruin", "2003"),  # the shorter title
            ("a", 3, "n", "Tide", "2004"), ("a", 3, "m", "Tide", "2004"),  # the lower id
            ("b", 1, "z", "Ash", "2010")]  # another artist's group
    got = {(r.sp_artist_id, r.leader_rank): r.sp_album_id for r in A.drop_editions(spark.createDataFrame(rows, GROUPED)).collect()}
    assert got == {("a", 1): "x", ("a", 2): "q", ("a", 3): "m", ("b", 1): "z"}


def test_edition_grouping_job_puts_every_listed_album_into_a_group_it_is_similar_to(spark):
    tables = os.path.join(data_root(), "sf0.001")
    listed = {(r.sp_artist_id, r.rank) for r in album_jobs.run_artist_albums(spark, tables).collect()}
    rows = album_jobs.run_album_edition_grouping(spark, tables).collect()
    similar = {(r.sp_artist_id, r["rank"], r.other_rank) for r in album_jobs.run_similar_titles(spark, tables).collect()}
    assert {(r.sp_artist_id, r["rank"]) for r in rows} == listed and len(rows) == len(listed)
    leaders = {(r.sp_artist_id, r["rank"]) for r in rows if r["rank"] == r.leader_rank}
    for r in rows:
        assert (r.sp_artist_id, r.leader_rank) in leaders
        assert r["rank"] == r.leader_rank or (r.sp_artist_id, r.leader_rank, r["rank"]) in similar
