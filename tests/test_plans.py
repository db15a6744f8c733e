"""Plan shapes that matter at scale: pushdown, partial aggregation, no Cartesian products."""

import os
import re

from riffcat.plans import album_jobs, catalog_jobs, insight_jobs, matching_jobs, rollup_jobs
from tests.conftest import data_root


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def tables():
    return os.path.join(data_root(), "sf0.001")


def test_roll_up_is_one_scan_and_one_shuffle_with_partial_sets(spark):
    p = plan(rollup_jobs.run_band_genres(spark, tables()))
    assert p.count("FileScan parquet") == 1
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_collect_set" in p
    assert "ReadSchema: struct<file_path:string,line:string>" in p


def test_no_cartesian_products(spark):
    for job in (album_jobs.run_similar_titles, album_jobs.run_group_editions, rollup_jobs.run_genre_cooccurrence,
                matching_jobs.run_search_candidates, rollup_jobs.run_acronym_for, album_jobs.run_full_catalogue_dataset):
        p = plan(job(spark, tables()))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_python_only_in_title_scoring(spark):
    for job in (matching_jobs.run_match_outcomes, rollup_jobs.run_band_genres, album_jobs.run_artist_albums,
                rollup_jobs.run_word_index, matching_jobs.run_enrich_bands):
        p = plan(job(spark, tables()))
        assert "Python" not in p and "ArrowEval" not in p
    assert "ArrowEvalPython" in plan(album_jobs.run_similar_titles(spark, tables()))


def test_limits_are_applied_before_the_shuffle(spark):
    p = plan(album_jobs.run_artist_albums(spark, tables()))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_column_pruning_reaches_the_scan(spark):
    p = plan(album_jobs.run_filter_albums(spark, tables()))
    assert "In(album_group, [album,single])" in p.split("PushedFilters:")[1].split("\n")[0]
    assert "total_tracks" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_names_are_numbered_only_where_numbers_are_used(spark):
    for job in (matching_jobs.run_search_candidates, matching_jobs.run_match_artists, matching_jobs.run_dedupe_artists,
                album_jobs.run_all_albums):
        assert "monotonically_increasing_id" not in plan(job(spark, tables())) and "Scan ExistingRDD" not in plan(job(spark, tables()))


def test_wide_dataset_reads_only_the_features_it_keeps(spark):
    p = plan(album_jobs.full_dataset(spark, tables()))
    scan = next(x for x in p.split("ReadSchema:")[1:] if "danceability" in x).split("\n")[0]
    assert "liveness" not in scan and "musical_key" not in scan


def test_catalogue_reports_read_only_their_columns(spark):
    p = plan(catalog_jobs.run_top_catalogue_genres(spark, tables()))
    assert "followers" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_pairs_of_searches_and_artists_are_not_sorted(spark):
    p = plan(insight_jobs.run_catalogue_at_request_time(spark, tables()))
    assert re.search(r"HashAggregate\(keys?=\[request_id", p) and not re.search(r"SortAggregate\(keys?=\[request_id", p)


def test_names_to_match_are_stripped_once(spark):
    p = plan(matching_jobs.run_match_artists(spark, tables()))
    assert p.count("regexp_replace(") == 1
