"""Hand-sized inputs with known answers, covering the edge cases of each operator."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riffcat.operators import albums as A
from riffcat.operators import matching as M
from riffcat.operators import rollup as R
from riffcat.operators import words as W
from riffcat.operators.indexing import batch_range, dense_index, slice_batches
from riffcat.operators.sampling import profile_table, sample_rows
from riffcat.sources.genre_files import read_genre_dir, scan_genre_files, tag_genre
from riffcat.sources.replies import parse_artist_responses, resolve_search_retries

GENRE_FILES = {
    "black_metal_bands.txt": "Ashen Tomb\nVoid-Ritual\nEmber\nEmber\nWeiß\n",
    "death_metal_bands.txt": "Ashen Tomb\r\nEMBER\r\nRust, Inc.\r\n",
    "doom_bands.txt": "Ashen Tomb\n\n Thorn \nNone",
    "notes.txt": "x\n",
}


@pytest.fixture()
def genre_dir():
    d = tempfile.mkdtemp(prefix="genres-")
    for name, text in GENRE_FILES.items():
        with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return d


def test_genre_files_roll_up(spark, genre_dir):
    lines = read_genre_dir(spark, genre_dir)
    assert lines.count() == 12
    rolled = {r.mad_band_name: r.mad_genres for r in R.band_genres(lines).collect()}
    assert rolled == {
        "Ashen Tomb": "black metal//death metal//doom", "Ember": "black metal", "Void-Ritual": "black metal",
        "Weiß": "black metal", "EMBER": "death metal", "Rust, Inc.": "death metal", "": "doom",
        " Thorn ": "doom", "None": "doom"}
    names = sorted(r.mad_artist_name for r in R.distinct_names(lines).collect())
    assert names == sorted(["Ashen Tomb", "Void-Ritual", "Ember", "Weiß", "EMBER", "Rust, Inc.", "Thorn", "None"])


def test_tag_genre_file_rule(spark):
    paths = ["a/black_metal_bands.txt", "a/bands.txt", "a/bands_list.txt", "a/notes.txt",
             "a/black_metal_bands.txt.bak", "a/post-metal_bands.txt", "README.md"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "line_id long, file_path string")
    got = {r.file_name: (r.is_list, r.genre) for r in tag_genre(df).collect()}
    assert got == {"black_metal_bands.txt": (True, "black metal"), "bands.txt": (True, ""),
                   "bands_list.txt": (False, None), "notes.txt": (False, None),
                   "black_metal_bands.txt.bak": (False, None), "post-metal_bands.txt": (True, "post-metal"),
                   "README.md": (False, None)}


def _lines(spark, rows):
    return spark.createDataFrame([(i, f"lists/u/{f}", i, t) for i, (f, t) in enumerate(rows)],
                                 "line_id long, file_path string, line_no int, line string")


def test_gather_names_strip_unicode_whitespace_and_number_densely(spark):
    # Made-up list lines with tabs, no-break spaces, a byte-order mark and blanks.
    rows = [("a_bands.txt", "\tZed "), ("a_bands.txt", "zed"), ("b_bands.txt", "Zed"),
            ("b_bands.txt", "﻿Bom"), ("b_bands.txt", " \r"), ("a_bands.txt", "NA")]
    scanned = scan_genre_files(_lines(spark, rows))
    got = [(r.seq, r.mad_artist_name) for r in R.gather_band_names(scanned).orderBy("seq").collect()]
    assert got == [(0, "NA"), (1, "Zed"), (2, "zed"), (3, "﻿Bom")]


def test_slice_batches_ranges():
    assert batch_range(3000, 0, 0) == (0, 1250)
    assert batch_range(3000, 0, 1300) == (0, 2500)
    assert batch_range(3000, 1250, 0) == (1250, 2500)
    assert batch_range(3000, 2500, 0) == (2500, 3000)
    assert batch_range(3000, 0, None) == (0, 3000)


def test_slice_batches_rows(spark):
    names = spark.range(3000).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("mad_artist_name"))
    part = slice_batches(names, 1250, 0, 1250, total=3000)
    assert part.count() == 1250
    assert {r.batch for r in part.collect()} == {1}


def test_dense_index_is_dense_under_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("k"))
    got = sorted((r.seq, r.k) for r in dense_index(df, ["k"], "seq", partitions=7).collect())
    assert got == [(i, i) for i in range(5000)]


def _search_log(spark):
    # A made-up search log: invented artists, a rate-limited reply and one truncated body.
    def body(items):
        import json
        return json.dumps({"artists": {"items": items, "limit": 10, "offset": 0, "total": len(items)}})

    def item(i, name, genres):
        return {"id": i, "name": name, "genres": genres, "followers": {"href": None, "total": 5}, "popularity": 1}

    ember = [item("a3", "Ember", ["doom metal"]), item("a4", "ember", ["post-hardcore"]),
             item("a5", "Ember", ["dance pop"])]
    rows = [
        (1, "Ashen Tomb", 200, None, body([item("a1", "ASHEN TOMB", ["black metal", "death metal"]),
                                            item("a2", "Ashen Tombs", ["metal"])])),
        (2, "Ember", 200, None, body(ember)),
        (3, "EMBER ", 200, None, body(ember)),
        (4, "Weiß", 200, None, body([item("a6", "WEISS", ["punk"])])),
        (5, "Void-Ritual", 200, None, body([item("a7", "Void-Ritual", ["heavy psych", "straight edge"])])),
        (6, "Thorn", 200, None, body([item("a8", "Thorn", [])])),
        (7, "Rust, Inc.", 200, None, body([])),
        (8, "None", 429, "2", None),
        (9, "Broken", 200, None, '{"artists": {"items": [{"id": "x"'),
    ]
    return spark.createDataFrame(
        [(rid, q, 10, f"2024-01-0{rid}T00:00:00", s, ra, b) for rid, q, s, ra, b in rows],
        "request_id long, query string, item_limit int, requested_at string, http_status int, "
        "retry_after string, body string").withColumn("requested_at", F.to_timestamp("requested_at"))


def test_matching_outcomes_and_report(spark):
    log = _search_log(spark)
    candidates = parse_artist_responses(log)
    matches = M.match_candidates(candidates)
    got = sorted((r.mad_artist_name, r.sp_artist_id) for r in matches.collect())
    assert got == [("Ashen Tomb", "a1"), ("EMBER", "a3"), ("EMBER", "a4"), ("Ember", "a3"), ("Ember", "a4"),
                   ("Weiß", "a6")]
    outcomes = {r.mad_artist_name: r.outcome for r in M.match_outcomes(candidates, matches).collect()}
    assert outcomes == {"Ashen Tomb": "single", "Ember": "multiple", "EMBER": "multiple", "Weiß": "single",
                        "Void-Ritual": "filtered", "Thorn": "filtered", "Rust, Inc.": "no_results",
                        "None": "error", "Broken": "error"}
    single_pass = {r.mad_artist_name: r.outcome for r in M.outcomes_from_candidates(candidates).collect()}
    assert single_pass == outcomes
    report = M.match_report(M.match_outcomes(candidates, matches)).first().asDict()
    assert report == {"regular_matched": 2, "non_matched": 4, "no_results": 1, "multiple_matched": 2, "errors": 2}
    errors = {r.key: r.error for r in resolve_search_retries(log).collect()}
    assert errors["None"] == "rate_limited" and errors["Broken"] == "bad_body"


def test_match_report_empty_is_zero(spark):
    empty = spark.createDataFrame([], "mad_artist_name string, n_candidates long, n_matches long, outcome string")
    assert M.match_report(empty).first().asDict() == {
        "regular_matched": 0, "non_matched": 0, "no_results": 0, "multiple_matched": 0, "errors": 0}


def test_retry_counts_attempts(spark):
    # Made-up requests: a rate limit with a usable retry-after, and one without.
    rows = [(1, "X", "2024-01-01 00:00:00", 429, "2"), (2, "X", "2024-01-01 00:00:03", 200, None),
            (3, "Y", "2024-01-01 00:00:00", 429, "soon"), (4, "Y", "2024-01-01 00:00:01", 429, None)]
    log = spark.createDataFrame([(a, b, 10, c, d, e, '{"artists": {"items": []}}' if d == 200 else None)
                                 for a, b, c, d, e in rows],
                                "request_id long, query string, item_limit int, requested_at string, "
                                "http_status int, retry_after string, body string"
                                ).withColumn("requested_at", F.to_timestamp("requested_at"))
    got = {r.key: (r.attempts, r.error) for r in resolve_search_retries(log).collect()}
    assert got == {"X": (2, None), "Y": (1, "rate_limited")}


def test_enrich_bands_keeps_every_band(spark):
    bands = spark.createDataFrame([(" Ember ", "doom"), ("", "doom"), ("Other", "x")], "mad_band_name string, "
                                  "mad_genres string")
    matches = spark.createDataFrame([("Ember", "E", "a3", ["doom metal"], 1, 2), ("Ember", "e", "a4", [], 1, 2)],
                                    "mad_artist_name string, sp_artist_name string, sp_artist_id string, "
                                    "sp_genres array<string>, sp_followers long, sp_popularity int")
    got = sorted((r.mad_band_name, r.sp_artist_id) for r in M.enrich_bands(bands, matches).collect())
    assert got == [("", None), (" Ember ", "a3"), (" Ember ", "a4"), ("Other", None)]


def _albums(spark):
    titles = ["Iron Dawn", "Frost", "Iron Dawn (Deluxe Edition)", "Frostbite", "Xylem (Deluxe Edition)", "Quay"]
    return spark.createDataFrame([("art", i + 1, "album", f"b{i}", t, "2000", 1) for i, t in enumerate(titles)],
                                 "sp_artist_id string, rank int, album_group string, sp_album_id string, "
                                 "album_name string, album_release_date string, track_count int")


def test_similar_titles_and_greedy_groups(spark):
    albums = _albums(spark)
    pairs = A.similar_titles(albums)
    nbrs = {}
    for r in pairs.collect():
        nbrs.setdefault(r.rank, set()).add(r.other_rank)
    assert nbrs == {1: {1, 3}, 2: {2, 4}, 3: {1, 3, 5}, 4: {2, 4}, 5: {3, 5}, 6: {6}}
    grouped = {r.rank: (r.leader_rank, r.related_albums["count"]) for r in A.group_editions(albums, pairs).collect()}
    assert grouped == {1: (1, 2), 2: (2, 2), 3: (1, 2), 4: (2, 2), 5: (5, 2), 6: (6, 1)}


def test_artist_albums_limit_market_and_group(spark):
    rows = [("c1", "art", "compilation", "C", "2001", ["US"]), ("c2", "art", "album", "N", "2002", ["DE"])]
    rows += [(f"x{i:02d}", "big", "album", f"T{i}", f"19{i:02d}", ["US"]) for i in range(51)]
    df = spark.createDataFrame([(a, b, g, n, d, "year", 1, m, "2024-01-01 00:00:00") for a, b, g, n, d, m in rows],
                               "album_id string, artist_id string, album_group string, name string, "
                               "release_date string, release_date_precision string, total_tracks int, "
                               "markets array<string>, fetched_at string")
    got = A.artist_albums(df, limit=50).collect()
    assert len(got) == 50 and {r.sp_artist_id for r in got} == {"big"}
    assert [r.rank for r in sorted(got, key=lambda r: r.rank)][:2] == [1, 2]
    assert sorted(got, key=lambda r: r.rank)[0].album_release_date == "1950"


def test_word_index_and_acronyms(spark, genre_dir):
    lines = read_genre_dir(spark, genre_dir)
    words = W.word_index(lines, ["T", "R", "V", "E"])
    got = sorted((r.letter, r.word) for r in words.collect())
    assert got == [("E", "EMBER"), ("R", "RITUAL"), ("R", "RUST"), ("T", "THORN"), ("T", "TOMB"), ("V", "VOID")]
    p1 = W.random_acronym(words, 7).first().phrase
    p2 = W.random_acronym(words.repartition(5), 7).first().phrase
    assert p1 == p2 and p1.split(" ")[0] in ("THORN", "TOMB") and p1.endswith("EMBER")
    assert W.random_acronym(words.where(F.col("letter") != "V"), 7).first().phrase is None
    requests = spark.createDataFrame([(1, "v e r t", 3), (2, "", 3), (3, "TX", 3), (4, "EE", None)],
                                     "request_id long, letters string, seed long")
    phrases = {r.request_id: r.phrase for r in W.acronym_for(requests, W.word_index(lines)).collect()}
    assert phrases[1].split(" ")[0] == "VOID" and len(phrases[1].split(" ")) == 4
    assert phrases[2] is None and phrases[3] is None and phrases[4] is None


def test_random_pick_reaches_every_word(spark):
    words = spark.createDataFrame([("T", w) for w in ("TOMB", "THORN", "TIDE")], "letter string, word string")
    seen = {W.random_pick(words, "letter", "word", s).first().word for s in range(60)}
    assert seen == {"TOMB", "THORN", "TIDE"}


def test_sample_rows_is_repeatable_and_bounded(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    a = sorted(r.k for r in sample_rows(df, ["k"], 5, 50).collect())
    b = sorted(r.k for r in sample_rows(df.repartition(7), ["k"], 5, 50).collect())
    assert a == b and 0 < len(a) <= 50
    assert sample_rows(df.limit(0), ["k"], 5).count() == 0
    assert len(sample_rows(df.limit(10), ["k"], 5).collect()) == 10


def test_profile_table_counts_and_numbers(spark):
    df = spark.createDataFrame([("1",), ("3",), ("x",), (None,)], "v string")
    got = {r.summary: r.v for r in profile_table(df).collect()}
    assert got["count"] == "3" and float(got["mean"]) == 2.0 and got["min"] == "1" and got["max"] == "x"


def test_genre_cooccurrence_counts_pairs(spark):
    bands = spark.createDataFrame([("a", "x//y//z"), ("b", "x//y"), ("c", "z"), ("d", "//x")],
                                  "mad_band_name string, mad_genres string")
    got = {(r.genre_1, r.genre_2): r.n_bands for r in R.genre_cooccurrence(bands).collect()}
    assert got == {("x", "y"): 2, ("x", "z"): 1, ("y", "z"): 1, ("", "x"): 1}


def test_candidates_limit_and_count(spark):
    catalog = spark.createDataFrame([(f"id{i}", "Ember" if i % 2 else "EMBER", i) for i in range(12)],
                                    "artist_id string, name string, popularity int").withColumn(
        "genres", F.array(F.lit("doom metal"))).withColumn("followers", F.lit(None).cast(
            "struct<href:string,total:bigint>"))
    names = spark.createDataFrame([("ember",), ("none here",)], "mad_artist_name string")
    got = M.search_candidates(names, catalog, 2).collect()
    ember = sorted([r for r in got if r.mad_artist_name == "ember"], key=lambda r: r.rank)
    assert [r.id for r in ember] == ["id11", "id10"] and ember[0].n_candidates == 12
    lone = [r for r in got if r.mad_artist_name == "none here"]
    assert len(lone) == 1 and lone[0].rank is None and lone[0].n_candidates == 0


def test_validate_lines_reasons(spark):
    rows = [("notes.txt", "x"), ("a_bands.txt", " "), ("a_bands.txt", " n/a"), ("a_bands.txt", " Pad"),
            ("a_bands.txt", "Clean")]
    from riffcat.operators.quality import validate_genre_lines
    got = [(r.reason, r.clean_name) for r in validate_genre_lines(_lines(spark, rows)).orderBy("line_id").collect()]
    assert got == [("not_a_list", None), ("blank", None), ("null_like", None), ("padded", "Pad"), (None, "Clean")]


def test_normalised_titles_drop_edition_words(spark):
    df = spark.createDataFrame([("The Iron Dawn (Deluxe Edition) - Live 2015",)], "t string")
    assert df.select(A.normalise_title(F.col("t")).alias("n")).first().n == "iron dawn"


def test_album_checks_flag_dates_groups_and_markets(spark):
    from riffcat.operators.quality import validate_album_catalog
    rows = [("ok", "2023-02-28", "day", "album", ["US"]), ("feb30", "2023-02-30", "day", "album", ["US"]),
            ("zero", "0000", "year", "single", ["US"]), ("month13", "2023-13", "month", "album", ["US"]),
            ("short", "2023", "day", "album", ["US"]), ("month", "2023-07", "month", "compilation", []),
            ("nogroup", "1999", "year", None, None), ("odd", "1999", "year", "ep", ["US"])]
    df = spark.createDataFrame([(a, d, p, g, m, "2024-01-01 00:00:00") for a, d, p, g, m in rows],
                               "album_id string, release_date string, release_date_precision string, "
                               "album_group string, markets array<string>, fetched_at string")
    got = {r.album_id: (r.bad_date, r.bad_group, r.no_markets) for r in validate_album_catalog(df).collect()}
    assert got == {"ok": (False, False, False), "feb30": (True, False, False), "zero": (True, False, False),
                   "month13": (True, False, False), "short": (True, False, False),
                   "month": (False, False, True), "nogroup": (False, True, True), "odd": (False, True, False)}


def test_every_album_has_a_leader_even_without_title_tokens(spark):
    titles = ["Dawn", "  ", "Dawn (Live)"]
    albums = spark.createDataFrame([("art", i + 1, "album", f"b{i}", t, "2000", 1) for i, t in enumerate(titles)],
                                   "sp_artist_id string, rank int, album_group string, sp_album_id string, "
                                   "album_name string, album_release_date string, track_count int")
    got = {r.rank: (r.leader_rank, r.related_albums["count"])
           for r in A.group_editions(albums, A.similar_titles(albums)).collect()}
    assert got == {1: (1, 2), 2: (2, 1), 3: (1, 2)}


def test_stripped_names_drop_null_and_blank_lines_only(spark):
    lines = [None, "", " ", "\u2003\u3000\x1f\n", "\ufeff", " Odd\u2003Name\x85\r\n", "same", "same", "\U0001f918 ", "\x00"]
    rows = [(line, genre) for line in lines for genre in ("doom", None)]
    got = R.stripped_names(spark.createDataFrame(rows, "mad_band_name string, genre string")).collect()
    kept = [(line.strip(), genre) for line, genre in rows if line is not None and line.strip()]
    assert sorted(map(tuple, got), key=repr) == sorted(kept, key=repr) and len(got) == 12
