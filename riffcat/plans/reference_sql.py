"""Reference SQL for DuckDB, stating what many jobs return.

Each constant computes one job's result over the tables registered as DuckDB
views under their own names.  The tests run both and compare the rows.  DuckDB
upper-cases 'ß' to 'ẞ' where Spark and Python give 'SS', so ``UPPER`` maps it back.
"""

from __future__ import annotations

# Python's whitespace set, as an RE2 character class.
_WS = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
       "\\x{202f}\\x{205f}\\x{3000}]")

_ALLOW = ("'beatdown','black','core','crust','death','deathcore','deathrash','djent','doom','doomcore',"
          "'dreamo','easycore','electronicore','emocore','goregrind','grind','grunge','gymcore','h8000',"
          "'hardcore','heavy psych','italogaze','jazzcore','latincore','mathcore','melodeath','metal',"
          "'metalcore','nintendocore','noisecore','nwobhm','nwothm','nyhc','oi','orgcore','ponk','pornogrind',"
          "'post-hardcore','powerviolence','punk','queercore','ramonescore','rock','sasscore','screamo',"
          "'screamocore','shoegaze','shred','skramz','slayer','sludgecore','straight edge','swancore','thall',"
          "'thrash','trancecore','uk82','ukhc','visual'")

_ARTIST_JSON = ('{"artists":{"items":[{"id":"VARCHAR","name":"VARCHAR","genres":["VARCHAR"],'
                '"followers":{"href":"VARCHAR","total":"BIGINT"},"popularity":"INTEGER"}]}}')
_ALBUM_JSON = ('{"items":[{"album_group":"VARCHAR","id":"VARCHAR","name":"VARCHAR",'
               '"release_date":"VARCHAR","total_tracks":"INTEGER"}]}')


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _upper(x: str) -> str:
    return f"replace(upper({x}), 'ẞ', 'SS')"


def _passes(genres: str) -> str:
    return (f"coalesce(len(list_filter({genres}, lambda g: len(list_intersect(string_split_regex(g, '[- ]'), "
            f"[{_ALLOW}])) > 0)) > 0, false)")


_FILE = "regexp_extract(file_path, '[^/]*$')"
_IS_LIST = f"({_FILE} = 'bands.txt' OR ends_with({_FILE}, '_bands.txt'))"
_GENRE = f"replace(regexp_replace({_FILE}, '_?bands\\.txt$', ''), '_', ' ')"

_LIST_LINES = (f"list_lines AS (SELECT line_id, {_FILE} AS file_name, line AS mad_band_name, {_GENRE} AS genre "
               f"FROM genre_lines WHERE {_IS_LIST})")
_ROLLUP = ("rollup AS (SELECT mad_band_name, array_to_string(list_sort(list_distinct(list(genre))), '//') "
           "AS mad_genres FROM list_lines GROUP BY mad_band_name)")
_NAMES = (f"names AS (SELECT DISTINCT {_strip('mad_band_name')} AS mad_artist_name FROM list_lines "
          f"WHERE {_strip('mad_band_name')} <> '')")
_ARTISTS = ("artists AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY artist_id "
            "ORDER BY snapshot_at DESC) rn FROM artist_catalog) WHERE rn = 1)")
_ALBUMS = ("albums AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY album_id "
           "ORDER BY fetched_at DESC) rn FROM album_catalog) WHERE rn = 1)")
_ARTIST_ALBUMS = ("artist_albums AS (SELECT artist_id AS sp_artist_id, row_number() OVER (PARTITION BY artist_id "
                  "ORDER BY release_date DESC, album_id)::INT AS rank, album_group, album_id AS sp_album_id, "
                  "name AS album_name, release_date AS album_release_date, total_tracks AS track_count "
                  "FROM albums WHERE list_contains(markets, 'US') AND album_group IN ('album', 'single') "
                  "QUALIFY rank <= 50)")
_RESOLVED = (
    f"ranked AS (SELECT *, {_strip('query')} AS key, row_number() OVER (PARTITION BY {_strip('query')} "
    "ORDER BY requested_at DESC, request_id DESC) rn FROM search_responses), "
    "resolved AS (SELECT l.key, l.http_status, l.body, "
    "CASE WHEN p.http_status = 429 AND regexp_full_match(coalesce(p.retry_after, ''), '[0-9]+') THEN 2 ELSE 1 END"
    "::INT AS attempts, "
    "CASE WHEN l.http_status IS NULL THEN 'no_reply' WHEN l.http_status = 429 THEN 'rate_limited' "
    "WHEN l.http_status <> 200 THEN 'http_' || l.http_status "
    "WHEN l.body IS NULL OR NOT json_valid(l.body) THEN 'bad_body' END AS error "
    "FROM ranked l LEFT JOIN ranked p ON p.key = l.key AND p.rn = 2 WHERE l.rn = 1)")
_CANDIDATES = (
    "parsed AS (SELECT key, error, CASE WHEN error IS NULL THEN "
    f"json_transform(body, '{_ARTIST_JSON}').artists.items END AS items FROM resolved), "
    "candidates AS (SELECT p.key AS mad_artist_name, "
    "CASE WHEN p.error IS NULL THEN coalesce(len(p.items), 0) END::BIGINT AS n_candidates, g.i::INT AS rank, "
    "p.items[g.i].id AS id, p.items[g.i].name AS name, p.items[g.i].genres AS genres, "
    "p.items[g.i].followers AS followers, p.items[g.i].popularity AS popularity "
    "FROM parsed p LEFT JOIN LATERAL (SELECT unnest(range(1, coalesce(len(p.items), 0) + 1)) AS i) g ON true)")
_MATCHES = (
    "matches AS (SELECT mad_artist_name, arg_min(name, rank) AS sp_artist_name, id AS sp_artist_id, "
    "arg_min(genres, rank) AS sp_genres, arg_min(followers.total, rank) AS sp_followers, "
    "arg_min(popularity, rank) AS sp_popularity FROM candidates "
    f"WHERE id IS NOT NULL AND {_upper('name')} = {_upper('mad_artist_name')} AND {_passes('genres')} "
    "GROUP BY mad_artist_name, id)")
_OUTCOMES = (
    "outcomes AS (SELECT c.mad_artist_name, max(c.n_candidates) AS n_candidates, "
    "coalesce(max(m.n), 0)::BIGINT AS n_matches, "
    "CASE WHEN bool_or(c.n_candidates IS NULL) THEN 'error' WHEN max(c.n_candidates) = 0 THEN 'no_results' "
    "WHEN coalesce(max(m.n), 0) = 1 THEN 'single' WHEN coalesce(max(m.n), 0) > 1 THEN 'multiple' "
    "ELSE 'filtered' END AS outcome FROM candidates c LEFT JOIN (SELECT mad_artist_name, "
    "count(DISTINCT sp_artist_id) n FROM matches GROUP BY 1) m USING (mad_artist_name) GROUP BY 1)")


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


TAG_GENRE_SQL = (f"SELECT line_id, {_FILE} AS file_name, {_IS_LIST} AS is_list, "
                 f"CASE WHEN {_IS_LIST} THEN {_GENRE} END AS genre FROM genre_lines")
SCAN_GENRE_FILES_SQL = _with(_LIST_LINES) + "SELECT * FROM list_lines"
BAND_GENRES_SQL = _with(_LIST_LINES, _ROLLUP) + "SELECT * FROM rollup"
DISTINCT_NAMES_SQL = _with(_LIST_LINES, _NAMES) + "SELECT * FROM names"
GATHER_BAND_NAMES_SQL = (_with(_LIST_LINES, _NAMES)
                         + "SELECT (row_number() OVER (ORDER BY mad_artist_name) - 1)::BIGINT AS seq, "
                           "mad_artist_name FROM names")
SLICE_BATCHES_SQL = (_with(_LIST_LINES, _NAMES)
                     + "SELECT seq, mad_artist_name, (seq // 1250)::BIGINT AS batch FROM (SELECT "
                       "(row_number() OVER (ORDER BY mad_artist_name) - 1)::BIGINT AS seq, mad_artist_name "
                       "FROM names)")
SCAN_NAME_LIST_SQL = f"SELECT line_id, {_strip('line')} AS mad_artist_name FROM genre_lines WHERE {_IS_LIST}"
WRITE_INDEXED_CSV_SQL = (_with(_LIST_LINES, _ROLLUP)
                         + "SELECT (row_number() OVER (ORDER BY mad_band_name) - 1)::BIGINT AS row_index, "
                           "mad_band_name, mad_genres FROM rollup")
WORD_INDEX_SQL = (_with(_LIST_LINES)
                  + "SELECT DISTINCT substr(w, 1, 1) AS letter, w AS word FROM (SELECT unnest("
                    f"regexp_split_to_array({_upper('mad_band_name')}, '[. ,/-]')) AS w FROM list_lines) "
                    "WHERE w <> ''")
GENRE_COOCCURRENCE_SQL = (_with(_LIST_LINES)
                          + "SELECT a.genre AS genre_1, b.genre AS genre_2, count(DISTINCT a.mad_band_name)::BIGINT "
                            "AS n_bands FROM list_lines a JOIN list_lines b ON a.mad_band_name = b.mad_band_name "
                            "AND a.genre < b.genre GROUP BY 1, 2")
DEDUPE_REDELIVERED_LINES_SQL = ("SELECT file_path, line_no, line_id, line, ingested_at FROM genre_lines "
                                "QUALIFY row_number() OVER (PARTITION BY file_path, line_no "
                                "ORDER BY ingested_at, line_id) = 1")
VALIDATE_GENRE_LINES_SQL = (
    f"SELECT line_id, CASE WHEN NOT {_IS_LIST} THEN 'not_a_list' WHEN {_strip('line')} = '' THEN 'blank' "
    f"WHEN lower({_strip('line')}) IN ('none', 'na', 'n/a', 'null', 'nan', '-') THEN 'null_like' "
    f"WHEN {_strip('line')} <> line THEN 'padded' END AS reason, "
    f"CASE WHEN {_IS_LIST} AND {_strip('line')} <> '' AND lower({_strip('line')}) NOT IN "
    f"('none', 'na', 'n/a', 'null', 'nan', '-') THEN {_strip('line')} END AS clean_name FROM genre_lines")
APPROX_BANDS_PER_GENRE_SQL = (_with(_LIST_LINES)
                              + f"SELECT genre, count(DISTINCT {_strip('mad_band_name')})::BIGINT AS approx_bands, "
                                f"count(*)::BIGINT AS n_lines FROM list_lines WHERE {_strip('mad_band_name')} <> '' "
                                "GROUP BY genre")

RESOLVE_SEARCH_RETRIES_SQL = _with(_RESOLVED) + "SELECT key, http_status, body, attempts, error FROM resolved"
PARSE_ARTIST_RESPONSES_SQL = _with(_RESOLVED, _CANDIDATES) + "SELECT * FROM candidates"
FILTER_EXACT_NAME_SQL = (_with(_RESOLVED, _CANDIDATES)
                         + "SELECT mad_artist_name, rank, id, name, genres, popularity FROM candidates "
                           f"WHERE id IS NOT NULL AND {_upper('name')} = {_upper('mad_artist_name')}")
PROJECT_ARTIST_SQL = (_with(_RESOLVED, _CANDIDATES)
                      + "SELECT mad_artist_name, rank, name AS sp_artist_name, id AS sp_artist_id, genres AS sp_genres, "
                        "followers.total AS sp_followers, popularity AS sp_popularity FROM candidates "
                        "WHERE id IS NOT NULL")
BULK_ARTIST_MATCHING_SQL = _with(_RESOLVED, _CANDIDATES, _MATCHES) + "SELECT * FROM matches"
MATCH_OUTCOMES_SQL = _with(_RESOLVED, _CANDIDATES, _MATCHES, _OUTCOMES) + "SELECT * FROM outcomes"
MATCH_REPORT_SQL = (_with(_RESOLVED, _CANDIDATES, _MATCHES, _OUTCOMES)
                    + "SELECT coalesce(sum((outcome = 'single')::INT), 0)::BIGINT AS regular_matched, "
                      "coalesce(sum((outcome IN ('filtered', 'error'))::INT), 0)::BIGINT AS non_matched, "
                      "coalesce(sum((outcome = 'no_results')::INT), 0)::BIGINT AS no_results, "
                      "coalesce(sum(CASE WHEN outcome = 'multiple' THEN n_matches - 1 END), 0)::BIGINT "
                      "AS multiple_matched, coalesce(sum((outcome = 'error')::INT), 0)::BIGINT AS errors "
                      "FROM outcomes")
DEDUPE_ARTISTS_SQL = (_with(_RESOLVED, _CANDIDATES, _MATCHES)
                      + "SELECT sp_artist_id, arg_max(mad_artist_name, mad_artist_name) AS mad_artist_name, "
                        "arg_max(sp_artist_name, mad_artist_name) AS sp_artist_name, "
                        "arg_max(sp_genres, mad_artist_name) AS sp_genres, "
                        "arg_max(sp_followers, mad_artist_name) AS sp_followers, "
                        "arg_max(sp_popularity, mad_artist_name) AS sp_popularity FROM matches GROUP BY 1")
MERGE_BANDS_WITH_MATCHES_SQL = (
    _with(_LIST_LINES, _ROLLUP, _RESOLVED, _CANDIDATES, _MATCHES)
    + "SELECT r.mad_band_name, r.mad_genres, m.sp_artist_name, m.sp_artist_id, m.sp_genres, m.sp_followers, "
      f"m.sp_popularity FROM rollup r LEFT JOIN matches m ON m.mad_artist_name = {_strip('r.mad_band_name')}")

_CATALOG_CANDIDATES = (
    "keyed AS (SELECT " + _upper("name") + " AS k, artist_id AS id, name, genres, followers, popularity, "
    "row_number() OVER (PARTITION BY " + _upper("name") + " ORDER BY popularity DESC NULLS LAST, artist_id) AS rank, "
    "count(*) OVER (PARTITION BY " + _upper("name") + ") AS n FROM artists), "
    "cat_candidates AS (SELECT nm.mad_artist_name, coalesce(k.n, 0)::BIGINT AS n_candidates, k.rank::INT AS rank, "
    "k.id, k.name, k.genres, k.followers, k.popularity FROM names nm LEFT JOIN keyed k "
    "ON k.k = " + _upper("nm.mad_artist_name") + " AND k.rank <= {limit})")
_CATALOG_MATCHES = (
    "cat_matches AS (SELECT mad_artist_name, name AS sp_artist_name, id AS sp_artist_id, genres AS sp_genres, "
    "followers.total AS sp_followers, popularity AS sp_popularity FROM cat_candidates "
    f"WHERE id IS NOT NULL AND {_passes('genres')})")

SEARCH_CANDIDATES_SQL = (_with(_LIST_LINES, _NAMES, _ARTISTS, _CATALOG_CANDIDATES.format(limit=50))
                         + "SELECT * FROM cat_candidates")
MATCH_ARTISTS_SQL = (_with(_LIST_LINES, _NAMES, _ARTISTS, _CATALOG_CANDIDATES.format(limit=10), _CATALOG_MATCHES)
                     + "SELECT * FROM cat_matches")
ENRICH_BANDS_SQL = (_with(_LIST_LINES, _ROLLUP, _NAMES, _ARTISTS, _CATALOG_CANDIDATES.format(limit=10),
                          _CATALOG_MATCHES)
                    + "SELECT r.mad_band_name, r.mad_genres, m.sp_artist_name, m.sp_artist_id, m.sp_genres, "
                      f"m.sp_followers, m.sp_popularity FROM rollup r LEFT JOIN cat_matches m "
                      f"ON m.mad_artist_name = {_strip('r.mad_band_name')}")
ALL_ALBUMS_SQL = (_with(_LIST_LINES, _NAMES, _ARTISTS, _CATALOG_CANDIDATES.format(limit=10), _CATALOG_MATCHES,
                        _ALBUMS, _ARTIST_ALBUMS)
                  + "SELECT m.mad_artist_name, a.* FROM cat_matches m JOIN artist_albums a USING (sp_artist_id)")
FILTER_GENRES_SQL = (f"SELECT artist_id, name, genres, popularity, snapshot_at FROM artist_catalog "
                     f"WHERE {_passes('genres')}")
ARTIST_HOMONYMS_SQL = (_with(_ARTISTS)
                       + f"SELECT {_strip(_upper('name'))} AS name_key, count(DISTINCT artist_id)::BIGINT AS n_artists, "
                         "list_sort(list(DISTINCT artist_id)) AS artist_ids FROM artists GROUP BY 1 "
                         "HAVING count(DISTINCT artist_id) >= 2")
TOP_CATALOGUE_GENRES_SQL = (_with(_ARTISTS)
                            + "SELECT row_number() OVER (ORDER BY n DESC, genre)::INT AS rank, genre, n::BIGINT "
                              "AS n_artists FROM (SELECT g AS genre, count(*) AS n FROM (SELECT DISTINCT artist_id, "
                              "unnest(genres) AS g FROM artists) WHERE g IS NOT NULL GROUP BY 1) "
                              "QUALIFY rank <= 20")

FILTER_ALBUMS_SQL = ("SELECT album_id, artist_id, album_group, name, release_date, fetched_at FROM album_catalog "
                     "WHERE list_contains(markets, 'US') AND album_group IN ('album', 'single')")
PROJECT_ALBUM_SQL = (_with(_ALBUMS)
                     + "SELECT artist_id AS sp_artist_id, album_group, album_id AS sp_album_id, name AS album_name, "
                       "release_date AS album_release_date, total_tracks AS track_count FROM albums")
UPSERT_ALBUM_CATALOG_SQL = _with(_ALBUMS) + "SELECT * FROM albums"
TOP_K_PER_KEY_SQL = (_with(_ALBUMS)
                     + "SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY release_date DESC, "
                       "album_id)::INT AS rank, album_id FROM albums QUALIFY rank <= 50")
ARTIST_ALBUMS_SQL = _with(_ALBUMS, _ARTIST_ALBUMS) + "SELECT * FROM artist_albums"
ALBUM_TRACKS_SQL = (_with(_ALBUMS, _ARTIST_ALBUMS)
                    + "SELECT DISTINCT t.album_id AS sp_album_id, t.track_id, t.disc_number, t.track_number, "
                      "t.name AS track_name, t.duration_ms, t.explicit FROM tracks t "
                      "WHERE t.album_id IN (SELECT sp_album_id FROM artist_albums)")
DEDUPE_TRACKS_SQL = "SELECT DISTINCT * FROM tracks"
LATEST_TRACK_FEATURES_SQL = ("SELECT track_id, danceability, energy, valence, tempo, loudness, musical_key, mode, "
                             "analyzed_at FROM track_features QUALIFY row_number() OVER (PARTITION BY track_id "
                             "ORDER BY analyzed_at DESC) = 1")
ATTACH_TRACK_FEATURES_SQL = (
    "WITH f AS (SELECT * FROM track_features QUALIFY row_number() OVER (PARTITION BY track_id "
    "ORDER BY analyzed_at DESC) = 1) SELECT t.track_id, t.album_id, f.danceability, f.energy, f.valence, "
    "f.acousticness, f.instrumentalness, f.liveness, f.speechiness, f.tempo, f.loudness, f.musical_key, f.mode, "
    "f.time_signature FROM (SELECT DISTINCT track_id, album_id FROM tracks) t LEFT JOIN f USING (track_id)")
PARSE_ALBUM_RESPONSES_SQL = (
    f"WITH p AS (SELECT request_id, artist_id, json_transform(body, '{_ALBUM_JSON}').items AS items "
    "FROM album_responses WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)) "
    "SELECT request_id, artist_id AS sp_artist_id, i::INT AS rank, items[i].album_group AS album_group, "
    "items[i].id AS sp_album_id, items[i].name AS album_name, items[i].release_date AS album_release_date, "
    "items[i].total_tracks AS track_count FROM p, LATERAL (SELECT unnest(range(1, coalesce(len(items), 0) + 1)) "
    "AS i)")
DISCOGRAPHY_SEARCH_SQL = (
    "WITH l AS (SELECT * FROM album_responses QUALIFY row_number() OVER (PARTITION BY artist_id "
    "ORDER BY requested_at DESC, request_id DESC) = 1), "
    f"p AS (SELECT artist_id, json_transform(body, '{_ALBUM_JSON}').items AS items FROM l "
    "WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)) "
    "SELECT artist_id AS sp_artist_id, i::INT AS rank, items[i].album_group AS album_group, "
    "items[i].id AS sp_album_id, items[i].name AS album_name, items[i].release_date AS album_release_date, "
    "items[i].total_tracks AS track_count FROM p, LATERAL (SELECT unnest(range(1, coalesce(len(items), 0) + 1)) "
    "AS i)")
VALIDATE_SEARCH_RESPONSES_SQL = (
    "SELECT request_id, CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status = 429 THEN 'rate_limited' "
    "WHEN http_status BETWEEN 500 AND 599 THEN 'server_error' WHEN http_status <> 200 THEN 'other_status' "
    "WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json' "
    "WHEN json_extract(body, '$.artists.items') IS NULL THEN 'no_items' END AS reason, "
    "CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_array_length(json_extract(body, '$.artists.items')) "
    "END::INT AS n_items FROM search_responses")
SEARCH_ERROR_REPORT_SQL = (
    "WITH v AS (" + VALIDATE_SEARCH_RESPONSES_SQL.replace("SELECT request_id,", "SELECT request_id, requested_at,", 1)
    + ") SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*)::BIGINT AS n_requests, "
      "count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_ok, "
      "count(*) FILTER (WHERE reason = 'rate_limited')::BIGINT AS n_rate_limited, "
      "count(*) FILTER (WHERE reason = 'server_error')::BIGINT AS n_server_error, "
      "count(*) FILTER (WHERE reason = 'no_reply')::BIGINT AS n_no_reply, "
      "count(*) FILTER (WHERE reason = 'bad_json')::BIGINT AS n_bad_json FROM v GROUP BY 1")
MATCH_RATE_BY_GENRE_SQL = (
    _with(_LIST_LINES, _RESOLVED, _CANDIDATES, _MATCHES, _OUTCOMES)
    + f"SELECT genre, count(*)::BIGINT AS n_names, count(outcome)::BIGINT AS n_searched, "
      "count(*) FILTER (WHERE outcome = 'single')::BIGINT AS n_single, "
      "count(*) FILTER (WHERE outcome = 'multiple')::BIGINT AS n_multiple, "
      "count(*) FILTER (WHERE outcome = 'filtered')::BIGINT AS n_filtered, "
      "count(*) FILTER (WHERE outcome = 'no_results')::BIGINT AS n_no_results, "
      "count(*) FILTER (WHERE outcome = 'error')::BIGINT AS n_error, "
      "CASE WHEN count(outcome) > 0 THEN (count(*) FILTER (WHERE outcome IN ('single', 'multiple')))::DOUBLE "
      "/ count(outcome) END AS match_rate FROM (SELECT DISTINCT genre, "
      f"{_strip('mad_band_name')} AS mad_artist_name FROM list_lines WHERE {_strip('mad_band_name')} <> '') n "
      "LEFT JOIN outcomes o USING (mad_artist_name) GROUP BY genre")

UNION_SOURCES_SQL = _with(_LIST_LINES) + "SELECT line_id, mad_band_name, genre FROM list_lines"
_WIDE = (
    "wide AS (SELECT r.mad_band_name, r.mad_genres, m.sp_artist_id, m.sp_artist_name, a.sp_album_id, a.album_name, "
    "a.album_release_date, t.track_id, t.track_number, t.name AS track_name, t.duration_ms, f.danceability, "
    "f.energy, f.valence, f.tempo, f.loudness FROM rollup r "
    f"LEFT JOIN matches m ON m.mad_artist_name = {_strip('r.mad_band_name')} "
    "LEFT JOIN artist_albums a ON a.sp_artist_id = m.sp_artist_id "
    "LEFT JOIN (SELECT DISTINCT * FROM tracks) t ON t.album_id = a.sp_album_id "
    "LEFT JOIN (SELECT * FROM track_features QUALIFY row_number() OVER (PARTITION BY track_id "
    "ORDER BY analyzed_at DESC) = 1) f ON f.track_id = t.track_id)")
_WIDE_CTES = (_LIST_LINES, _ROLLUP, _RESOLVED, _CANDIDATES, _MATCHES, _ALBUMS, _ARTIST_ALBUMS, _WIDE)
FULL_CATALOGUE_DATASET_SQL = _with(*_WIDE_CTES) + "SELECT * FROM wide"
BAND_DISCOGRAPHY_SUMMARY_SQL = (
    _with(*_WIDE_CTES)
    + "SELECT mad_band_name, sp_artist_id, count(DISTINCT sp_album_id)::BIGINT AS n_albums, "
      "count(DISTINCT track_id)::BIGINT AS n_tracks, coalesce((SELECT sum(d) FROM (SELECT DISTINCT w2.track_id, "
      "w2.duration_ms AS d FROM wide w2 WHERE w2.mad_band_name = w.mad_band_name AND w2.sp_artist_id = "
      "w.sp_artist_id AND w2.track_id IS NOT NULL)), 0)::BIGINT AS total_ms FROM wide w "
      "WHERE sp_artist_id IS NOT NULL GROUP BY mad_band_name, sp_artist_id")
GENRE_AUDIO_PROFILE_SQL = (
    _with(*_WIDE_CTES)
    + "SELECT genre, count(*)::BIGINT AS n_tracks, avg(energy) AS avg_energy, avg(valence) AS avg_valence, "
      "avg(tempo) AS avg_tempo, avg(loudness) AS avg_loudness FROM (SELECT DISTINCT g AS genre, track_id, energy, "
      "valence, tempo, loudness FROM (SELECT unnest(string_split(mad_genres, '//')) AS g, * FROM wide "
      "WHERE track_id IS NOT NULL)) GROUP BY genre")

RESUMED_OUTCOMES_SQL = (_with(_LIST_LINES, _NAMES, _RESOLVED, _CANDIDATES, _MATCHES, _OUTCOMES)
                        + "SELECT o.* FROM outcomes o WHERE o.mad_artist_name IN (SELECT mad_artist_name FROM names)")
RESUMED_ALBUMS_SQL = (_with(_RESOLVED, _CANDIDATES, _MATCHES)
                      + "d AS (" + DISCOGRAPHY_SEARCH_SQL + ") SELECT * FROM d WHERE sp_artist_id IN "
                        "(SELECT sp_artist_id FROM matches)").replace(") d AS (", "), d AS (", 1)
CATALOGUE_OUTCOMES_SQL = (
    _with(_LIST_LINES, _NAMES, _ARTISTS, _CATALOG_CANDIDATES.format(limit=10), _CATALOG_MATCHES)
    + "SELECT c.mad_artist_name, max(c.n_candidates)::BIGINT AS n_candidates, count(DISTINCT m.sp_artist_id)::BIGINT "
      "AS n_matches, CASE WHEN max(c.n_candidates) = 0 THEN 'no_results' WHEN count(DISTINCT m.sp_artist_id) = 1 "
      "THEN 'single' WHEN count(DISTINCT m.sp_artist_id) > 1 THEN 'multiple' ELSE 'filtered' END AS outcome "
      "FROM cat_candidates c LEFT JOIN cat_matches m ON m.mad_artist_name = c.mad_artist_name "
      "AND m.sp_artist_id = c.id GROUP BY c.mad_artist_name")

VALIDATE_ALBUM_CATALOG_SQL = (
    "SELECT album_id, fetched_at, NOT coalesce(CASE release_date_precision "
    "WHEN 'year' THEN regexp_full_match(release_date, '[0-9]{4}') AND try_strptime(release_date, '%Y') IS NOT NULL "
    "WHEN 'month' THEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}') "
    "AND try_strptime(release_date, '%Y-%m') IS NOT NULL "
    "WHEN 'day' THEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL ELSE false END, false) "
    "OR coalesce(substr(release_date, 1, 4) = '0000', true) AS bad_date, "
    "NOT coalesce(album_group IN ('album', 'single', 'compilation', 'appears_on'), false) AS bad_group, "
    "coalesce(len(markets) = 0, true) AS no_markets FROM album_catalog")
SINGLE_ARTIST_ALBUMS_SQL = (
    _with(_ALBUMS, _ARTIST_ALBUMS)
    + "SELECT * FROM artist_albums WHERE sp_artist_id = (SELECT artist_id FROM albums GROUP BY artist_id "
      "ORDER BY count(*) DESC, artist_id LIMIT 1)")
_ONE_NAME = ("one AS (SELECT " + _strip("min(name)") + " AS mad_artist_name FROM artists GROUP BY " + _upper("name")
             + " ORDER BY count(*) DESC, " + _upper("name") + " LIMIT 1)")
_KEYED = ("keyed AS (SELECT " + _upper("name") + " AS k, artist_id AS id, name, genres, followers, popularity, "
          "row_number() OVER (PARTITION BY " + _upper("name") + " ORDER BY popularity DESC NULLS LAST, artist_id) "
          "AS rank FROM artists)")
SINGLE_ARTIST_SEARCH_SQL = (
    _with(_ARTISTS, _ONE_NAME, _KEYED)
    + "SELECT o.mad_artist_name, k.rank::INT AS rank, k.name AS sp_artist_name, k.id AS sp_artist_id, "
      "k.genres AS sp_genres, k.followers.total AS sp_followers, k.popularity AS sp_popularity, "
      f"(k.id IS NOT NULL AND {_passes('k.genres')}) AS matched FROM one o LEFT JOIN keyed k "
      "ON k.k = " + _upper("o.mad_artist_name") + " AND k.rank <= 50")

CATALOGUE_MATCH_REPORT_SQL = (
    "WITH o AS (" + CATALOGUE_OUTCOMES_SQL + ") SELECT coalesce(sum((outcome = 'single')::INT), 0)::BIGINT "
    "AS regular_matched, coalesce(sum((outcome IN ('filtered', 'error'))::INT), 0)::BIGINT AS non_matched, "
    "coalesce(sum((outcome = 'no_results')::INT), 0)::BIGINT AS no_results, "
    "coalesce(sum(CASE WHEN outcome = 'multiple' THEN n_matches - 1 END), 0)::BIGINT AS multiple_matched, "
    "coalesce(sum((outcome = 'error')::INT), 0)::BIGINT AS errors FROM o")

GENRE_RELEASE_TIMELINE_SQL = (
    _with(*_WIDE_CTES)
    + "SELECT genre, substr(album_release_date, 1, 4) AS release_year, count(DISTINCT sp_album_id)::BIGINT "
      "AS n_albums, count(DISTINCT track_id)::BIGINT AS n_tracks FROM (SELECT DISTINCT unnest(string_split("
      "mad_genres, '//')) AS genre, album_release_date, sp_album_id, track_id FROM wide "
      "WHERE sp_album_id IS NOT NULL) GROUP BY 1, 2")

# Query name -> SQL.  Jobs whose CSV or stream round trip must give back the roll-up
# share its SQL.
_LIST_TOKENS = (f"list_tokens AS (SELECT {_strip('mad_band_name')} AS mad_artist_name, "
                "flatten(list(DISTINCT string_split_regex(genre, '[- ]'))) AS tokens FROM list_lines GROUP BY ALL)")
RESOLVE_MULTIPLE_MATCHES_SQL = (
    _with(_LIST_LINES, _NAMES, _ARTISTS, _CATALOG_CANDIDATES.format(limit=10), _CATALOG_MATCHES, _LIST_TOKENS)
    + "SELECT mad_artist_name, sp_artist_id, sp_artist_name, n_matches, shared_tokens FROM (SELECT *, "
      "count(*) OVER (PARTITION BY mad_artist_name) AS n_matches, row_number() OVER (PARTITION BY mad_artist_name "
      "ORDER BY shared_tokens DESC, sp_followers DESC NULLS LAST, sp_artist_id) AS place FROM (SELECT m.*, "
      "len(list_filter(list_distinct(flatten(list_transform(sp_genres, lambda g: string_split_regex(g, '[- ]')))), "
      "lambda t: t <> '' AND list_contains(l.tokens, t)))::INT AS shared_tokens "
      "FROM cat_matches m JOIN list_tokens l USING (mad_artist_name))) WHERE place = 1")
MISSING_LOOKUPS_SQL = (
    _with(_LIST_LINES, _NAMES, _ARTISTS, _CATALOG_CANDIDATES.format(limit=10), _CATALOG_MATCHES, _ALBUMS,
          "wanted AS (SELECT album_id, total_tracks FROM albums WHERE list_contains(markets, 'US') AND album_group IN "
          "('album', 'single') AND artist_id IN (SELECT sp_artist_id FROM cat_matches))",
          "held AS (SELECT album_id, count(DISTINCT track_id) AS n FROM tracks GROUP BY album_id)")
    + "SELECT DISTINCT 'albums' AS kind, sp_artist_id AS id, NULL::BIGINT AS n_missing FROM cat_matches "
      "WHERE sp_artist_id NOT IN (SELECT artist_id FROM album_catalog) "
      "UNION ALL SELECT 'tracks', album_id, total_tracks - coalesce(n, 0) FROM wanted LEFT JOIN held USING (album_id) "
      "WHERE total_tracks > coalesce(n, 0) "
      "UNION ALL SELECT DISTINCT 'features', track_id, 1 FROM tracks WHERE album_id IN (SELECT album_id FROM wanted) "
      "AND track_id NOT IN (SELECT track_id FROM track_features)")

QUERIES = {
    "tag_genre": TAG_GENRE_SQL,
    "scan_genre_files": SCAN_GENRE_FILES_SQL,
    "band_genres": BAND_GENRES_SQL,
    "genre_rollup": BAND_GENRES_SQL,
    "write_csv_parts": BAND_GENRES_SQL,
    "csv_header_repair": BAND_GENRES_SQL,
    "stream_genre_rollup": BAND_GENRES_SQL,
    "write_indexed_csv": WRITE_INDEXED_CSV_SQL,
    "distinct_names": DISTINCT_NAMES_SQL,
    "gather_band_names": GATHER_BAND_NAMES_SQL,
    "write_names_once": DISTINCT_NAMES_SQL,
    "slice_batches": SLICE_BATCHES_SQL,
    "scan_name_list": SCAN_NAME_LIST_SQL,
    "word_index": WORD_INDEX_SQL,
    "genre_cooccurrence": GENRE_COOCCURRENCE_SQL,
    "dedupe_redelivered_lines": DEDUPE_REDELIVERED_LINES_SQL,
    "validate_genre_lines": VALIDATE_GENRE_LINES_SQL,
    "resolve_search_retries": RESOLVE_SEARCH_RETRIES_SQL,
    "parse_artist_responses": PARSE_ARTIST_RESPONSES_SQL,
    "filter_exact_name": FILTER_EXACT_NAME_SQL,
    "project_artist": PROJECT_ARTIST_SQL,
    "bulk_artist_matching": BULK_ARTIST_MATCHING_SQL,
    "scan_csv_parts": BULK_ARTIST_MATCHING_SQL,
    "append_matches": BULK_ARTIST_MATCHING_SQL,
    "match_outcomes": MATCH_OUTCOMES_SQL,
    "match_report": MATCH_REPORT_SQL,
    "dedupe_artists": DEDUPE_ARTISTS_SQL,
    "search_candidates": SEARCH_CANDIDATES_SQL,
    "match_artists": MATCH_ARTISTS_SQL,
    "enrich_bands": ENRICH_BANDS_SQL,
    "enrich_from_catalogue": ENRICH_BANDS_SQL,
    "all_albums": ALL_ALBUMS_SQL,
    "filter_genres": FILTER_GENRES_SQL,
    "artist_homonyms": ARTIST_HOMONYMS_SQL,
    "top_catalogue_genres": TOP_CATALOGUE_GENRES_SQL,
    "filter_albums": FILTER_ALBUMS_SQL,
    "project_album": PROJECT_ALBUM_SQL,
    "upsert_album_catalog": UPSERT_ALBUM_CATALOG_SQL,
    "top_k_per_key": TOP_K_PER_KEY_SQL,
    "artist_albums": ARTIST_ALBUMS_SQL,
    "album_tracks": ALBUM_TRACKS_SQL,
    "dedupe_tracks": DEDUPE_TRACKS_SQL,
    "latest_track_features": LATEST_TRACK_FEATURES_SQL,
    "attach_track_features": ATTACH_TRACK_FEATURES_SQL,
    "parse_album_responses": PARSE_ALBUM_RESPONSES_SQL,
    "discography_search": DISCOGRAPHY_SEARCH_SQL,
    "validate_search_responses": VALIDATE_SEARCH_RESPONSES_SQL,
    "search_error_report": SEARCH_ERROR_REPORT_SQL,
    "match_rate_by_genre": MATCH_RATE_BY_GENRE_SQL,
    "union_sources": UNION_SOURCES_SQL,
    "full_catalogue_dataset": FULL_CATALOGUE_DATASET_SQL,
    "band_discography_summary": BAND_DISCOGRAPHY_SUMMARY_SQL,
    "genre_audio_profile": GENRE_AUDIO_PROFILE_SQL,
    "resume_matching_batches": RESUMED_OUTCOMES_SQL,
    "validate_album_catalog": VALIDATE_ALBUM_CATALOG_SQL,
    "single_artist_albums": SINGLE_ARTIST_ALBUMS_SQL,
    "single_artist_search": SINGLE_ARTIST_SEARCH_SQL,
    "catalogue_match_report": CATALOGUE_MATCH_REPORT_SQL,
    "genre_release_timeline": GENRE_RELEASE_TIMELINE_SQL,
}


def all_queries() -> dict[str, str]:
    return dict(QUERIES)
