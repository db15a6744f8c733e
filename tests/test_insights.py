"""Jobs that look across the tables, held against plain loops over the same rows."""

import json
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from riffcat.operators.components import connected_components
from riffcat.operators.confidence import fit_linkage
from riffcat.operators.sound import FEATURES, fit_logistic, genre_fit_from_sound, similar_sounding_artists
from riffcat.plans import insight_jobs as jobs
from riffcat.session import run_dir
from riffcat.streaming.failures_stream import failures_by_hour, stream_search_failures
from tests.conftest import data_root

WHITE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def rows(spark, tables, name):
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet")).collect()


def reply_ids(reply):
    """The item ids of a reply that can be used, else ``None``."""
    try:
        items = json.loads(reply.body)["artists"]["items"] if reply.http_status == 200 else None
    except (TypeError, ValueError, KeyError):
        return None
    return None if items is None else [i.get("id") for i in items]


def test_searches_see_the_catalogue_of_their_time(spark, tables):
    history = defaultdict(list)
    for r in rows(spark, tables, "artist_catalog"):
        history[r.artist_id].append((r.snapshot_at, r.name))
    by_name = defaultdict(set)
    for artist, states in history.items():
        for _, name in states:
            by_name[name.upper()].add(artist)
    want = []
    for r in rows(spark, tables, "search_responses"):
        key, known = r["query"].strip(WHITE).upper(), {}
        for artist in by_name[key]:
            state = max((s for s in history[artist] if s[0] <= r.requested_at), default=None)
            if state and state[1].upper() == key:
                known[artist] = state[0]
        ids = reply_ids(r)
        want.append((r.request_id, len(known), max(known.values(), default=None), None if ids is None else sum(a in ids for a in known)))
    assert sorted(map(tuple, jobs.run_catalogue_at_request_time(spark, tables).collect())) == sorted(want)


def test_uploads_applied_in_order_give_each_upload(spark, tables):
    uploads = defaultdict(lambda: [None, set()])
    for r in rows(spark, tables, "genre_lines"):
        name = r.file_path.rpartition("/")[2]
        if name == "bands.txt" or name.endswith("_bands.txt"):
            upload = uploads[name, r.file_path]
            upload[0] = min(upload[0] or r.ingested_at, r.ingested_at)
            if text := r.line.strip(WHITE):
                upload[1].add(text)
    want, before = [], {}
    number = defaultdict(int)
    for (name, path), (_, names) in sorted(uploads.items(), key=lambda u: (u[0][0], u[1][0], u[0][1])):
        number[name] += 1
        old = before.get(name, set())
        want += [(path, number[name], n, "added") for n in names - old] + [(path, number[name], n, "removed") for n in old - names]
        before[name] = names
    got = jobs.run_list_upload_changes(spark, tables)
    assert sorted((r.file_path, r.upload_no, r.mad_artist_name, r.change) for r in got.collect()) == sorted(want)


def test_reissues_equal_all_pairs(spark):
    # Made-up albums with one to three artists, few titles and close durations.
    rng, tables = random.Random(6), run_dir(spark, "test-reissues")
    spark.createDataFrame([(f"b{rng.randint(0, 25)}", f"a{rng.randint(0, 4)}", rng.choice(["0000", "1999", "1999-05", "2003-01-01"])) for _ in range(40)],
                          "album_id string, artist_id string, release_date string").write.parquet(f"{tables}/album_catalog.parquet")
    made = [(f"t{k}", f"b{rng.randint(0, 28)}", rng.choice(["Intro", " intro\t", "Straße", "STRASSE", "Elk"]), rng.choice([None, 200_000 + 700 * rng.randint(0, 12)])) for k in range(300)]
    spark.createDataFrame(made + made[:20], "track_id string, album_id string, name string, duration_ms long").write.parquet(f"{tables}/tracks.parquet")
    albums = defaultdict(lambda: ["~", set()])
    for r in rows(spark, tables, "album_catalog"):
        albums[r.album_id][0] = min(albums[r.album_id][0], "~" if r.release_date == "0000" else r.release_date)
        albums[r.album_id][1].add(r.artist_id)
    tracks = {r.track_id: r for r in rows(spark, tables, "tracks")}
    titles = defaultdict(list)
    for r in tracks.values():
        if r.album_id in albums and r.duration_ms is not None:
            titles[r.name.strip(WHITE).upper()].append(r)
    want = {t: (0, t) for t in tracks}
    for same in titles.values():
        for r in same:
            copies = [o for o in same if o.album_id != r.album_id and abs(o.duration_ms - r.duration_ms) <= 2000 and albums[o.album_id][1] & albums[r.album_id][1]]
            want[r.track_id] = (len(copies), min((albums[o.album_id][0], o.track_id) for o in [r, *copies])[1])
    assert {r.track_id: (r.n_copies, r.original_track_id) for r in jobs.run_reissued_recordings(spark, tables).collect()} == want
    assert sum(n > 0 for n, _ in want.values()) > 50


def test_identity_groups_equal_a_plain_union(spark, tables):
    names, shared = defaultdict(set), defaultdict(set)
    for r in rows(spark, tables, "artist_catalog"):
        names[r.artist_id].add(r.name.strip(WHITE).upper())
        shared[r.artist_id] |= {("genre", g.strip(WHITE).upper()) for g in r.genres or [] if g}
    for r in rows(spark, tables, "album_catalog"):
        shared[r.artist_id].add(("title", r.name.strip(WHITE).upper()))
    root = {a: a for a in names}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a
    holders = {}
    for a in names:
        for key in ((n, s) for n in names[a] if n for s in shared[a] if s[1]):
            x, y = sorted((find(a), find(holders.setdefault(key, a))))
            root[y] = x
    groups = {a: find(a) for a in names}
    sizes = defaultdict(int)
    for g in groups.values():
        sizes[g] += 1
    got = {r.artist_id: (r.group_id, r.n_ids) for r in jobs.run_artist_identity_groups(spark, tables).collect()}
    assert got == {a: (g, sizes[g]) for a, g in groups.items()}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 130)] + [(1, k) for k in range(2, 30)] + [(50, 50), (60, 61), (61, 60), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 131)}, **{k: 1 for k in range(1, 30)}, 50: 50, 60: 60, 61: 60}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_linkage_recovers_known_rates():
    rng = np.random.default_rng(4)
    match = rng.random(200_000) < 0.3
    rates = np.where(match[:, None], [0.95, 0.8, 0.7, 0.9], [0.05, 0.2, 0.3, 0.1])
    patterns, counts = np.unique((rng.random(rates.shape) < rates).astype(float), axis=0, return_counts=True)
    model = fit_linkage(patterns, counts)
    assert abs(model.share - 0.3) < 0.01 and np.allclose(model.matches, [0.95, 0.8, 0.7, 0.9], atol=0.02) and np.allclose(model.others, [0.05, 0.2, 0.3, 0.1], atol=0.02)


def test_equal_agreements_give_equal_confidence(spark, tables):
    got = jobs.run_match_confidence(spark, tables)
    assert got.count() == got.select("mad_artist_name", "sp_artist_id").distinct().count()
    assert got.where("match_probability < 0 or match_probability > 1 or match_probability is null").isEmpty() and got.select("match_probability").distinct().count() <= 16


def test_most_neighbours_are_found_within_cells(spark):
    rng = np.random.default_rng(7)
    points = np.concatenate([rng.random((2_500, 7)), np.full((40, 7), 0.5)])  # some artists sound the same
    profiles = spark.createDataFrame([(f"a{k}", p.tolist()) for k, p in enumerate(points)], "artist_id string, profile array<double>")
    found = defaultdict(dict)
    for r in similar_sounding_artists(profiles, cell=400).collect():
        found[r.artist_id][r["rank"]] = (r.similar_artist_id, r.distance)
    near = 0
    for k, p in enumerate(points):
        true = np.sort(np.delete(np.sqrt(((points - p) ** 2).sum(1)), k))[:10]
        own = [found[f"a{k}"][rank] for rank in range(1, 11)]
        assert len({a for a, _ in own} | {f"a{k}"}) == 11 and np.allclose([np.linalg.norm(points[int(a[1:])] - p) for a, _ in own], [d for _, d in own])
        near += all(d <= 1.1 * t + 1e-12 for (_, d), t in zip(own, true))
    assert near >= 0.95 * len(points)


def test_the_fitted_weights_are_the_minimum(spark):
    rng = np.random.default_rng(9)
    x = rng.random((400, 7))
    y = (rng.random(400) < 1 / (1 + np.exp(-(4 * x[:, 0] - 3 * x[:, 1])))).astype(int)
    table = spark.createDataFrame([(int(b), a.tolist()) for a, b in zip(x, y)], "y int, profile array<double>")
    w = fit_logistic(table, F.col("y"), [F.col("profile")[k] for k in range(7)])
    p = 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))
    assert np.abs(np.append(x.T @ (p - y) / 400 + 2e-4 * w[:-1], (p - y).mean())).max() < 1e-8


def test_artists_without_genres_get_a_probability(spark):
    assert len(FEATURES) == 7
    profiles = spark.createDataFrame([(a, [0.1 * k] * 7) for k, a in enumerate("abc")], "artist_id string, profile array<double>")
    for genres, want in (([["doom metal"], ["metal"], None], 1.0), ([["jazz"], [], [None]], 0.0), ([None, [], None], None)):
        catalog = spark.createDataFrame(list(zip("abc", genres)), "artist_id string, genres array<string>")
        assert {r.probability for r in genre_fit_from_sound(catalog, profiles).collect()} == {want}


def test_late_replies_don_t_depend_on_batches(spark):
    start, usable = datetime(2024, 1, 1, tzinfo=timezone.utc), json.dumps({"artists": {"items": []}})
    hours = [0, 0.5, 1, 24.9, 0.2, 25, 0.9, 1.5, 26, 1.5, 30, 51, 25.5, 26.5, 2]  # when each reply was requested, in the order of arrival
    replies = spark.createDataFrame([(k, start + timedelta(hours=h), 200 if k % 3 else 500, usable) for k, h in enumerate(hours)],
                                    "request_id long, requested_at timestamp, http_status int, body string")
    want, latest = defaultdict(lambda: [0, 0, 0]), -1.0
    for k, h in enumerate(hours):
        hour = want[int(h)]
        if latest >= int(h) + 25:
            hour[2] += 1
        else:
            hour[0] += 1
            hour[1] += k % 3 == 0
        latest = max(latest, h)
    for cuts in ([15], [1, 4, 6, 9, 15], [5, 8, 15]):
        out = run_dir(spark, "test-failures")
        for begin, end in zip([0, *cuts], cuts):  # each part arrives after the run for the one before has ended
            replies.where(F.col("request_id").between(begin, end - 1)).coalesce(1).write.mode("append").parquet(f"{out}/source")
            stream_search_failures(spark, f"{out}/source", replies.schema, f"{out}/state", f"{out}/checkpoint")
        got = {(r.hour.replace(tzinfo=timezone.utc) - start) // timedelta(hours=1): [r.n_requests, r.n_failed, r.n_late] for r in failures_by_hour(spark, f"{out}/state").collect()}
        assert got == want
        assert spark.read.parquet(f"{out}/state/late").count() == sum(n for *_, n in want.values())
