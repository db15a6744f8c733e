"""Approximate answers stay within their stated error of the exact ones."""

import math
import os

from riffcat.plans import catalog_jobs, rollup_jobs
from riffcat.plans.reference_sql import APPROX_BANDS_PER_GENRE_SQL
from tests.conftest import data_root, duck_connect


def test_distinct_band_estimates_within_five_percent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    exact = {g: (n, lines) for g, n, lines in duck_connect(tables).sql(APPROX_BANDS_PER_GENRE_SQL).fetchall()}
    got = {r.genre: (r.approx_bands, r.n_lines) for r in rollup_jobs.run_approx_bands_per_genre(spark, tables).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[g][0] - exact[g][0]) <= 0.05 * exact[g][0] for g in exact)
    assert close >= 0.95 * len(exact)
    assert all(got[g][1] == exact[g][1] for g in exact)


def test_follower_quartiles_within_rank_error(spark):
    tables = os.path.join(data_root(), "sf0.01")
    con = duck_connect(tables)
    values = {}
    for genre, followers in con.sql(
            "WITH a AS (SELECT * FROM artist_catalog QUALIFY row_number() OVER (PARTITION BY artist_id "
            "ORDER BY snapshot_at DESC) = 1) SELECT g, followers.total FROM (SELECT DISTINCT artist_id, "
            "unnest(genres) AS g, followers FROM a) WHERE followers.total IS NOT NULL AND g IS NOT NULL").fetchall():
        values.setdefault(genre, []).append(followers)
    rows = catalog_jobs.run_approx_follower_quantiles(spark, tables).collect()
    assert {r.genre for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.genre])
        n = len(v)
        assert r.n_artists == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            want_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= max(1, 0.01 * n)
