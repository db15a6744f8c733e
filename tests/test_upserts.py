"""Upserts keep the latest row per key, whatever the merge order, and re-applying changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from riffcat.operators.catalog import current_artists
from riffcat.plans import catalog_jobs
from riffcat.sources.tables import read_table
from tests.conftest import data_root, spark_rows


def test_artist_upsert_equals_latest_snapshot(spark):
    tables = os.path.join(data_root(), "odd")
    got = catalog_jobs.run_upsert_artist_catalog(spark, tables)
    want = current_artists(read_table(spark, tables, "artist_catalog"))
    assert spark_rows(got, ["artist_id", "snapshot_at"]) == spark_rows(want, ["artist_id", "snapshot_at"])
    assert got.count() == got.select("artist_id").distinct().count()


def test_merge_order_and_repeats_do_not_matter(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 2, "w"), ("c", 1, "q")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    parts = [df.where(F.col("t") == t) for t in (3, 1, 2, 3)]
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    for p in parts:
        out = catalog_jobs.upsert_latest(spark, target, p, ["k"], ["t"], buckets=4)
    assert sorted(map(tuple, out.collect())) == [("a", 3, "y"), ("b", 2, "z"), ("c", 1, "q")]
