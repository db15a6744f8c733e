"""Results do not depend on partitioning or row order; every band survives enrichment."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riffcat.operators import matching as M
from riffcat.operators.rollup import band_genres, gather_band_names
from riffcat.operators.words import random_pick
from riffcat.sources.genre_files import scan_genre_files

# Made-up list lines: a few names with padding, case variants and blanks.
names = st.sampled_from(["Ember", "EMBER", " Ember", "Tomb\r", "", "  ", "Weiß", "Void-Ritual", "NA"])
files = st.sampled_from(["black_metal_bands.txt", "doom_bands.txt", "bands.txt", "notes.txt"])
line_rows = st.lists(st.tuples(files, names), min_size=1, max_size=25)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _lines(spark, rows):
    return spark.createDataFrame([(i, f"l/u/{f}", i, t) for i, (f, t) in enumerate(rows)],
                                 "line_id long, file_path string, line_no int, line string")


def _set(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(line_rows)
def test_roll_up_and_names_ignore_partitioning(spark, rows):
    a = scan_genre_files(_lines(spark, rows))
    b = scan_genre_files(_lines(spark, list(reversed(rows))).repartition(5))
    assert _set(band_genres(a)) == _set(band_genres(b))
    assert _set(gather_band_names(a)) == _set(gather_band_names(b))
    seqs = sorted(r.seq for r in gather_band_names(b).collect())
    assert seqs == list(range(len(seqs)))


@SETTINGS
@given(line_rows, st.integers(0, 10_000))
def test_picks_ignore_partitioning(spark, rows, seed):
    words = scan_genre_files(_lines(spark, rows)).select(F.lit("x").alias("letter"),
                                                         F.col("mad_band_name").alias("word"))
    assert _set(random_pick(words, "letter", "word", seed)) == _set(
        random_pick(words.repartition(4).orderBy(F.rand(1)), "letter", "word", seed))


@SETTINGS
@given(line_rows)
def test_every_band_survives_enrichment(spark, rows):
    bands = band_genres(scan_genre_files(_lines(spark, rows)))
    catalog = spark.createDataFrame([("a1", "ember", ["doom metal"], 3), ("a2", "EMBER", ["metal"], 5),
                                     ("a3", "Tomb", ["pop"], 1)], "artist_id string, name string, "
                                    "genres array<string>, popularity int").withColumn(
        "followers", F.lit(None).cast("struct<href:string,total:bigint>"))
    names = bands.select(F.col("mad_band_name").alias("mad_artist_name"))
    enriched = M.enrich_bands(bands, M.match_artists(names, catalog))
    assert {r.mad_band_name for r in enriched.collect()} == {r.mad_band_name for r in bands.collect()}
