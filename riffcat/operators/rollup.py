"""Band roll-ups over genre list lines: genres per band, names to look up, pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.functions.text import has_text, strip_ws
from riffcat.operators.indexing import dense_index

GENRE_SEPARATOR = "//"


def band_genres(band_genre: DataFrame) -> DataFrame:
    """Per exact band name, its distinct genres sorted by code point and joined by ``//``.

    Names are compared exactly: case, padding and blank lines all count.  The set
    is built by a partial aggregation, so repeated rows are dropped in each task
    before the shuffle and a name listed very often costs one small set.
    """
    agg = band_genre.groupBy("mad_band_name").agg(
        F.array_join(F.array_sort(F.collect_set("genre")), GENRE_SEPARATOR).alias("mad_genres"))
    return agg.select("mad_band_name", F.coalesce(F.col("mad_genres"), F.lit("")).alias("mad_genres"))


def stripped_names(band_genre: DataFrame) -> DataFrame:
    """Names stripped of surrounding whitespace, blank and null ones dropped, with their genre.

    Spark repeats the stripping in every filter on a stripped name. So blank names are dropped before it, and names are marked
    as never null, which saves joins from testing them for it.
    """
    name = F.coalesce(F.col("mad_band_name"), F.lit(""))
    return band_genre.where(has_text(name)).select(strip_ws(name).alias("mad_artist_name"), "genre")


def distinct_names(band_genre: DataFrame) -> DataFrame:
    """The distinct stripped names across all lists, case-sensitive."""
    return stripped_names(band_genre).select("mad_artist_name").distinct()


def gather_band_names(band_genre: DataFrame) -> DataFrame:
    """Distinct stripped names numbered ``seq`` 0.. in code-point order of the name."""
    return dense_index(distinct_names(band_genre), ["mad_artist_name"], "seq").select("seq", "mad_artist_name")


def genre_cooccurrence(bands: DataFrame) -> DataFrame:
    """How many bands each pair of genres shares: ``genre_1 < genre_2, n_bands``.

    Bands are first counted per distinct genre set, so the pairs are formed once
    per set rather than once per band; a set of k genres gives k(k-1)/2 pairs.
    """
    sets = (bands.select(F.split(F.col("mad_genres"), GENRE_SEPARATOR, -1).alias("g"))
            .select(F.array_sort(F.array_distinct("g")).alias("g"))
            .where(F.size("g") >= 2)
            .groupBy("g").agg(F.count("*").alias("w")))
    idx = F.sequence(F.lit(0), F.size("g") - 1)
    pairs = sets.select("w", F.explode(F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(F.col("g"), i + 2, F.greatest(F.size("g") - i - 1, F.lit(0))),
        lambda b: F.struct(F.col("g")[i].alias("a"), b.alias("b")))))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("genre_1"), F.col("p.b").alias("genre_2")).agg(
        F.sum("w").cast("bigint").alias("n_bands"))


def approx_bands_per_genre(band_genre: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stripped names per genre, with the exact line count.

    HyperLogLog sketches merge across tasks, so a genre holding a large share of
    the lines is counted without gathering its names in one place.
    """
    names = stripped_names(band_genre)
    return names.groupBy("genre").agg(
        F.approx_count_distinct("mad_artist_name", rsd).cast("bigint").alias("approx_bands"),
        F.count("*").cast("bigint").alias("n_lines"))
