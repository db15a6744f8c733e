"""Jobs over the genre list lines: roll-up, names, words, profiles, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffcat.operators import rollup as R
from riffcat.operators import words as W
from riffcat.operators.indexing import slice_batches
from riffcat.operators.sampling import profile_table, sample_rows
from riffcat.operators.sets import union_sources
from riffcat.plans.common import list_lines, materialize, names, rollup, table
from riffcat.session import run_dir
from riffcat.sinks.files import read_names, write_csv_parts, write_names_once
from riffcat.sources.csv import read_csv, scan_word_lists
from riffcat.sources.genre_files import tag_genre
from riffcat.sources.text import strip_names

ROLLUP_SCHEMA = "mad_band_name string, mad_genres string"
DEFAULT_SEED = 42


def run_scan_genre_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_lines(spark, tables_dir)


def run_tag_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_genre(table(spark, tables_dir, "genre_lines")).select("line_id", "file_name", "is_list", "genre")


def run_band_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup(spark, tables_dir)


def run_genre_rollup(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The full roll-up run: CSV hand-off parts, a profile and a seeded preview.

    The roll-up is computed once and written as headerless CSV parts to a new
    folder (the job fails if it exists); the profile and preview are computed
    from the written parts and stored beside them.  Returns the parts read back.
    """
    out = run_dir(spark, "genre_rollup")
    write_csv_parts(rollup(spark, tables_dir), f"{out}/mad_plus")
    bands = read_csv(spark, f"{out}/mad_plus", ROLLUP_SCHEMA)
    profile_table(bands).write.parquet(f"{out}/profile")
    sample_rows(bands, ["mad_band_name"], seed, 50).write.parquet(f"{out}/preview")
    return bands


def run_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_table(rollup(spark, tables_dir))


def run_sample_rows(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, n: int = 50) -> DataFrame:
    return sample_rows(rollup(spark, tables_dir), ["mad_band_name"], seed, n)


def run_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_names(list_lines(spark, tables_dir))


def run_gather_band_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered names to look up, stored once as a table and as a name-per-line text."""
    out = run_dir(spark, "band_names")
    numbered = materialize(names(spark, tables_dir), f"{out}/names")
    write_names_once(numbered.orderBy("seq"), f"{out}/all_band_names")
    return numbered


def run_write_names_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the names once, then run the write again: the second run changes nothing."""
    out = run_dir(spark, "names_once")
    numbered = names(spark, tables_dir)
    write_names_once(numbered.orderBy("seq"), f"{out}/all_band_names")
    write_names_once(numbered.limit(1), f"{out}/all_band_names")
    return read_names(spark, f"{out}/all_band_names")


def run_scan_name_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table(spark, tables_dir, "genre_lines")
    listed = tag_genre(lines).where(F.col("is_list"))
    return strip_names(listed)


def run_slice_batches(spark: SparkSession, tables_dir: str, start: int = 0, stop: int | None = None,
                      size: int = 1250) -> DataFrame:
    return slice_batches(names(spark, tables_dir), start, stop, size)


def run_union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the list lines with one folder per file name and stack the folders back.

    A partitioned table is such a stack: Spark lists its folders and reads them in one scan, however many there
    are.  File names of the first and second half of the alphabet come from two such reads, the second with its
    columns in another order, stacked by name.
    """
    out = run_dir(spark, "union_sources")
    lines = list_lines(spark, tables_dir).select("line_id", "mad_band_name", "genre", "file_name")
    lines.repartition("file_name", F.pmod("line_id", F.lit(8))).write.partitionBy("file_name").parquet(out)
    stored = spark.read.parquet(out)
    early = F.col("file_name") < "m"
    return union_sources([stored.where(early).select("line_id", "mad_band_name", "genre"),
                          stored.where(~early).select("genre", "mad_band_name", "line_id")], by_name=True)


def run_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_index(list_lines(spark, tables_dir))


def run_random_pick(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return W.random_pick(W.word_index(list_lines(spark, tables_dir)), "letter", "word", seed)


def run_random_acronym(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return W.random_acronym(W.word_index(list_lines(spark, tables_dir), W.ACRONYM_LETTERS), seed)


def write_letter_lists(spark: SparkSession, tables_dir: str, out: str,
                       letters=W.ACRONYM_LETTERS) -> dict[str, str]:
    """Write each letter's words as a headerless one-column CSV output."""
    words = materialize(W.word_index(list_lines(spark, tables_dir), letters), f"{out}/words")
    paths = {}
    for letter in letters:
        paths[letter] = f"{out}/df{letter}.csv"
        write_csv_parts(words.where(F.col("letter") == letter).select("word"), paths[letter])
    return paths


def run_scan_word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "word_lists")
    return scan_word_lists(spark, write_letter_lists(spark, tables_dir, out))


def run_random_band_acronym(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the T, R, V and E word lists, then draw a phrase from them."""
    out = run_dir(spark, "band_acronym")
    words = scan_word_lists(spark, write_letter_lists(spark, tables_dir, out))
    return W.random_acronym(words, seed)


def run_acronym_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = W.word_index(list_lines(spark, tables_dir))
    return W.acronym_for(table(spark, tables_dir, "phrase_requests"), words)


def run_genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.genre_cooccurrence(rollup(spark, tables_dir))


def run_approx_bands_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_bands_per_genre(list_lines(spark, tables_dir))


def run_dedupe_redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riffcat.operators.catalog import dedupe_redelivered_lines
    return dedupe_redelivered_lines(table(spark, tables_dir, "genre_lines"))


def run_write_csv_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the roll-up as headerless CSV parts to a new path, then read it back."""
    out = run_dir(spark, "csv_parts")
    write_csv_parts(rollup(spark, tables_dir), f"{out}/mad_plus")
    return read_csv(spark, f"{out}/mad_plus", ROLLUP_SCHEMA)


def run_write_indexed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the roll-up indexed by band name, twice; the second write replaces the first."""
    from riffcat.sinks.files import write_indexed_csv
    out = run_dir(spark, "indexed_csv")
    bands = rollup(spark, tables_dir)
    write_indexed_csv(bands.limit(1), f"{out}/mad_plus_indexed", ["mad_band_name"])
    write_indexed_csv(bands, f"{out}/mad_plus_indexed", ["mad_band_name"])
    return read_csv(spark, f"{out}/mad_plus_indexed", "row_index bigint, " + ROLLUP_SCHEMA, header=True)


def run_csv_header_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write headerless parts, copy them with headers to a new path twice, read all parts."""
    from riffcat.sinks.files import add_csv_header
    out = run_dir(spark, "header_repair")
    write_csv_parts(rollup(spark, tables_dir), f"{out}/mad_plus")
    add_csv_header(spark, f"{out}/mad_plus", f"{out}/mad_plus_headed", ROLLUP_SCHEMA)
    return add_csv_header(spark, f"{out}/mad_plus", f"{out}/mad_plus_headed", ROLLUP_SCHEMA)
