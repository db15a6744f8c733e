"""Genre list lines: which files are lists, and the genre a file name stands for.

A list file is named ``<genre words>_bands.txt`` (or plain ``bands.txt``, which
has the empty genre).  Its genre is the name without the suffix, with underscores
turned into spaces: ``black_metal_bands.txt`` is ``black metal``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffcat.functions.text import file_name_of

LIST_SUFFIX = "bands.txt"


def is_list_file(file_name: Column) -> Column:
    """True when the last ``_``-separated part of the name is ``bands.txt``."""
    return F.coalesce(F.element_at(F.split(file_name, "_"), -1) == F.lit(LIST_SUFFIX), F.lit(False))


def genre_of(file_name: Column) -> Column:
    """Genre of a list file; null for files that are not lists."""
    genre = F.translate(F.regexp_replace(file_name, "_?bands\\.txt$", ""), "_", " ")
    return F.when(is_list_file(file_name), genre)


def tag_genre(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``file_name``, ``is_list`` and ``genre`` to every line."""
    name = file_name_of(F.col(path_col))
    return (lines.withColumn("file_name", name)
            .withColumn("is_list", is_list_file(F.col("file_name")))
            .withColumn("genre", genre_of(F.col("file_name"))))


def scan_genre_files(lines: DataFrame) -> DataFrame:
    """One row per line of a list file, with the line kept exactly as it is.

    Output: ``line_id, file_name, mad_band_name, genre``.  Blank lines, padding and
    repeats stay; only the file rule removes rows, and it is a filter on the file
    name that runs before any shuffle.
    """
    tagged = tag_genre(lines)
    return (tagged.where(F.col("is_list"))
            .select("line_id", "file_name", F.col("line").alias("mad_band_name"), "genre"))


def read_genre_dir(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of list text files, one row per line.

    Only files named ``bands.txt`` or ``*_bands.txt`` are listed, so other files
    are never opened.  Output: ``file_name, mad_band_name, genre``.
    """
    raw = (spark.read.option("pathGlobFilter", "{bands.txt,*_bands.txt}")
           .option("recursiveFileLookup", "true")
           .text(directory)
           .select(F.col("value").alias("mad_band_name"),
                   F.col("_metadata.file_name").alias("raw_name")))
    # The file source shows a space in a file name as %20.
    name = F.url_decode(F.replace(F.col("raw_name"), F.lit("+"), F.lit("%2B")))
    return raw.select(name.alias("file_name"), "mad_band_name").withColumn(
        "genre", genre_of(F.col("file_name")))
