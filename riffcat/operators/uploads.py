"""What each new upload of a list file changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffcat.functions.text import file_name_of, strip_ws
from riffcat.sources.genre_files import genre_of, is_list_file


def list_upload_changes(genre_lines: DataFrame) -> DataFrame:
    """``file_path, genre, upload_no, mad_artist_name, change``: the names that each upload of a list adds to the one before it, or no longer has.

    Each ``file_path`` is one upload of its file name and holds the list in full. Uploads are numbered by their first line's arrival, then by path. Repeated and late lines change
    nothing. A name is followed from upload to upload, so no two uploads are ever compared as a whole.
    """
    lines = genre_lines.select("file_path", "ingested_at", file_name_of(F.col("file_path")).alias("file_name"), strip_ws(F.col("line")).alias("mad_artist_name"))
    lines = lines.where(is_list_file(F.col("file_name")))
    uploads = lines.groupBy("file_name", "file_path").agg(F.min("ingested_at").alias("arrived"))
    order = Window.partitionBy("file_name")
    uploads = uploads.select("file_name", "file_path", F.row_number().over(order.orderBy("arrived", "file_path")).alias("upload_no"), F.count("*").over(order).alias("uploads"))
    names = lines.where("mad_artist_name != ''").select("file_path", "mad_artist_name").distinct().join(uploads, "file_path")
    of_name = Window.partitionBy("file_name", "mad_artist_name").orderBy("upload_no")
    seen = names.select("file_name", "mad_artist_name", "upload_no", "uploads", F.lag("upload_no").over(of_name).alias("before"), F.lead("upload_no").over(of_name).alias("after"))
    number = F.col("upload_no")
    added = F.when(F.col("before").isNull() | (F.col("before") < number - 1), F.struct(number.alias("upload_no"), F.lit("added").alias("change")))
    removed = F.when((number < F.col("uploads")) & (F.col("after").isNull() | (F.col("after") > number + 1)), F.struct((number + 1).alias("upload_no"), F.lit("removed").alias("change")))
    changes = seen.select("file_name", "mad_artist_name", F.inline(F.array_compact(F.array(added, removed))))
    return changes.join(uploads.select("file_name", "file_path", "upload_no"), ["file_name", "upload_no"]).select(
        "file_path", genre_of(F.col("file_name")).alias("genre"), "upload_no", "mad_artist_name", "change")
