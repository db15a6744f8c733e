"""The band genre roll-up, kept up to date as list lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from riffcat.operators.rollup import GENRE_SEPARATOR
from riffcat.sources.genre_files import scan_genre_files
from riffcat.streaming.changelog import current, read_log, write_batch

ROLLUP_LOG_SCHEMA = StructType().add("mad_band_name", "string").add("genres", ArrayType(StringType()))


def stream_genre_rollup(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Fold every arriving list line into the roll-up at ``target`` until the source is drained.

    The streaming aggregation keeps one genre set per band name in its state store
    (checkpointed at ``checkpoint``), so late or repeated lines never add a genre
    twice; each micro-batch logs the names whose set changed.  A restart resumes
    from the checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    lines = scan_genre_files(reader.parquet(source))
    sets = lines.groupBy("mad_band_name").agg(F.collect_set("genre").alias("genres"))

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("mad_band_name", "genres"), target, batch_id)

    query = (sets.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(log_changes).trigger(availableNow=True).start())
    query.awaitTermination()


def current_rollup(spark: SparkSession, target: str) -> DataFrame:
    """The roll-up as it stands: one row per band name, genres sorted and joined."""
    latest = current(read_log(spark, target, ROLLUP_LOG_SCHEMA), ["mad_band_name"])
    return latest.select("mad_band_name", F.array_join(F.array_sort("genres"), GENRE_SEPARATOR).alias("mad_genres"))
