"""Failing searches by hour while replies stream in, with a rule for late replies that doesn't depend on how the stream is cut into batches.

An hour closes with the first reply that was requested a day or more after its end. Replies arrive in the order of their ids, so a reply is late exactly if
its id lies behind the one that closed its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from riffcat.operators.quality import search_reasons
from riffcat.streaming.changelog import read_log, write_batch

#: Hours from an hour's start to the start of the first one that closes it: its own and a day.
CLOSES_AFTER = 25
COUNTS = (StructType().add("hour", LongType()).add("n_requests", LongType()).add("n_failed", LongType()).add("n_late", LongType()).add("first_id", LongType()))


def _closings(firsts: DataFrame) -> DataFrame:
    """``hour, closed_by`` from the first id of every hour; there are as many rows as hours with replies."""
    later = Window.orderBy("hour").rangeBetween(CLOSES_AFTER, Window.unboundedFollowing)
    return firsts.groupBy("hour").agg(F.min("first_id").alias("first_id")).select("hour", F.min("first_id").over(later).alias("closed_by"))


def stream_search_failures(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Count replies by hour from the Parquet files arriving in ``source`` until it is drained.

    Below ``out`` are the logs ``hours`` and ``late``, the latter with every late reply. A repeated batch replaces its own rows, so stops and restarts change nothing.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.unix_micros("requested_at") / 3_600_000_000)
        replies = search_reasons(batch).select("request_id", "requested_at", "reason", hour.alias("hour")).persist()
        firsts = replies.groupBy("hour").agg(F.min("request_id").alias("first_id"))
        earlier = read_log(spark, f"{out}/hours", COUNTS, before=batch_id).select("hour", "first_id")
        judged = replies.join(F.broadcast(_closings(earlier.union(firsts))), "hour").withColumn("late", F.coalesce(F.col("request_id") > F.col("closed_by"), F.lit(False)))
        write_batch(judged.where("late").select("request_id", "requested_at", "reason"), f"{out}/late", batch_id)
        in_time = F.col("late") == F.lit(False)
        write_batch(judged.groupBy("hour").agg(F.count_if(in_time).alias("n_requests"), F.count_if(in_time & F.col("reason").isNotNull()).alias("n_failed"),
                                               F.count_if("late").alias("n_late"), F.min("request_id").alias("first_id")), f"{out}/hours", batch_id)
        replies.unpersist()

    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(count).trigger(availableNow=True).start().awaitTermination())


def failures_by_hour(spark: SparkSession, out: str) -> DataFrame:
    """``hour, n_requests, n_failed, n_late`` over all batches."""
    totals = read_log(spark, f"{out}/hours", COUNTS).groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("n_requests", "n_failed", "n_late")])
    return totals.withColumn("hour", F.timestamp_micros(F.col("hour") * 3_600_000_000))
