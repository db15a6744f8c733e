"""Dense row numbers in a stated order, and restartable batch slices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffcat.session import ensure_checkpoint_dir


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without gaps and without one-task windows.

    The rows are range-partitioned and sorted by ``order``; each partition's row
    count gives its starting offset (one small row per partition, broadcast), and
    a row's number is its partition's offset plus its position inside it.

    The sorted, position-tagged rows are checkpointed to the shared folder before
    the counts are taken: the counts and the numbering must see the very same
    partitions, and two evaluations of a range shuffle may draw different range
    bounds.  The checkpoint also keeps numbers stable when an executor is lost.
    ``order`` should be a total order (unique values) for the numbering to be
    reproducible between runs.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(partitions, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_pid", "_first",
        (F.sum("_n").over(_ordered_by_pid()) - F.col("_n")).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")) \
        .drop("_pid", "_mid", "_first", "_offset")


def _ordered_by_pid():
    from pyspark.sql import Window
    # One row per partition: a single-task window over at most a few thousand rows.
    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def batch_range(n: int, start: int = 0, stop: int | None = None, size: int = 1250) -> tuple[int, int]:
    """The ``[start, end)`` range one run covers.

    Without ``stop`` the run goes to the end.  Otherwise ``stop`` is tested only at
    batch ends, so the run finishes the batch in which it falls; ``stop=0`` covers
    one batch.
    """
    if stop is None:
        return start, n
    end = min(n, size * math.ceil(max(stop, start + 1) / size))
    return start, end


def slice_batches(names: DataFrame, start: int = 0, stop: int | None = None, size: int = 1250,
                  total: int | None = None) -> DataFrame:
    """The names of one run with their batch number ``floor(seq / size)``.

    ``names`` carries a dense ``seq``.  ``total`` is the name count; when not given
    the end is applied as a filter, which is the same thing since ``seq < N``.
    """
    if stop is None:
        cond = F.col("seq") >= start
    else:
        _, end = batch_range(total if total is not None else 1 << 62, start, stop, size)
        cond = (F.col("seq") >= start) & (F.col("seq") < end)
    return names.where(cond).select("seq", "mad_artist_name",
                                    F.floor(F.col("seq") / size).cast("bigint").alias("batch"))
