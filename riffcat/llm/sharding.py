"""Shards of near-equal bytes by range partitioning on sampled splitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffcat.llm.stored import store

#: Rows drawn per range when splitters are chosen.
DRAWS_PER_RANGE = 32


def _packed(text_hash, id_hash) -> np.ndarray:
    """Both parts of the key as 16 bytes that sort as the pair does."""
    pair = np.empty((len(text_hash), 2), ">u8")
    for k, part in enumerate((text_hash, id_hash)):
        pair[:, k] = np.asarray(part, np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return pair.view("S16").ravel()


def _range_of(splitters: np.ndarray) -> Column:
    """Number of splitters at or below a row's key."""
    @F.pandas_udf("int")
    def find(text_hash: pd.Series, id_hash: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, _packed(text_hash, id_hash), "right").astype(np.int32))
    return find("text_hash", "id_hash")


def _draw(rows: DataFrame, wanted: int, total: int, seed: int) -> np.ndarray:
    """Keys drawn with a chance in proportion to size; about ``wanted`` rows, however many there are.

    A row larger than one draw's share of the bytes is always drawn, and counts as often as it has shares.
    """
    share = max(1.0, total / wanted)
    chance = F.shiftrightunsigned(F.xxhash64("text_hash", "id_hash", F.lit(seed)), 11) / F.lit(float(1 << 53))
    drawn = rows.filter(chance < F.col("size") / share).select(
        "text_hash", "id_hash", F.greatest(F.lit(1), F.round(F.col("size") / share)).cast("int").alias("n")).toPandas()
    return np.sort(np.repeat(_packed(drawn["text_hash"], drawn["id_hash"]), drawn["n"]))


def choose_splitters(rows: DataFrame, ranges: int, total: int, seed: int = 17) -> np.ndarray:
    """Range boundaries over ``text_hash, id_hash`` so that no range holds much more than its share of bytes.

    The first boundaries are quantiles of a size-weighted draw. Ranges that turn out to hold over twice
    their share are drawn from again, more densely, and subdivided as far as their keys allow.
    """
    splitters = np.unique(_draw(rows, ranges * DRAWS_PER_RANGE, total, seed)[DRAWS_PER_RANGE::DRAWS_PER_RANGE])
    while True:
        in_range = rows.withColumn("range", _range_of(splitters))
        key = F.struct("text_hash", "id_hash")
        over = (in_range.groupBy("range").agg(F.sum("size").alias("bytes"), F.min(key).alias("low"), F.max(key).alias("high"))
                .filter((F.col("bytes") > 2 * total / ranges) & (F.col("low") < F.col("high"))).select("range", "bytes").toPandas())
        if over.empty:
            return splitters
        seed += 1
        inside = in_range.filter(F.col("range").isin([int(r) for r in over["range"]]))
        parts = int(np.ceil(over["bytes"].sum() / (total / ranges)))
        more = _draw(inside, parts * DRAWS_PER_RANGE, int(over["bytes"].sum()), seed)[::DRAWS_PER_RANGE]
        finer = np.union1d(splitters, more)
        if len(finer) == len(splitters):  # what is left over is a few very large rows
            return splitters
        splitters = finer


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  rows_per_range: int = 200_000) -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 and a gapless slot in it.

    A document's size is its UTF-8 bytes plus 1; a null text has no bytes. Shards differ in bytes by no more
    than the largest documents. Records are ordered by text hash, then id, so equal texts lie together
    unless a shard boundary runs through their group. The records are split into ranges at sampled splitters,
    which one task each can sort, and a range's running sums continue those of the ranges before it.

    Returns ``id_col, size, text_crc32, shard, slot``. Rows that are alike in all of these share out the slots in any
    order. An empty table gives an empty result. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = store(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
                             F.xxhash64(F.col(id_col)).alias("id_hash")), "record-sizes")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    if not count:
        return rows.select(F.col("id").alias(id_col), "size", "text_crc32", F.lit(0).alias("shard"),
                           F.lit(0).cast("long").alias("slot"))
    ranges = max(4 * shards, -(-count // rows_per_range))
    placed = rows.withColumn("range", _range_of(choose_splitters(rows, ranges, total)))
    sums = placed.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).toPandas().sort_values("range")
    before = docs.sparkSession.createDataFrame(pd.DataFrame({  # one row per range
        "range": sums["range"], "rows_before": sums["n"].cumsum() - sums["n"],
        "bytes_before": sums["bytes"].cumsum() - sums["bytes"]}))
    order = Window.partitionBy("range").orderBy("text_hash", "id_hash", "size", "text_crc32")
    running = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("bytes_before") + F.col("running") - F.col("size") / 2
    numbered = store(
        placed.withColumns({"row": F.row_number().over(order), "running": running})
        .join(F.broadcast(before), "range")
        .select("id", "size", "text_crc32", (F.col("rows_before") + F.col("row") - 1).alias("row"),
                F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int").alias("shard")), "numbered-records")
    first = numbered.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    return numbered.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder per shard, in slot order within each file.

    ``placed`` is the result of :func:`assign_shards`. Ids must be unique.
    """
    (docs.drop("shard", "slot").join(placed.select(id_col, "shard", "slot"), id_col)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
