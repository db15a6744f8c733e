"""Fuzzy deduplication of lines by MinHash, with DataFrame functions only.

Near copies of a line are found by banded MinHash signatures over character shingles, confirmed by exact Jaccard similarity
and joined into components, each of which keeps one line.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffcat.llm.components import connected_components
from riffcat.llm.stored import join_groups, store
from riffcat.session import run_dir

#: Characters in a shingle, and the least Jaccard similarity of two lines' shingle sets.
CHARS, SIMILARITY = 5, 0.8
#: By the hash bits that number a line's bands: the least count of distinct shingles for it. With fewer bands each holds more of a short line,
#: and there are still more bands than similar lines can differ in.
BAND_BITS = {2: 1, 3: 16, 4: 32}
#: Hash bits that number the bins of a band; a band is made of the least hash of each bin.
BIN_BITS = 2
#: Shingles looked at per bin, on average; the least of a bin is nearly always among them.
PER_BIN = 6


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shingles(line: Column) -> Column:
    """Hashes of all shingles; a shorter line is one shingle. In UTF-16 each character has its place, so none is searched for."""
    last = lambda units: F.greatest(F.lit(0), F.octet_length(units) / 2 - CHARS).cast("int")
    return _let(F.encode(line, "UTF-16BE"), lambda units: F.transform(
        F.sequence(F.lit(0), last(units)), lambda k: F.xxhash64(F.substring(units, 2 * k + 1, F.lit(2 * CHARS)))))


def _bands(hashes: Column, bits: int) -> Column:
    """Hashes of the bands of sorted shingle hashes, ``2 ** bits`` at most."""
    def least(h: Column, k: Column, some: Column) -> Column:
        return (k == 0) | (F.shiftright(h, 64 - bits - BIN_BITS) != F.shiftright(F.get(some, k - 1), 64 - bits - BIN_BITS))
    half = 1 << bits - 1
    parts = lambda firsts: F.transform(F.sequence(F.lit(-half), F.lit(half - 1)), lambda b: F.filter(firsts, lambda h: F.shiftright(h, 64 - bits) == b))
    firsts = _let(hashes, lambda some: F.filter(some, lambda h, k: least(h, k, some)))
    return F.transform(F.filter(_let(firsts, parts), lambda band: F.size(band) > 0), lambda band: F.xxhash64(band, F.lit(bits)))


def _with_bands(lines: DataFrame) -> DataFrame:
    """``key, size, band`` for each band of each line's signature; ``size`` counts the line's distinct shingles.

    A line that may be similar to one with more bands gets those too.
    """
    most = max(BAND_BITS)
    low_bits = (1 << 64 - most - BIN_BITS) - 1

    def few(hashes: Column) -> Column:
        room = F.least(F.lit(1.0), F.lit(float(PER_BIN << most + BIN_BITS)) / F.size(hashes)) * float(low_bits)
        return _let(room.cast("long"), lambda r: F.sort_array(F.filter(hashes, lambda h: h.bitwiseAND(F.lit(low_bits)) <= r)))
    sets = lines.select("key", _let(F.array_distinct(_shingles(F.col("line"))), lambda h: F.struct(F.size(h).alias("size"), few(h).alias("few"))).alias("set"))
    ends = [*list(BAND_BITS.values())[1:], 1 << 31]
    bands = [F.when((F.col("set.size") >= SIMILARITY * least) & (F.col("set.size") < end), _bands(F.col("set.few"), bits)).otherwise(F.array().cast("array<bigint>"))
             for (bits, least), end in zip(BAND_BITS.items(), ends)]
    return sets.select("key", F.col("set.size").alias("size"), F.explode(F.concat(*bands)).alias("band"))


def _could_be_similar(size_a: Column, size_b: Column) -> Column:
    return F.least(size_a, size_b) >= SIMILARITY * F.greatest(size_a, size_b)


def _confirmed(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose lines are similar enough."""
    side = lambda name: lines.select(F.col("key").alias(name), F.col("line").alias(f"line_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", F.array_distinct(_shingles(F.col("line_a"))).alias("x"), F.array_distinct(_shingles(F.col("line_b"))).alias("y"))
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
    return shared.filter(F.col("shared") >= SIMILARITY * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _links(bands: DataFrame, lines: DataFrame) -> DataFrame:
    """``a, b``: similar lines that share a bucket, enough of them to join all that similar lines connect.

    The line that meets the most others is the likeliest original of their copies, so first every line of a bucket is compared with that
    one. Copies may be similar to the original but not to each other, so after that all lines of a bucket that aren't connected yet are
    compared with each other. Only those that are connected already are spared.
    """
    total = bands.count()
    buckets = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = store(join_groups(bands, store(buckets, "line-buckets"), "band", "n", total), "shared-buckets")
    met = shared.groupBy("key").agg(F.sum("n").alias("met"))
    centres = shared.join(met, "key").groupBy("band").agg(F.max(F.struct("met", "key", "size")).alias("centre"), F.count("*").alias("n"))
    others = store(join_groups(shared.drop("n"), store(centres, "bucket-centres"), "band", "n", total).filter("key != centre.key"), "line-candidates")
    near = others.filter(_could_be_similar(F.col("size"), F.col("centre.size"))).select(F.col("centre.key").alias("a"), F.col("key").alias("b"))
    links = store(_confirmed(near.distinct(), lines), "line-links")

    placed = store(others.select("band", "key", "size").join(connected_components(links).withColumnRenamed("node", "key"), "key", "left")
                   .withColumn("component", F.coalesce("component", "key")), "placed-lines")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main"), F.count("*").alias("n"))
    mixed = store(mixed.filter("low < high").select("band", "main", "n"), "mixed-buckets")
    placed = store(join_groups(placed, mixed, "band", "n", total).drop("n"), "mixed-lines")
    # Pairs start from lines outside the bucket's largest component, so that its own lines never meet each other.
    x, y = placed.filter("component != main").alias("x"), placed.alias("y")
    apart = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.main")) | (F.col("x.key") < F.col("y.key"))) & _could_be_similar(F.col("x.size"), F.col("y.size")))
    pairs = apart.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    return links.union(store(_confirmed(pairs, lines), "line-links"))


def find_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_lines, dropped``: for every document the numbers (from 0) of the lines that an earlier line stands for.

    Lines end with a line feed. Of each component of similar lines the one with the smallest id and line number stays. Lines of white space
    only are never dropped. A null text has no lines. Lines are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    every = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("number", "line")).filter(F.col("line").rlike(r"\S"))
    places = store(every.select("doc", "number", F.xxhash64("line").alias("key")), "line-places")

    # One copy of each distinct line, bucketed by key, so that looking lines up never shuffles them again.
    name, buckets = f"distinct_lines_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = every.select(F.xxhash64("line").alias("key"), "line").repartition(buckets, "key").dropDuplicates(["key"])
    distinct.write.bucketBy(buckets, "key").option("path", run_dir(spark, "distinct-lines")).saveAsTable(name)
    lines = spark.table(name)

    links = _links(store(_with_bands(lines), "line-bands"), lines)
    groups = places.groupBy("key").agg(F.min(F.struct("doc", "number")).alias("first"), F.count("*").alias("n"))
    groups = groups.join(connected_components(links).withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    groups = store(groups, "line-groups")
    stays = groups.groupBy("component").agg(F.min("first").alias("stays"), F.count("*").alias("members"))
    named = store(join_groups(groups, stays, "component", "members", groups.count()).select("key", "n", "stays"), "line-groups-named")
    repeated = join_groups(places, named, "key", "n", places.count())
    dropped = repeated.filter(F.struct("doc", "number") != F.col("stays")).groupBy("doc").agg(F.array_sort(F.collect_set("number")).alias("dropped"))
    sizes = texts.select("doc", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return sizes.join(dropped, "doc", "left").select(F.col("doc").alias(id_col), F.when(F.col("n_lines") < 0, 0).otherwise(F.col("n_lines")).alias("n_lines"),
                                                     F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of the texts; no document is dropped. Ids must be unique."""
    found = find_repeated_lines(docs, id_col, text_col).select(F.col(id_col), F.col("dropped").alias("_dropped_lines"))
    kept = F.filter(F.split(text_col, "\n"), lambda line, k: ~F.array_contains("_dropped_lines", k))
    return docs.join(found, id_col).withColumn(text_col, F.array_join(kept, "\n")).select(*docs.columns)
