"""Exact set-similarity join of documents on their word shingles, and the groups that its links form.

Shingles are ordered from rare to common. Two sets that are similar enough must share a shingle near the start of that order, so
only the first ones of each set are put into index lists. Relations between sets save most of the rest:

* A list's entries carry their positions in their sets. Entries whose positions already rule out enough overlap are
  not compared.
* Sets that are similar to the same central set have the answers of that set: they are in its group, and are only compared
  with sets of other groups.
* What two sets share with the same central set bounds what they share with each other, which settles most of those comparisons too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.llm.components import connected_components
from riffcat.llm.spans import LOWER, SPACE, mix, span_hashes, text_slices, word_spans
from riffcat.llm.stored import join_groups, new_name, store

WORDS = 5
#: Two sets are linked when 100 * shared >= PERCENT * union.
PERCENT = 80
#: Stands for a missing id while documents are linked; as the largest number it never names a group that has another.
NO_ID = (1 << 63) - 1
#: Text bytes in a block of documents, and of the corpus for each range of shingle hashes.
BLOCK_BYTES, BYTES_PER_RANGE = 16_000_000, 16_000_000

_PLACE = np.random.default_rng(9).integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)


def shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, set sizes, hashes)``: each text's distinct shingles, sorted, texts in a row."""
    for first, rows, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, text = word_spans(~SPACE[data], offsets)
        words = np.bincount(text, minlength=rows)
        hashes = span_hashes(data, starts, ends)
        full = np.flatnonzero(text[WORDS - 1:] == text[:len(text) - WORDS + 1]) if len(text) >= WORDS else np.empty(0, np.int64)
        value = np.zeros(len(full), np.uint64)
        for k in range(WORDS):
            value += hashes[full + k] * _PLACE[k]
        # A text with fewer words has one shingle: all of them.
        short = np.flatnonzero((words > 0) & (words < WORDS))
        begin = np.cumsum(words) - words
        whole = np.zeros(len(short), np.uint64)
        for k in range(WORDS - 1):
            has = words[short] > k
            whole[has] += hashes[begin[short[has]] + k] * _PLACE[k]
        value = mix(np.concatenate([value, whole + words[short].astype(np.uint64)]))
        owner = np.concatenate([text[full], short])
        order = np.lexsort((value, owner))
        value, owner = value[order], owner[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        yield first, np.bincount(owner[new], minlength=rows), value[new]


def _split(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _deal_out(ranges: int):
    """Pack the shingles of a block of documents by hash range, so that a shuffle moves a few large rows."""
    def pack(block: int, docs: list, sizes: list, hashes: list) -> pa.RecordBatch:
        size, value = np.concatenate(sizes).astype(np.int64), np.concatenate(hashes)
        owner = np.repeat(np.arange(len(size)), size)
        key = np.zeros(len(size), np.uint64)
        np.add.at(key, owner, mix(value ^ np.uint64(0x5851F42D4C957F2D)))  # equal sets have equal sums
        key = mix(key + size.astype(np.uint64)).view(np.int64)
        # Of equal sets in a block the first stands for all.
        first = np.zeros(len(size), bool)
        first[np.unique(key, return_index=True)[1]] = True
        value, owner = value[first[owner]], owner[first[owner]]
        part = ((value >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        value, owner = value[order], owner[order]
        at = _split(np.bincount(part, minlength=ranges))
        ids = np.array(docs, np.int64)
        lengths = [np.bincount(owner[a:b], minlength=len(size)).astype("<u4").tobytes() for a, b in zip(at, at[1:])]
        about = np.stack([ids, key, size, first]).tobytes()
        return pa.RecordBatch.from_pydict({
            "block": [block] * ranges, "range": list(range(ranges)), "about": [about] + [None] * (ranges - 1), "lengths": lengths,
            "hashes": [value[a:b].tobytes() for a, b in zip(at, at[1:])]})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sizes, hashes, held = [], [], [], 0
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch["doc"].to_pylist()
            for first, size, value in shingles(batch["text"]):
                docs += ids[first:first + len(size)]
                sizes.append(size)
                hashes.append(value)
                held += 6 * len(value) + 100 * len(size)
                if held > BLOCK_BYTES:
                    yield pack(block, docs, sizes, hashes)
                    docs, sizes, hashes, held = [], [], [], 0
                    block += 1
        if docs:
            yield pack(block, docs, sizes, hashes)
    return deal


def _count_range(table: pa.Table) -> pa.Table:
    """Tell each document of each block how many of its shingles in this range nobody else has, and what it shares."""
    hashes = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
    lengths = [np.frombuffer(n, "<u4") for n in table["lengths"].to_pylist()]
    ordered = np.sort(np.concatenate(hashes))
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, np.int64)
    distinct, count = ordered[heads], np.diff(heads, append=len(ordered))
    shared = count > 1
    distinct, level = distinct[shared], np.log2(count[shared]).astype(np.uint8)
    out = []
    for h, n in zip(hashes, lengths):
        place = np.minimum(np.searchsorted(distinct, h), max(0, len(distinct) - 1))
        is_shared = distinct[place] == h if len(distinct) else np.zeros(len(h), bool)
        owner = np.repeat(np.arange(len(n)), n)
        both = np.bincount(owner[is_shared], minlength=len(n)).astype("<u4")
        out.append((both.tobytes(), h[is_shared].tobytes(), level[place[is_shared]].tobytes() if len(distinct) else b""))
    return pa.table({"block": table["block"], "about": table["about"], "lengths": pa.array([o[0] for o in out], pa.binary()),
                     "hashes": pa.array([o[1] for o in out], pa.binary()), "levels": pa.array([o[2] for o in out], pa.binary())})


def prefix_length(size):
    """How many shingles, in the common order, must hold one of any similar set's."""
    return size - -(-PERCENT * size // 100) + 1


def _gather_block(table: pa.Table) -> pa.Table:
    """Put a block's documents together again, with their shared shingles from rare to common.

    A document whose unshared shingles fill its prefix can't be similar to any other and gets no shingles.
    """
    about = np.frombuffer(next(a for a in table["about"].to_pylist() if a is not None), np.int64).reshape(4, -1)
    ids, key, size, first = about
    lengths = [np.frombuffer(n, "<u4") for n in table["lengths"].to_pylist()]
    owner = np.concatenate([np.repeat(np.arange(len(ids)), n) for n in lengths])
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    levels = np.frombuffer(b"".join(table["levels"].to_pylist()), np.uint8)
    shared = np.bincount(owner, minlength=len(ids))
    alone = size - shared
    alive = (first == 1) & (size > 0) & (alone < prefix_length(size))
    keep = alive[owner]
    owner, hashes, levels = owner[keep], hashes[keep], levels[keep]
    order = np.lexsort((hashes, levels, owner))
    data, at = hashes[order], _split(np.bincount(owner, minlength=len(ids)))
    return pa.table({"doc": pa.array(ids), "key": pa.array(key), "size": pa.array(size), "alone": pa.array(np.where(alive, alone, 0)),
                     "shared": pa.array([data[a:b].tobytes() if ok else None for a, b, ok in zip(at, at[1:], alive)], pa.binary())})


def _index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle in a set's prefix, with its position in the set."""
    for batch in batches:
        for k in range(0, batch.num_rows, 2000):
            part = batch.slice(k, 2000)
            key, size, alone = (part[c].to_numpy() for c in ("key", "size", "alone"))
            prefix = [np.frombuffer(s, np.int64)[:n] for s, n in zip(part["shared"].to_pylist(), prefix_length(size) - alone)]
            count = np.array([len(p) for p in prefix])
            owner = np.repeat(np.arange(len(key)), count)
            yield pa.RecordBatch.from_pydict({"token": np.concatenate(prefix), "key": key[owner], "size": size[owner], "alone": alone[owner],
                                              "position": alone[owner] + np.arange(len(owner)) - np.repeat(_split(count)[:-1], count)})


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, both, similar`` for pairs of set keys: how many shingles they share, and whether that is enough."""
    side = lambda name: sets.select(F.col("key").alias(name), F.col("size").alias(f"size_{name}"), F.col("shared").alias(f"shared_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.array([len(np.intersect1d(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), True))
                             for a, b in zip(batch["shared_a"], batch["shared_b"])], np.int64)
            union = batch["size_a"].to_numpy() + batch["size_b"].to_numpy() - both
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(both), pa.array(100 * both >= PERCENT * union)], ["a", "b", "both", "similar"])
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(compare, "a long, b long, both long, similar boolean")


def _could_be_similar(size_a, size_b):
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * PERCENT)


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id``: the smallest id that a document reaches by links, its own included.

    Words are runs of anything but blanks, tabs and line ends, with A to Z lower-cased. A document's set holds its distinct 5-word shingles; with
    fewer words, all of them as one. Documents are linked when their sets' Jaccard similarity is 0.8 or more. A null text
    or one without words has an empty set and is linked with nothing. Shingles are compared by 64-bit hashes. Rows that
    repeat an id are separate documents with equal sets. A row without an id is linked like any other, but names its group only if no
    other row can; the name is null then.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = texts.mapInArrow(_deal_out(1 + total // BYTES_PER_RANGE), "block long, range long, about binary, lengths binary, hashes binary")
    counted = dealt.groupBy("range").applyInArrow(_count_range, "block long, about binary, lengths binary, hashes binary, levels binary")
    members = store(counted.groupBy("block").applyInArrow(_gather_block, "doc long, key long, size long, alone long, shared binary"), "shingle-sets")
    sets = store(members.filter("shared is not null").dropDuplicates(["key"]).drop("doc"), "distinct-sets")
    entries = store(sets.mapInArrow(_index_entries, "token long, key long, size long, alone long, position long"), "index-lists")

    # The set with the smallest share of shingles of its own is the most central of a list; each set is compared with one such.
    lists = entries.groupBy("token").agg(F.count("*").alias("n"), F.min(F.struct(F.col("alone") / F.col("size"), "key", "size")).alias("centre")).filter("n > 1")
    near = join_groups(entries, store(lists, "list-centres"), "token", "n", entries.count())
    votes = (near.filter(_could_be_similar(F.col("size"), F.col("centre.size")) & (F.col("key") != F.col("centre.key")))
             .groupBy(F.col("key").alias("b"), F.col("centre.key").alias("a")).count()
             .groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")))
    compared = store(_compare(votes, sets), "compared-with-centres")
    links = compared.filter("similar").select("a", "b")
    groups = store(sets.select(F.col("key").alias("node")).join(connected_components(links), "node", "left")
                   .join(compared.select(F.col("b").alias("node"), F.col("a").alias("centre"), "both"), "node", "left")
                   .select(F.col("node").alias("key"), F.coalesce("component", "node").alias("group"), F.coalesce("centre", "node").alias("centre"), "both"), "groups")

    # What is left: sets of different groups in the same list, where neither positions nor a common centre rule out enough overlap.
    placed = entries.join(groups, "key").withColumn("both", F.coalesce("both", "size"))
    mixed = placed.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("token")
    # Shingles that neither the centre nor any other set need have: those of its own can't be shared.
    placed = store(placed.join(mixed, "token", "left_semi").withColumn("others", F.col("size") - F.col("both") - F.col("alone")), "mixed-lists")
    left, right = placed.alias("x"), placed.alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    room = sizes * (100 - PERCENT) / (100 + PERCENT)
    at_most = F.least("x.both", "y.both") + F.greatest(F.lit(0), F.least("x.others", "y.others"))
    open_pairs = (left.join(right, (F.col("x.token") == F.col("y.token")) & (F.col("x.key") < F.col("y.key")) & (F.col("x.group") != F.col("y.group"))
                            & (F.col("x.position") + F.col("y.position") <= room) & _could_be_similar(F.col("x.size"), F.col("y.size"))
                            & (F.col("x.centre") != F.col("y.key")) & (F.col("y.centre") != F.col("x.key"))
                            & ((F.col("x.centre") != F.col("y.centre")) | (at_most * (100 + PERCENT) >= sizes * PERCENT)))
                  .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())
    links = links.union(_compare(open_pairs, sets).filter("similar").select("a", "b"))

    # Back from sets to documents. A group's name is the smallest document of its sets.
    smallest = store(members.filter("size > 0").groupBy("key").agg(F.min("doc").alias("smallest"), F.count("*").alias("n")), "set-members")
    joined = smallest.join(connected_components(links).withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    named = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = store(joined.join(named, "component").select("key", "n", "component_id"), "named-groups")
    linked = join_groups(members.filter("size > 0").select("doc", "key", "size"), named, "key", "n", members.count())
    apart = members.filter("size = 0").select("doc", "size", F.col("doc").alias("component_id"))
    known = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return linked.select("doc", "size", "component_id").union(apart).select(known("doc"), "size", known("component_id")).toDF(id_col, "n_shingles", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of linked documents; all columns stay.

    Rows are told apart by a 64-bit hash of id and text, so ids may be missing or used for several texts. A row without an id stays
    only if its group has none with one. Rows that repeat an id with its text are reduced to one.
    """
    row, name = F.xxhash64(F.col(id_col), F.col(text_col)), new_name(docs, "row")
    linked = link_documents(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text").select("row", "component_id")
    ids = docs.select(row.alias("row"), F.col(id_col).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    kept = linked.distinct().join(ids.distinct(), "row").groupBy("component_id").agg(first).select(F.col("first.row").alias(name))
    return docs.withColumn(name, row).join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
