"""Packing of whole documents into as few training sequences as possible, with a proof of how few that is.

Partitions are packed by best-fit decreasing. Dual-feasible functions bound from below how many sequences a set of lengths needs, so
most partitions are known to be packed as well as they can be. Those with a gap exchange documents and are packed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffcat.llm.stored import store
from riffcat.llm.word_tokens import documents_as_ids

#: Pieces that one task packs.
PIECES_PER_PARTITION = 250_000
#: Exchanges in a row that may save nothing before the packing is left as it is.
PATIENCE = 3
#: Divisors of the dual-feasible functions that round lengths to multiples of a part of a sequence.
DIVISORS = range(1, 65)


def least_count(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """No packing of so many pieces of each of these lengths has fewer sequences.

    A dual-feasible function changes lengths so that what fits into one sequence still fits, hence the sum of changed lengths is
    a bound too. The first kind takes long pieces for full sequences and leaves out those short enough to lie beside them;
    the second rounds lengths to multiples of a k-th of a sequence.
    """
    sizes = np.arange(capacity + 1)
    count = np.zeros(capacity + 1, np.int64)
    np.add.at(count, lengths, counts)
    number, total = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * sizes))
    short = np.arange(capacity // 2 + 1)
    bounds = number[-1] - number[capacity - short + 1] - (total[short] - total[capacity - short + 1]) // capacity
    best = int(bounds.max())
    for k in DIVISORS:
        steps = (k + 1) * sizes
        kth = np.where(steps % capacity == 0, k * sizes, steps // capacity * capacity)  # in k-ths of a token
        best = max(best, -(-int((count * kth).sum()) // (k * capacity)))
    return best


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    return least_count(*np.unique(lengths, return_counts=True), capacity)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(sequence of each piece, its offset there, free room of each sequence)``: the longest first, each where it leaves least room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free room
    some = 0  # bit r is set while a sequence has room r
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        if fitting := some >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = having[free].pop()
            if not having[free]:
                some ^= 1 << free
        else:
            free, chosen = capacity, len(room)
            room.append(capacity)
        sequence[piece], offset[piece] = chosen, capacity - free
        room[chosen] = free = free - length
        if free:
            having[free].append(chosen)
            some |= 1 << free
    return sequence, offset, np.array(room, np.int64)


def _pack(pieces: DataFrame, parts: int, capacity: int, attempt: int) -> DataFrame:
    """``pieces`` packed in ``parts`` partitions: ``sequence_id, offset``, whether the sequence ``has_room``, and ``again`` where other partitions should help first.

    A partition with a gap to its bound offers every sequence that has room; one that reaches it, only its emptiest.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "has_room", "again")]
    dealt = pieces.select(*names).withColumn("part", F.pmod(F.xxhash64(*names, F.lit(attempt)), F.lit(parts)))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        again = room > 0
        if len(room) == least_sequences(lengths, capacity):
            again &= np.arange(len(room)) == room.argmax()
        number = (np.int64(attempt) << 56) + (table["part"].to_numpy() << 28) + sequence
        columns = {"sequence_id": pa.array(number), "offset": pa.array(offset), "has_room": pa.array(room[sequence] > 0), "again": pa.array(again[sequence])}
        return pa.table({**{c: table[c] for c in names}, **columns})
    schema = T.StructType([*pieces.select(*names).schema, *(T.StructField(c, t) for c, t in (
        ("sequence_id", T.LongType()), ("offset", T.LongType()), ("has_room", T.BooleanType()), ("again", T.BooleanType())))])
    return dealt.groupBy("part").applyInArrow(pack, schema)


def plan_sequences(pieces: DataFrame, capacity: int = 2048, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Stored ``pieces`` with ``sequence_id`` and ``offset``, so that few sequences of ``capacity`` tokens hold them all.

    A column ``length`` has each piece's tokens, from 1 to ``capacity``; other columns are kept and should be small, as all of them are shuffled. Sequence ids
    have gaps. Offsets run without gaps from 0. Pieces exchange partitions until no plan
    can have fewer sequences, or exchanges no longer save any: first those of partitions with a gap, then all that lie in sequences with room. Rows that are alike are packed as separate pieces, and an empty table
    gives an empty plan.
    """
    def partitions(of: DataFrame) -> int:
        return max(1, -(-of.count() // per_partition))

    def sequences(of: DataFrame) -> int:
        return of.select("sequence_id").distinct().count()

    parts = max(partitions(pieces), int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed, settled, attempt = store(_pack(pieces, parts, capacity, 0), "packed-pieces"), [], 0
    used, least = sequence_bounds(packed, capacity)
    offers, in_vain = ["again", "has_room"], 0
    while used > least and offers:
        open_ = packed.filter(offers[0])
        parts, attempt = partitions(open_), attempt + 1
        exchanged = store(_pack(open_, parts, capacity, attempt), "packed-pieces")
        if saved := max(0, sequences(open_) - sequences(exchanged)):
            settled.append(packed.filter(f"not {offers[0]}"))
            packed, used = exchanged, used - saved
        in_vain = 0 if saved else in_vain + 1
        if parts == 1 or in_vain == PATIENCE:  # no other way to deal them out, or no use
            packed, settled = reduce(DataFrame.unionByName, settled, packed), []
            offers, in_vain = offers[1:], 0
    return reduce(DataFrame.unionByName, settled, packed).drop("again", "has_room")


def sequence_bounds(plan: DataFrame, capacity: int = 2048) -> tuple[int, int]:
    """``(sequences in the plan, sequences that any plan needs)``."""
    counts = plan.groupBy("length").count().toPandas()  # a row for each length
    return plan.select("sequence_id").distinct().count(), least_count(counts["length"].to_numpy(), counts["count"].to_numpy(), capacity)


def whole_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids``: every document with ``end_id`` behind it, cut only where it is longer than a sequence.

    ``ids`` holds the tokens as little-endian unsigned 32-bit numbers. A null text counts as empty and is just the end token.
    ``tokenizer_path`` is read where the job is started and sent to the tasks.
    """
    with open(tokenizer_path, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, whatever the size of the corpus
    schema = pa.schema([("doc", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, ids, offsets in documents_as_ids(batches, tokenizer.value, end_id):
            pieces = -(-np.diff(offsets) // capacity)
            owner = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = offsets[owner] + piece * capacity
            end = np.minimum(begin + capacity, offsets[owner + 1])
            data = [ids[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()).take(pa.array(owner)), *map(pa.array, (piece.astype(np.int32), piece * capacity, end - begin)),
                                              pa.array(data, pa.binary())], schema=schema)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc long, piece int, start long, length long, ids binary").withColumnRenamed("doc", id_col)


def fill_sequences(pieces: DataFrame, plan: DataFrame, pad_id: int, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """``sequence_id, ids``: the training sequences of a plan, each padded with ``pad_id``. Ids of documents must be unique and not null."""
    placed = pieces.select(id_col, "piece", "ids").join(plan.select(id_col, "piece", "sequence_id", "offset"), [id_col, "piece"])
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # one sequence's tokens at most
    joined = placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids"))
    return joined.select("sequence_id", F.concat("ids", F.substring(F.lit(np.full(capacity, pad_id, "<u4").tobytes()), F.lit(1), 4 * capacity - F.octet_length("ids"))).alias("ids"))
