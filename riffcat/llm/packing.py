"""Packing of documents by power-of-two decomposition: no training sequence crosses documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffcat.llm.stored import store
from riffcat.llm.word_tokens import documents_as_ids

#: Pieces numbered by one task.
PIECES_PER_TASK = 1_000_000


def binary_pieces(tokens: int, longest: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: full ones first, then the binary digits of the rest."""
    full, rest = divmod(tokens, longest)
    lengths = [longest] * full + [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]
    return list(zip(np.cumsum([0, *lengths[:-1]]).tolist(), lengths)) if lengths else []


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 2048, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Tokenize every document, append ``end_id`` and cut it into pieces whose lengths are powers of two.

    Returns ``id_col, start, length, ids, doc_tokens`` per piece; ``ids`` holds the tokens as little-endian unsigned
    32-bit numbers. A null text counts as empty and gives one piece with just the end token. ``tokenizer_path`` is read where
    the job is started and sent to the tasks.
    """
    with open(tokenizer_path, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, whatever the size of the corpus
    schema = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs_, ids, offsets in documents_as_ids(batches, tokenizer.value, end_id):
            rows = []
            for doc, begin, tokens in zip(docs_, offsets[:-1].tolist(), np.diff(offsets).tolist()):
                rows += [(doc, s, n, ids[begin + s:begin + s + n].tobytes(), tokens) for s, n in binary_pieces(tokens, longest)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    pieces = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return pieces.mapInArrow(cut, "doc long, start long, length long, ids binary, doc_tokens long").withColumnRenamed("doc", id_col)


def number_sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, bucketed by equal length.

    Each piece is a sequence of its own, so ``offset`` is 0 and nothing is padded. Ids run without gaps through
    the longest sequences first, then each shorter length, so a range of ids is a bucket that batches can be drawn from.
    Every length is numbered by many tasks.
    """
    parts = max(1, -(-pieces.count() // PIECES_PER_TASK) * 2)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(id_col, "start"), F.lit(parts)).cast("int"))
    sums = dealt.groupBy("length", "part").count()  # at most twelve lengths times the parts
    before = sums.select("length", "part", (F.sum("count").over(
        Window.orderBy(F.desc("length"), "part")) - F.col("count")).alias("before"))
    order = Window.partitionBy("length", "part").orderBy(*[c for c in dealt.columns if c not in ("length", "part")])
    return (dealt.withColumn("row", F.row_number().over(order)).join(F.broadcast(before), ["length", "part"])
            .withColumns({"sequence_id": F.col("before") + F.col("row") - 1, "offset": F.lit(0).cast("long")})
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Ready-made training sequences with their token ids; see :func:`cut_documents` and :func:`number_sequences`."""
    return number_sequences(store(cut_documents(docs, tokenizer_path, end_id, longest, id_col, text_col), "pieces"), id_col)
