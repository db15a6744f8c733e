"""Byte-level BPE over a whole corpus that encodes each distinct word once.

Documents are cut into blocks. A block sends its distinct words, packed, to the buckets that words hash to. A bucket encodes
every word once, whichever blocks it came from, and returns the ids to each block, where they are put in place by position.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What the ranks are made for: contractions, then runs of letters, digits or signs with a blank before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text characters in a block, and text bytes of the corpus for each bucket of words.
BLOCK_CHARS, BYTES_PER_BUCKET = 20_000_000, 32_000_000
#: Words put in their places at once, each of which takes about 60 bytes meanwhile.
WORDS_PLACED = 500_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays), 1)


def _unpack(packed: bytes, count: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of ``count`` items, and the items in a row."""
    data = zstandard.decompress(packed)
    return np.frombuffer(data, "<u4", count).astype(np.int64), np.frombuffer(data, kind, offset=4 * count)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, np.ndarray, np.ndarray, list[str]]]:
    """``(key, doc ids, words per document, word numbers, distinct words)``. The key is a digest of what the block holds."""
    import regex
    find = regex.compile(SPLIT_PATTERN).findall
    ids, places, words, chars = [], [], {}, 0

    def block():
        lengths = np.array([len(p) for p in places], "<u4")
        flat = np.concatenate([*places, np.empty(0, "<u4")])
        digest = hashlib.blake2b(repr(ids).encode(), digest_size=8)
        digest.update(flat)
        digest.update("\0".join(words).encode())
        return int.from_bytes(digest.digest(), "little", signed=True), ids, lengths, flat, list(words)
    for batch in batches:
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
            text = text.as_py()
            ids.append(doc)
            places.append(np.array([words.setdefault(w, len(words)) for w in find(text)], "<u4"))
            chars += len(text)
            if chars > BLOCK_CHARS:
                full = block()
                ids, places, words, chars = [], [], {}, 0  # not held a second time while the block is dealt with
                yield full
                del full
    if ids:
        full = block()
        del places, words, batch
        yield full
        del full
    pa.default_memory_pool().release_unused()


def _put_in_place(words: np.ndarray, size: np.ndarray, begin: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``words`` in a row, and where each word's begin and end. ``table`` has each distinct word's ids, from ``begin`` on."""
    ends = np.concatenate([[0], np.cumsum(size[words])])
    ids = np.empty(ends[-1], np.int32)
    for k in range(0, len(words), WORDS_PLACED):  # a single text may have more words
        w = words[k:k + WORDS_PLACED]
        ids[ends[k]:ends[k + len(w)]] = table[np.repeat(begin[w] - ends[k:k + len(w)], size[w]) + np.arange(ends[k], ends[k + len(w)])]
    return ids, ends


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the token ids of every whole text, without special tokens.

    Each match of :data:`SPLIT_PATTERN` is encoded separately. A null text counts as empty and gives an empty array. ``docs`` is read twice, once for its
    words and once for their positions, and must give its rows in the same order both times, as a stored table does; the job fails if it doesn't.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, whatever the size of the corpus
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 8 + total // BYTES_PER_BUCKET

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, _, _, words in _blocks(batches):
            data = [w.encode() for w in words]
            bucket = np.array([zlib.crc32(w) for w in data], np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(part):
                    some = [data[k] for k in part]
                    packed = _pack(np.array([len(w) for w in some], "<u4"), np.frombuffer(b"".join(some), np.uint8))
                    yield pa.RecordBatch.from_pydict({"block": [key], "bucket": [int(bucket[part[0]])], "places": [_pack(part.astype("<u4"))], "count": [len(part)], "words": [packed]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        encoder = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks.value), special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                lengths, data = _unpack(row["words"], row["count"], "u1")
                data, ends, found = data.tobytes(), np.cumsum(lengths).tolist(), []
                for start, end in zip([0, *ends], ends):
                    word = data[start:end]
                    if (ids := known.get(word)) is None:
                        ids = known[word] = encoder.encode_ordinary(word.decode())
                    found.append(ids)
                packed = _pack(np.array([len(i) for i in found], "<u4"), np.array([i for ids in found for i in ids], "<u4"))
                yield pa.RecordBatch.from_pydict({"block": [row["block"]], "places": [row["places"]], "count": [row["count"]], "ids": [packed]})

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, ids, lengths, flat, words in _blocks(batches):
            yield pa.RecordBatch.from_pydict({"block": [key], "docs": [ids], "size": [len(words)], "positions": [_pack(lengths, flat)]})

    def assemble(key: tuple, blocks: pa.Table, encoded: pa.Table) -> pa.Table:
        out = []
        for block in blocks.to_pylist():
            size = np.zeros(block["size"], np.int64)
            parts = []
            for row in encoded.to_pylist():
                places = np.frombuffer(zstandard.decompress(row["places"]), "<u4")
                lengths, ids = _unpack(row["ids"], row["count"], "<u4")
                size[places] = lengths
                parts.append((places, lengths, ids))
            if (size == 0).any():
                raise ValueError("documents came in another order when read again; store them as a table first")
            begin = np.cumsum(size) - size
            table = np.zeros(size.sum(), np.int32)
            for places, lengths, ids in parts:
                table[np.repeat(begin[places] - np.cumsum(lengths) + lengths, lengths) + np.arange(len(ids))] = ids
            words_in_doc, words = _unpack(block["positions"], len(block["docs"]), "<u4")
            docs, at = pa.array(block["docs"], pa.int64()), np.concatenate([[0], np.cumsum(words_in_doc)])
            first = 0
            while first < len(docs):  # runs of documents, so that neither the index arrays nor what is sent back at once grow with the block
                end = max(first + 1, int(np.searchsorted(at, at[first] + WORDS_PLACED, "right")) - 1)
                ids, ends = _put_in_place(words[at[first]:at[end]], size, begin, table)
                offsets = pa.array(ends[at[first:end + 1] - at[first]].astype(np.int32))
                out.append(pa.table({"doc": docs.slice(first, end - first), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids))}))
                first = end
        return pa.concat_tables(out) if out else pa.table({"doc": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})

    words = texts.mapInArrow(words_of, "block long, bucket long, places binary, count long, words binary")
    encoded = words.repartition(buckets, "bucket").mapInArrow(encode, "block long, places binary, count long, ids binary")
    positions = texts.mapInArrow(places_of, "block long, docs array<long>, size long, positions binary")
    return (positions.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, "doc long, ids array<int>")
            .withColumnRenamed("doc", id_col))


def decode_documents(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes of its ids, looked up in the table of token bytes."""
    with open(rank_file, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {i: t for t, i in read_ranks(ranks.value).items()}.__getitem__
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                data = [None if ids is None else b"".join(map(token, ids)) for ids in part[ids_col].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], [*part.schema.names, "decoded"])
        pa.default_memory_pool().release_unused()
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))
