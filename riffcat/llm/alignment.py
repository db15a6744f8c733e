"""Where the tokens of two tokenizers end together, and which of their tokens stand for each other across a corpus.

Within a task everything works on Arrow columns: token lists are flattened, their running byte lengths give every token's end, and a hash join on
those ends finds the places where both tokenizers have a boundary. Counts of token pairs are taken per block of documents, added up by Spark and handed back to the
blocks that asked for them.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.llm.byte_bpe import SPLIT_PATTERN
from riffcat.llm.stored import store
from riffcat.llm.word_tokens import WORDS_REMEMBERED, WordMemory

#: Text bytes aligned at once, and in a block whose pairs are counted together. A longer text is still handled whole.
RUN_BYTES, BLOCK_BYTES = 2_000_000, 16_000_000
#: How byte-level vocabularies write bytes: printable ones as themselves, the others as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class Tokens(WordMemory):
    """A vocabulary: token ids of texts with a blank before them, and the bytes of each token.

    With ``by_word``, no token reaches from one word into the next, so texts with single blanks between their words are encoded by word. Others are encoded whole.
    """

    def __init__(self, data: list[bytes], by_word: bool):
        super().__init__(WORDS_REMEMBERED // 2)  # there are two vocabularies
        self.data = pa.array(data, pa.binary())
        self.length = np.array([len(d) for d in data], np.int64)
        self.by_word = by_word

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        regular = [bool(t) and self.by_word and "  " not in t and t[0] != " " and t[-1] != " " for t in texts]
        ids, offsets = self.ids_of(pc.split_pattern(pa.array([t for t, r in zip(texts, regular) if r], pa.string()), " "))
        runs = iter(np.split(ids, offsets[1:-1]))
        return [next(runs) if r else np.frombuffer(self.look_up(t) if t else b"", "<u4") for t, r in zip(texts, regular)]


class BytePairs(Tokens):
    """A byte-level vocabulary with merges, from its JSON file. Special tokens are left out, so their names in a text are plain text."""

    def __init__(self, file: bytes):
        import tiktoken
        content = json.loads(file)
        special = {t["content"] for t in content["added_tokens"] if t["special"]}
        ranks = {bytes(map(_BYTE_OF.__getitem__, token)): k for token, k in content["model"]["vocab"].items() if token not in special}
        self.encoder = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        names = dict(zip(ranks.values(), ranks))
        super().__init__([names.get(k, b"") for k in range(max(names) + 1)], by_word=True)  # the pattern begins anew at a blank before a word

    def look_up(self, word: str) -> bytes:
        return array("I", self.encoder.encode_ordinary(" " + word)).tobytes()


class Pieces(Tokens):
    """A sentence-piece vocabulary, which puts a blank before each text by itself."""

    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor
        self.encoder = SentencePieceProcessor(model_proto=file)

        def data(k: int) -> bytes:
            piece = self.encoder.id_to_piece(k)
            return bytes([int(piece[3:-1], 16)]) if self.encoder.is_byte(k) else b"" if self.encoder.is_control(k) else piece.replace("▁", " ").encode()
        pieces = [data(k) for k in range(self.encoder.get_piece_size())]
        super().__init__(pieces, by_word=not any(b" " in p.lstrip(b" ") for p in pieces))

    def look_up(self, word: str) -> bytes:
        return array("I", self.encoder.encode(word)).tobytes()


@cache
def _vocabularies(first: bytes, second: bytes) -> tuple[BytePairs, Pieces, pa.Array]:
    """Both vocabularies, and their ids in decimal with each sign that can follow: A's with ``,`` and ``|``, B's with ``,``, ``;`` and none."""
    a, b = BytePairs(first), Pieces(second)
    written = [f"{k}{sign}" for tokens, signs in ((a, ",|"), (b, [",", ";", ""])) for sign in signs for k in range(len(tokens.length))]
    return a, b, pa.array(written, pa.string())


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate([*ids, np.empty(0, np.int64)]).astype(np.int32))


def _joined(tokens: Tokens, ids: pa.ListArray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.data.take(ids.flatten())), b"")


def _ends(tokens: Tokens, ids: pa.ListArray, begins: np.ndarray) -> pa.Table:
    """For each token its text, the byte of the text after it, its id and its number."""
    flat, text = pc.list_flatten(ids), pc.list_parent_indices(ids)
    ends = np.cumsum(tokens.length[flat.to_numpy()]) - begins[text.to_numpy()]
    return pa.table({"text": text.cast(pa.int64()), "end": ends, "id": flat, "number": np.arange(len(flat))})


def align(texts: list[str | None], a: BytePairs, b: Pieces, written: pa.Array) -> dict[str, np.ndarray | list[str]]:
    """``n_a, n_b, n_groups, digest`` of each text, and ``pairs``, the ids of tokens that end together, as one number each, text by text.

    Texts that one of the tokenizers doesn't give back byte by byte have no tokens, and neither have empty ones.
    """
    wanted = pa.array([(" " + t).encode() if t else None for t in texts], pa.binary())
    ids_a, ids_b = _lists(a.encode(texts)), _lists(b.encode(texts))
    exact = pc.fill_null(pc.and_(pc.equal(_joined(a, ids_a), wanted), pc.equal(_joined(b, ids_b), wanted)), False)
    rows = np.flatnonzero(exact.to_numpy(zero_copy_only=False))
    ids_a, ids_b = ids_a.take(pa.array(rows)), ids_b.take(pa.array(rows))
    size = pc.binary_length(wanted.take(pa.array(rows))).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.cumsum(size) - size
    left, right = _ends(a, ids_a, begins), _ends(b, ids_b, begins)
    both = left.join(right, ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("number")
    text, last_a, last_b = (both[c].to_numpy() for c in ("text", "number", "number_b"))

    # Each group is written as A's ids, a bar and B's ids. A token's place in that row is its own number plus the other side's tokens before it.
    place_a = np.arange(len(left)) + np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))
    place_b = np.arange(len(right)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    sign_a, sign_b = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
    sign_a[last_a] = 1
    sign_b[last_b] = 1
    n_groups = np.bincount(text, minlength=len(rows))
    n_a, n_b = (np.diff(x.offsets.to_numpy()) for x in (ids_a, ids_b))
    sign_b[np.cumsum(n_b) - 1] = 2
    row = np.empty(len(left) + len(right), np.int64)
    row[place_a] = left["id"].to_numpy() + sign_a * len(a.length)
    row[place_b] = right["id"].to_numpy() + sign_b * len(b.length) + 2 * len(a.length)
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_a + n_b)), pa.int32()), written.take(pa.array(row))), "")

    def spread(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        out[rows] = values
        return out
    digests = [""] * len(texts)
    for k, line in zip(rows.tolist(), lines):
        digests[k] = hashlib.sha256(line.as_buffer()).hexdigest()
    pairs = both["id"].to_numpy().astype(np.int64) << 32 | both["id_b"].to_numpy()
    return {"n_a": spread(n_a), "n_b": spread(n_b), "n_groups": spread(n_groups), "digest": digests, "pairs": pairs}


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str | None], int]]:
    """``(docs, texts, bytes)`` for runs of rows of about :data:`RUN_BYTES`."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        before = int(ends[first - 1]) if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + RUN_BYTES, "right")))
        some = batch.slice(first, end - first)
        yield some["doc"].to_pylist(), some["text"].to_pylist(), int(ends[end - 1]) - before
        first = end


BLOCK = ("block string, docs array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, digests array<string>, "
         "links binary, pairs array<long>, counts array<long>")


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual those meetings are in the corpus.

    ``byte_file`` is the JSON file of a byte-level vocabulary (A), ``piece_file`` a sentence-piece model (B). Both encode the whole text with a blank before it. Where an A and a
    B token end at the same byte, a group of tokens ends and the two tokens are linked. Returns per row of ``docs``: ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to the A token that the B token is linked with most often in the corpus, ties included), ``count_sum`` (over the links: how often the corpus has that pair linked)
    and ``groups_sha256``, a digest of ``a1,a2|b1;a3|b2,b3``. A null or empty text, or one that a tokenizer can't give back exactly, has zeros and an empty digest.
    Ids may be missing or repeated.
    """
    vocabularies = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as f:
            vocabularies.append(f.read())
    known = docs.sparkSession.sparkContext.broadcast(vocabularies)  # whatever the size of the corpus

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, written = _vocabularies(*known.value)
        held: list[tuple[list, dict]] = []
        size = 0

        def block() -> pa.RecordBatch:
            found = {c: np.concatenate([x[c] for _, x in held]) for c in ("n_a", "n_b", "n_groups", "pairs")}
            names, digests = [d for docs_, _ in held for d in docs_], [d for _, x in held for d in x["digest"]]
            counts = pa.table({"pair": found["pairs"]}).group_by("pair", use_threads=False).aggregate([("pair", "count")]).sort_by([("pair_count", "descending"), ("pair", "ascending")])
            links = pc.index_in(pa.array(found["pairs"]), counts["pair"].combine_chunks()).to_numpy().astype("<u4")
            name = hashlib.sha256("".join(digests).encode() + repr(names).encode()).hexdigest()
            row = {"block": name, "docs": names, "n_a": found["n_a"], "n_b": found["n_b"], "n_groups": found["n_groups"], "digests": digests,
                   "links": zstandard.compress(links.tobytes(), 1), "pairs": counts["pair"].to_numpy(), "counts": counts["pair_count"].to_numpy()}
            return pa.RecordBatch.from_pydict({c: [v] for c, v in row.items()})
        for batch in batches:
            for names, texts, n in _runs(batch):
                held.append((names, align(texts, a, b, written)))
                size += n
                if size >= BLOCK_BYTES:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    blocks = store(texts.mapInArrow(count, BLOCK), "aligned-blocks")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "of")).select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.counts").alias("n"))
    totals = store(asked.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    most = totals.groupBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")).agg(F.max("n").alias("most"))  # a row for each B token at most
    totals = totals.join(F.broadcast(most), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)) == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))

    def tell(table: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        _, first = np.unique(answers["place"].to_numpy(), return_index=True)  # equal blocks have asked the same
        n, best = answers["n"].to_numpy()[first], answers["best"].to_numpy()[first].astype(np.int64)
        for row in table.select(["docs", "n_a", "n_b", "n_groups", "digests", "links"]).to_pylist():
            links, groups = np.frombuffer(zstandard.decompress(row["links"]), "<u4"), np.array(row["n_groups"], np.int64)
            ends = np.cumsum(groups)
            sums = [np.append(0, np.cumsum(v[links] if len(v) else links)) for v in (best, n)]
            n_best, count_sum = (s[ends] - s[ends - groups] for s in sums)
            out.append(pa.table({id_col: pa.array(row["docs"], pa.int64()), "n_a": row["n_a"], "n_b": row["n_b"], "n_groups": groups, "n_links": groups,
                                 "n_best": n_best.astype(np.int64), "count_sum": count_sum.astype(np.int64), "groups_sha256": row["digests"]}))
        return pa.concat_tables(out)
    answers = asked.select(F.col("block").alias("asks"), "place", "pair").join(totals, "pair").select("asks", "place", "n", "best")
    return blocks.drop("pairs", "counts").groupBy("block").cogroup(answers.groupBy("asks")).applyInArrow(
        tell, f"`{id_col}` long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
