"""Token ids of whole texts by a word vocabulary, with a memory of words that the tasks of a worker share."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words held before the older half is dropped. Frequent words are taken over into the newer half, so only rare ones are encoded again.
WORDS_REMEMBERED = 600_000
#: Text encoded at once; a longer text is still encoded whole.
RUN_BYTES = 2_000_000

#: Words of printable ASCII and Latin letters, which have one form only, without the apostrophe, and what such a vocabulary keeps apart in them.
_PLAIN = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: How byte-level vocabularies write the bytes that aren't printable: as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_WRITTEN = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_encoders: dict[bytes, WordEncoder] = {}


class WordMemory:
    """Token ids by word for texts whose ids are those of their words in a row, which :meth:`look_up` gives for a new word."""

    def __init__(self, remembered: int = WORDS_REMEMBERED):
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def look_up(self, word: str) -> bytes:
        raise NotImplementedError

    def _learn(self, word: str) -> bytes:
        """The ids of a word that the newer half doesn't have."""
        if (ids := self.older.get(word)) is None:
            ids = self.look_up(word)
        self.known[word] = ids
        return ids

    def ids_of(self, split: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)`` of texts given as lists of words: all ids in a row, and where each text's begin and end. Each distinct word is looked up once."""
        if len(self.known) > self.remembered // 2:
            self.known, self.older = {}, self.known
        words = split.flatten().dictionary_encode()
        find, learn = self.known.get, self._learn
        found = [find(w) or learn(w) for w in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        size = np.array([len(ids) for ids in found], np.int64) // 4
        table, place = np.frombuffer(b"".join(found), "<u4"), words.indices.to_numpy()
        begin, sizes = np.cumsum(size) - size, size[place]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = table[np.repeat(begin[place] - upto[:-1], sizes) + np.arange(upto[-1])]
        offsets = split.offsets.to_numpy()
        return ids, upto[offsets - offsets[0]]


class WordEncoder(WordMemory):
    """Token ids of whole texts.

    The tokenizer drops white space and never looks across it, so a text's ids are those of its words in a row.
    Only blanks and line feeds are split at here; rarer white space stays in a word and is left to the tokenizer. A vocabulary that
    ignores case and keeps signs and digits apart from letters has the same ids for a word at the start of a sentence or before a comma, so of plain
    words only the letters are new, and they are encoded straight by the vocabulary's merges. Other vocabularies encode every word as it is.
    """

    def __init__(self, tokenizer_file: bytes, remembered: int = WORDS_REMEMBERED):
        from tokenizers import Tokenizer
        super().__init__(remembered)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self.merges = self.tokenizer.model
        self.named = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]  # texts that stand for a single token
        probes = ["Paper,", "(élan)", "ÀREÑA!?", "x-throughout", "20th", "Señor;"]
        self.ignores_case = all(b"".join(map(self._plain, _PARTS.findall(w.lower()))) == self._whole(w) for w in probes)

    def _whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _plain(self, word: str) -> bytes:
        written = word if word.isascii() else word.encode().decode("latin-1").translate(_WRITTEN)
        return array("I", [token.id for token in self.merges.tokenize(written)]).tobytes()

    def look_up(self, word: str) -> bytes:
        if not self.ignores_case or not _PLAIN.fullmatch(word) or any(name in word for name in self.named):
            return self._whole(word)
        parts = _PARTS.findall(word.lower())
        return self._plain(word) if parts == [word] else b"".join([self.known.get(p) or self._learn(p) for p in parts])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, ids, offsets)`` for runs of texts: the ids of all texts of a run, and where each text's ids begin and end.

        A run has about :data:`RUN_BYTES` of text. Nulls are empty texts.
        """
        texts = pc.replace_substring(texts.fill_null(""), "\n", " ")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(ends, before + RUN_BYTES, "right")))
            yield first, *self.ids_of(pc.split_pattern(texts.slice(first, end - first), " "))
            first = end


def word_encoder(tokenizer_file: bytes) -> WordEncoder:
    """The encoder of this worker process; later tasks find the words that earlier ones have learned."""
    if tokenizer_file not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def documents_as_ids(batches: Iterator[pa.RecordBatch], tokenizer_file: bytes, end_id: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """``(docs, ids, offsets)`` for runs of rows with ``doc, text``: every text's ids with ``end_id`` behind them, and where they begin and end."""
    encoder = word_encoder(tokenizer_file)
    for batch in batches:
        docs = batch["doc"].to_pylist()
        for first, ids, offsets in encoder.encode(batch["text"]):
            yield docs[first:first + len(offsets) - 1], np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    pa.default_memory_pool().release_unused()  # the worker lives on, with its words but without room for texts
