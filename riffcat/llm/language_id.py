"""Language identification by averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.llm.spans import SPACE, text_slices

BUCKETS = 1 << 16
#: Texts of each language that a model is trained on, and subwords drawn from each, all over the text.
TEXTS_PER_LANGUAGE, SUBWORDS_PER_TEXT = 1500, 400
UNKNOWN = "und"
#: Text bytes whose subwords are held at once, each of which takes about 60 bytes; and more bytes than any slice has.
SLICE_BYTES, WHOLE = 250_000, 1 << 62

#: Bytes that are no part of a letter become a blank; bytes of other scripts stay as they are.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def _subwords(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, row count, buckets, text numbers)``: 3- and 4-byte parts of lower-cased words with their borders."""
    for first, rows, _, _ in text_slices(column, SLICE_BYTES):
        _, _, data, offsets = next(text_slices(pc.utf8_lower(column.slice(first, rows)), WHOLE))
        # A blank before and after each text marks its first and last word as such.
        padded = np.full(len(data) + 2 * rows, 0x20, np.uint8)
        text = np.repeat(np.arange(rows), np.diff(offsets))
        padded[np.arange(len(data)) + 2 * text + 1] = _LETTERS[data]
        begins = offsets[:-1] + 2 * np.arange(rows)
        codes, where = padded.astype(np.uint32), []
        blank = SPACE[padded]
        buckets = []
        for n in (3, 4):
            if len(codes) < n:
                continue
            last = len(codes) - n + 1
            value = codes[:last].copy()
            inner = ~blank[1:last + 1]
            for k in range(1, n):
                value = value * np.uint32(0x01000193) ^ codes[k:last + k]
                if 1 < k < n - 1:
                    inner &= ~blank[k:last + k]
            at = np.flatnonzero(inner)  # only borders may be blank, so no part runs into another word or text
            buckets.append((value[at] * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int32))
            where.append(np.searchsorted(begins, at, "right") - 1)
        if buckets:
            yield first, rows, np.concatenate(buckets), np.concatenate(where)


@dataclass
class LanguageModel:
    """``table`` holds each subword's part in every language's logit: its embedding times the softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = (means + self.bias) / self.temperature
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)


def _draw_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows, buckets, text in _subwords(batch["text"]):
            order = np.argsort(text, kind="stable")
            ends = np.cumsum(np.bincount(text, minlength=rows))
            drawn = [buckets[order[e - n:e][np.linspace(0, n - 1, SUBWORDS_PER_TEXT).astype(int)]].tolist() if n else None
                     for e, n in zip(ends, np.diff(ends, prepend=0))]
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(first, rows), pa.array(drawn, pa.list_(pa.int32()))], ["lang", "subwords"])


def draw_texts(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", seed: int = 3) -> tuple[DataFrame, list[str]]:
    """``text, lang`` of about ``TEXTS_PER_LANGUAGE`` different texts of each language, and all languages. Copies of a text count once."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null and text is not null")
    rows = rows.withColumn("hash", F.xxhash64("text", F.lit(seed)))
    counts = dict(rows.select("lang", "hash").distinct().groupBy("lang").count().collect())  # one row per language
    chance = F.lit(0.0)
    if counts:
        chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / n))])[F.col("lang")]
    drawn = rows.filter(F.shiftrightunsigned("hash", 11) / float(1 << 53) < chance)
    return drawn.dropDuplicates(["lang", "hash"]).select("text", "lang"), sorted(counts)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", dims: int = 16, epochs: int = 12,
                         rejected_share: float = 0.001, seed: int = 3) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a language.

    About ``TEXTS_PER_LANGUAGE`` different texts of each language are drawn, so the sample doesn't grow with the table.
    Embeddings and softmax weights are trained together by stochastic gradient descent. A fifth of the sample is kept out of that to
    calibrate: it sets the temperature that makes probabilities honest, and the rejection threshold, below which at most
    ``rejected_share`` of rightly recognised texts fall. The threshold is never above one half.
    """
    drawn, languages = draw_texts(labelled, text_col, lang_col, seed)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    sample = drawn.mapInArrow(_draw_subwords, "lang string, subwords array<int>").filter("subwords is not null").toPandas()
    rng = np.random.default_rng(seed)
    if sample.empty:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages)), np.float32), np.zeros(len(languages), np.float32))
    sample = sample.assign(subwords=sample["subwords"].map(tuple)).sort_values(["lang", "subwords"])  # rows may come in any order
    x, y = np.stack(sample["subwords"]), np.searchsorted(languages, sample["lang"])
    mixed = rng.permutation(len(y))
    x, y = x[mixed], y[mixed]
    held = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.zeros(len(y), bool)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    weights, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    balance = len(y) / len(languages) / np.maximum(1, np.bincount(y, minlength=len(languages)))
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 16)):
            part = x[batch][:, rng.integers(0, x.shape[1], 100)]
            hidden = embeddings[part].mean(1)
            logits = hidden @ weights + bias
            slope = np.exp(logits - logits.max(1, keepdims=True))
            slope /= slope.sum(1, keepdims=True)
            slope[np.arange(len(batch)), y[batch]] -= 1
            slope *= (balance[y[batch]] / len(batch))[:, None]
            back = (slope @ weights.T).astype(np.float32)
            weights -= rate * 10 * hidden.T @ slope
            bias -= rate * slope.sum(0)
            np.subtract.at(embeddings, part.ravel(), np.repeat(rate * back, part.shape[1], 0))
    model = LanguageModel(languages, embeddings @ weights, bias)
    check = held if held.any() else ~held
    means = model.table[x[check]].mean(1)

    def loss(t: float) -> float:
        model.temperature = t
        return -np.log(model.probabilities(means)[np.arange(check.sum()), y[check]] + 1e-12).mean()
    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    p = model.probabilities(means)
    right = p.max(1)[p.argmax(1) == y[check]]
    model.threshold = min(0.5, float(np.quantile(right, rejected_share))) if len(right) else 0.0
    return model


def judge_texts(column: pa.Array, m: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(languages, scores, rejected)`` of whole texts."""
    sums, counts = np.zeros((len(column), len(m.languages))), np.zeros(len(column))
    for first, rows, buckets, text in _subwords(column):
        counts[first:first + rows] += np.bincount(text, minlength=rows)
        for k in range(len(m.languages)):
            sums[first:first + rows, k] += np.bincount(text, m.table[buckets, k], rows)
    p = m.probabilities(sums / np.maximum(counts, 1)[:, None])
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(False)
    score = np.where(letters, p.max(1), 0.0)
    return np.where(letters, np.array(m.languages, object)[p.argmax(1)], UNKNOWN), score, ~letters | (score < m.threshold)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``id_col, lang_pred, score, rejected``.

    A text that is null or has no letter is ``und`` with score 0 and rejected. Any other text gets the likeliest learned language and its calibrated
    probability, and is rejected if that is below the model's threshold. Nothing but the text is looked at.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of buckets times the languages

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, rejected = judge_texts(batch["text"], known.value)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], ["id", "lang_pred", "score", "rejected"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(identify, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)


def keep_recognised(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`identify_languages` rejects; nothing is shuffled, and only the texts go to Python."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def recognised(texts: pa.Array) -> pa.Array:
        return pa.array(~judge_texts(texts, known.value)[2])
    return docs.filter(recognised(text_col))
