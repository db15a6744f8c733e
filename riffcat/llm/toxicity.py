"""Toxic sentences by a support vector machine on a gap-weighted string kernel with Nyström landmarks.

Two words are compared by the triples of letters that occur in both in the same order, with or without other letters in
between. An insult with letters or signs put into it therefore stays close to the plain one. A sentence's kernel value for a landmark
is that of its nearest word, and a document is judged by its worst sentences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffcat.llm.spans import SPACE, span_hashes, text_slices, word_spans
from riffcat.llm.stored import store

#: Labelled documents of each class that a model learns from.
DOCUMENTS_PER_CLASS = 3000
#: A landmark stands for the words that are this close to it, before kernel values are sharpened.
NEAR_EQUAL = 0.7
#: Beginnings of words that can be landmarks, by their letters.
STEM_LETTERS = (4, 5, 6, 7, 8)
#: How surprising a landmark's share of toxic documents must be, as the negative logarithm of its chance.
LEAST_SURPRISE = 12.0
#: Words per sentence at most; a longer one is cut.
SENTENCE_WORDS = 32
#: Words compared with the landmarks at once.
WORDS_AT_ONCE = 500
#: Sharpened kernel values under this count as none.
FAINT = 0.05
#: Words, and kernel values of words close to a landmark, that a worker remembers before it starts anew.
WORDS_REMEMBERED, VALUES_REMEMBERED = 3_000_000, 25_000_000
#: Letters compared at once; longer words are compared in overlapping parts of this length.
WORD_LETTERS = 16
#: What each letter of span costs, and the longest span of a triple.
GAP_WEIGHT, LONGEST_SPAN = 0.95, 6
#: Kernel values are raised to this power, so that only close words count.
SHARPNESS = 3
#: Sentences that a document is judged by.
WORST = 3
SYMBOLS = 40  # none, a to z, thirteen for other letters

_CODES = np.zeros(256, np.uint8)
_CODES[ord("a"):ord("z") + 1] = _CODES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CODES[0x80:0xC0] = 27 + (np.arange(0x80, 0xC0) & 0x1F) % 13  # alike for small and capital accented letters
_CODES[0xC4:] = 39
for _digit, _letter in zip("013457", "oieast"):  # digits that stand for letters
    _CODES[ord(_digit)] = ord(_letter) - ord("a") + 1
_ENDS = np.zeros(256, bool)
_ENDS[[*b".!?\n"]] = True


@cache
def _triples(letters: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all triples within the longest span, and their weights."""
    found = [t for t in combinations(range(letters), 3) if t[2] - t[0] < LONGEST_SPAN]
    return np.array(found), GAP_WEIGHT ** np.array([t[2] - t[0] + 1 for t in found], np.float32)


def _features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(triple codes, weights)`` of words of one length; a word's weights have norm 1 once equal triples are added."""
    places, weights = _triples(words.shape[1])
    parts = words[:, places].astype(np.int32)
    codes = (parts[:, :, 0] * SYMBOLS + parts[:, :, 1]) * SYMBOLS + parts[:, :, 2]
    order = np.argsort(codes, 1)
    codes, weights = np.take_along_axis(codes, order, 1), weights[order]
    sums = np.cumsum(weights.ravel(), dtype=np.float64)
    flat = (codes + np.arange(len(codes))[:, None] * SYMBOLS ** 3).ravel()
    last = np.append(np.flatnonzero(np.diff(flat)), len(flat) - 1)
    squares = np.bincount(last // codes.shape[1], np.diff(sums[last], prepend=0) ** 2, len(codes))
    return codes, weights / np.sqrt(squares)[:, None].astype(np.float32)


def _encode(word: str) -> np.ndarray:
    codes = _CODES[np.frombuffer(word.encode(), np.uint8)]
    return codes[codes > 0]


class LandmarkTable:
    """The weight of every landmark at each triple of letters that any of them has; most triples occur in none and take no room."""

    def __init__(self, words: Sequence[str]):
        found = [_features(_encode(word)[None, :WORD_LETTERS]) for word in words]
        used = np.unique(np.concatenate([np.empty(0, np.int32), *(codes[0] for codes, _ in found)]))
        self.row = np.zeros(SYMBOLS ** 3, np.int32)
        self.row[used] = np.arange(1, len(used) + 1)
        self.weights = np.zeros((len(used) + 1, len(words)), np.float32)
        for k, (codes, weights) in enumerate(found):
            np.add.at(self.weights[:, k], self.row[codes[0]], weights[0])

        self.forget()

    def compare(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Kernel values of words with every landmark. Triples that no landmark has are left out before anything is multiplied."""
        rows, out = self.row[codes], np.empty((len(codes), self.weights.shape[1]), np.float32)
        for k in range(0, len(codes), WORDS_AT_ONCE):
            some = rows[k:k + WORDS_AT_ONCE]
            triples = np.zeros((len(some), len(self.weights)), np.float32)
            np.add.at(triples, (np.arange(len(some))[:, None], some), weights[k:k + WORDS_AT_ONCE])
            triples[:, 0] = 0
            out[k:k + len(some)] = triples @ self.weights
        return out

    def forget(self) -> None:
        """Start anew with no words known. Row 0 of ``near`` is for words that are close to no landmark, which most are."""
        self.words, self.place = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.near = np.zeros((1, self.weights.shape[1]), np.float32)

    def places(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each span of ``letters``, the row of ``near`` that has its kernel values. Each word is only compared once in a worker's life, or until too many are known."""
        hashes, one, again = np.unique(span_hashes(letters, starts, ends), return_index=True, return_inverse=True)
        if len(self.words) > WORDS_REMEMBERED or len(self.near) * self.near.shape[1] > VALUES_REMEMBERED:
            self.forget()
        at = np.searchsorted(self.words, hashes)
        is_new = at == len(self.words)
        is_new[~is_new] = self.words[at[~is_new]] != hashes[~is_new]
        new, found = one[is_new], []
        for k in range(0, len(new), 20_000):
            some = new[k:k + 20_000]
            values = _word_kernels(letters, starts[some], ends[some], self)
            values[values < FAINT] = 0
            close = values.any(axis=1)
            found.append(np.where(close, len(self.near) + np.cumsum(close) - 1, 0).astype(np.int32))
            self.near = np.concatenate([self.near, values[close]])
        self.words = np.insert(self.words, at[is_new], hashes[is_new])
        self.place = np.insert(self.place, at[is_new], np.concatenate([np.empty(0, np.int32), *found]))
        return self.place[np.searchsorted(self.words, hashes)][again]


@lru_cache(maxsize=2)
def landmark_table(words: tuple[str, ...]) -> LandmarkTable:
    """Made once in each worker, which gets the words only."""
    return LandmarkTable(words)


def _word_kernels(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: LandmarkTable) -> np.ndarray:
    """Kernel values with every landmark for each span of ``letters``."""
    lengths = ends - starts
    parts = 1 + np.maximum(0, -(-(lengths - WORD_LETTERS) // (WORD_LETTERS // 2)))
    word = np.repeat(np.arange(len(starts)), parts)
    part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = starts[word] + part * (WORD_LETTERS // 2)
    size = np.minimum(ends[word] - begin, WORD_LETTERS)
    out = np.zeros((len(starts), table.weights.shape[1]), np.float32)
    for n in range(3, WORD_LETTERS + 1):
        of_size = np.flatnonzero(size == n)
        for some in np.array_split(of_size, len(of_size) // 4000 + 1):
            if len(some):
                values = table.compare(*_features(letters[begin[some, None] + np.arange(n)])) ** SHARPNESS
                np.maximum.at(out, word[some], values) if parts.max() > 1 else out.__setitem__(word[some], values)
    return out


def _sentences(column: pa.Array, table: LandmarkTable) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, row count, sentence kernels, text numbers)`` of all sentences that have words."""
    for first, rows, data, offsets in text_slices(column):
        starts, ends, text = word_spans(~SPACE[data], offsets)
        if not len(starts):
            continue
        # Letters written apart are taken for one word: a run of at least three words of one letter.
        single = np.concatenate([[False], ends - starts == 1, [False]])
        joined = single[1:-1] & single[:-2] & np.concatenate([[False], text[1:] == text[:-1]])
        long_run = joined & (np.roll(joined, 1) | np.roll(joined, -1))
        long_run |= joined & np.roll(long_run, -1)
        stay = ~long_run
        starts, text = starts[stay], text[stay]
        ends = ends[np.append(np.flatnonzero(stay)[1:], len(stay)) - 1]
        closes = _ENDS[data[ends - 1]] | np.append(text[1:] != text[:-1], True)
        begins = np.concatenate([[True], closes[:-1]])
        since = np.arange(len(starts)) - np.maximum.accumulate(np.where(begins, np.arange(len(starts)), 0))
        sentence = np.cumsum(begins | (since % SENTENCE_WORDS == 0)) - 1
        # Signs inside a word are dropped, so they don't separate its letters.
        codes = _CODES[data]
        kept = np.concatenate([[0], np.cumsum(codes > 0)])
        letters = codes[codes > 0]
        starts, ends = kept[starts], kept[ends]
        places = table.places(letters, starts, ends)
        heads = np.flatnonzero(np.diff(sentence, prepend=-1))
        closest = np.zeros((len(heads), table.near.shape[1]), np.float32)
        some = np.flatnonzero(places)  # the words that are close to a landmark
        owner = np.searchsorted(heads, some, "right") - 1
        for k in range(0, len(some), 20_000):
            np.maximum.at(closest, owner[k:k + 20_000], table.near[places[some[k:k + 20_000]]])
        yield first, rows, closest, text[heads]


def _kernels_of(words: list[str], table: LandmarkTable) -> np.ndarray:
    found = [table.compare(*_features(_encode(word)[None, :WORD_LETTERS]))[0] for word in words]
    return np.array(found, np.float64).reshape(len(words), table.weights.shape[1]) ** SHARPNESS


@dataclass
class ToxicityModel:
    """Landmark words with their weights in the decision value, and the scale that turns it into a probability."""

    landmarks: tuple[str, ...]
    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def decision(self, kernels: np.ndarray) -> np.ndarray:
        return kernels @ self.weights + self.bias

    def worst_decisions(self, column: pa.Array) -> np.ndarray:
        """The decision values of each text's worst sentences, worst first. A shorter text's last one is repeated."""
        worst = np.full((len(column), WORST), np.nan)
        for first, _, kernels, text in _sentences(column, landmark_table(self.landmarks)):
            value = self.decision(kernels)
            order = np.lexsort((-value, text))
            heads = np.flatnonzero(np.diff(text[order], prepend=-1))
            rank = np.arange(len(order)) - np.repeat(heads, np.diff(heads, append=len(order)))
            top = order[rank < WORST]
            worst[first + text[top], rank[rank < WORST]] = value[top]
        worst[np.isnan(worst[:, 0]), 0] = self.bias
        for k in range(1, WORST):
            worst[:, k] = np.where(np.isnan(worst[:, k]), worst[:, k - 1], worst[:, k])
        return worst

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(worst @ self.scale[:-1] + self.scale[-1], -30, 30)))


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Linear SVM with squared hinge loss and equal weight for both classes, by Newton steps."""
    x1 = np.column_stack([x, np.ones(len(x))])
    weight = cost / np.maximum(1, np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    w, ridge = np.zeros(x1.shape[1]), np.diag([1.0] * x.shape[1] + [1e-6])
    for _ in range(steps):
        inside = y * (x1 @ w) < 1
        a = x1[inside]
        new = np.linalg.solve(ridge + (a.T * weight[inside]) @ a, (a.T * weight[inside]) @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = 0.5 * (w + new)
    return w[:-1], float(w[-1])


def _logistic(decisions: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slopes and shift of Platt's scaling, by Newton steps on smoothed labels."""
    positive, negative = (y > 0).sum(), (y <= 0).sum()
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x, w = np.column_stack([decisions, np.ones(len(y))]), np.zeros(decisions.shape[1] + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += 0.5 * np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-2 * np.eye(len(w)), x.T @ (target - p) - 1e-2 * w)
    return w


def draw_labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, seed: int = 7, lang_col: str = "lang") -> DataFrame:
    """``text, lang, label`` of about ``DOCUMENTS_PER_CLASS`` documents of each class, whatever the size of the tables."""
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1) and id is not null")
    counts = dict(rows.groupBy("label").count().collect())  # two rows
    chance = F.when(F.col("label") == 1, min(1.0, DOCUMENTS_PER_CLASS / counts.get(1, 1))).otherwise(
        min(1.0, DOCUMENTS_PER_CLASS / counts.get(0, 1)))
    drawn = rows.filter(F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / float(1 << 53) < chance)
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(lang_col).alias("lang"))
            .join(F.broadcast(drawn.select("id", "label")), "id").select("text", "lang", "label"))  # the draw is bounded


def _longer_than(n: int) -> Callable[[Column], Column]:
    return lambda word: F.length(word) > n


def _first(n: int) -> Callable[[Column], Column]:
    return lambda word: F.substring(word, 1, n)


def choose_landmarks(sample: DataFrame) -> tuple[str, ...]:
    """The words and beginnings of words that tell toxic documents from others of their language, by how much more often they occur there.

    A difference that chance would explain doesn't count, however rare or common the word is. Near copies would make all of their words look telling, so of
    texts whose least hash of three words in a row is the same one counts. Languages with few toxic documents may not tell by
    themselves, so what a word's texts in all languages say together counts too. Where many endings of a stem tell, the stem tells more than
    each of them and stands for all. So does any landmark for words that are nearly equal to it; each telling word of each language has one that stands for it.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})\p{L}{3,}(?!\p{L})"), 0))
    sample, words = store(sample.select("lang", "label", words.alias("words")), "sample-words"), F.col("words")
    passages = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))), lambda k: F.xxhash64(F.slice(words, k, F.lit(3))))
    sample = sample.withColumn("passage", F.array_min(passages)).dropDuplicates(["passage"])
    shares = sample.groupBy(F.col("lang").alias("of")).agg(F.avg("label").alias("share")).filter("share > 0 and share < 1")
    stems = F.flatten(F.array(*[F.transform(F.filter(words, _longer_than(n)), _first(n)) for n in STEM_LETTERS]))
    counts = sample.select("lang", "label", F.explode(F.array_distinct(F.concat(words, stems))).alias("word")).groupBy("lang", "word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    counts = counts.join(F.broadcast(shares), F.col("lang").eqNullSafe(F.col("of")))  # one row per language

    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    # Chernoff's bounds on the chance that so many of a word's texts are toxic, if toxic texts had it no more often than others.
    toxic, clean, usual = F.col("toxic"), F.col("n") - F.col("toxic"), F.col("n") * F.col("share")
    one = F.when(toxic > usual, surprise(toxic, usual) + surprise(clean, F.col("n") - usual)).otherwise(0.0)
    words = counts.groupBy("word").agg(F.max(one).alias("one"), F.sum("toxic").alias("toxic"), F.sum(usual).alias("usual"))
    together = F.when(toxic > F.col("usual"), surprise(toxic, F.col("usual")) - toxic + F.col("usual")).otherwise(0.0)
    telling = words.select("word", F.greatest("one", together).alias("telling")).filter(F.col("telling") > LEAST_SURPRISE)
    words = [w for w, _ in telling.orderBy(F.desc("telling"), F.desc(F.length("word")), "word").collect() if len(_encode(w)) >= 3]  # as many as a bounded sample can tell apart
    near = _kernels_of(words, LandmarkTable(words)) >= NEAR_EQUAL ** SHARPNESS
    chosen: list[int] = []
    for k, word in enumerate(words):
        if not near[k, chosen].any() and not any(word.startswith(words[c]) or words[c].startswith(word) for c in chosen):
            chosen.append(k)
    return tuple(words[k] for k in chosen)


def train_toxicity_model(sample: DataFrame, cost: float = 3000.0) -> ToxicityModel | None:
    """Learn from ``text, label`` rows, where label 1 says that some sentence of the text is toxic. A column ``lang`` may name the language.

    Which sentence that is isn't known, so the machine learns from the sentence of each text that is nearest to the words that tell the
    classes apart, and another one of each clean text. The Nyström map turns landmark kernels into vectors in which a linear machine is
    a kernel machine. Then the decision values of each text's worst sentences are scaled to the probability of its label.
    Without texts of both classes there is nothing to learn, and the result is ``None``.
    """
    sample = store(sample if "lang" in sample.columns else sample.withColumn("lang", F.lit(None).cast("string")), "labelled-sample")
    landmarks = choose_landmarks(sample)
    if not landmarks:
        return None

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, kernels, text in _sentences(batch["text"], landmark_table(landmarks)):
                worst = np.lexsort((kernels.max(1), text))
                worst = worst[np.append(text[worst][1:] != text[worst][:-1], True)]
                other = np.unique(text, return_index=True)[1]
                for chosen in (worst, other):
                    labels = batch["label"].slice(first, rows).take(pa.array(text[chosen]))
                    yield pa.RecordBatch.from_arrays([labels, pa.array([*kernels[chosen]], pa.list_(pa.float32())), pa.array([chosen is worst] * len(chosen))],
                                                     ["label", "kernels", "worst"])
    found = sample.mapInArrow(represent, "label int, kernels array<float>, worst boolean").toPandas()  # two short rows per drawn text
    if found.empty:
        return None
    found = found[found["worst"] | (found["label"] == 0)]
    k, y = np.stack(found["kernels"]).astype(np.float64), np.where(found["label"] == 1, 1.0, -1.0)
    order = np.lexsort([*k.T, y])  # rows may come in any order
    k, y = k[order], y[order]
    table = landmark_table(landmarks)
    gram = _kernels_of(landmarks, table)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    w, bias = _support_vectors(k @ root, y, cost)
    # Insults that the machine is sure of are shown to it once more with a letter put into them.
    sure = [word for word, kernels in zip(landmarks, gram) if kernels @ root @ w + bias > 0.25]
    altered = _kernels_of([word[:at] + letter + word[at:] for word in sure for at in range(1, len(word)) for letter in "xq"], table)
    w, bias = _support_vectors(np.concatenate([k, altered]) @ root, np.concatenate([y, np.ones(len(altered))]), cost)
    model = ToxicityModel(landmarks, root @ w, bias, np.zeros(WORST + 1))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([*model.worst_decisions(batch["text"])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["label"], values], ["label", "worst"])
    judged = sample.mapInArrow(judge, "label int, worst array<double>").toPandas()
    model.scale = _logistic(np.stack(judged["worst"]), np.where(judged["label"] == 1, 1.0, -1.0))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, predicted`` for every whole text: the probability that it is toxic, and 1 from 0.5 up.

    Null texts and texts without words get the score of a sentence without known words. Without a model every score is 0.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = known.value
        for batch in batches:
            p = m.probability(m.worst_decisions(batch["text"])) if m else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def keep_harmless(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`score_toxicity` predicts to be toxic; nothing is shuffled, and only the texts go to Python."""
    if model is None:
        return docs
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def harmless(texts: pa.Array) -> pa.Array:
        m = known.value
        return pa.array(m.probability(m.worst_decisions(texts)) < 0.5)
    return docs.filter(harmless(text_col))
