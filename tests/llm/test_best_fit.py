"""Best-fit packing: bounds against an exhaustive search, and sequences that hold every token once."""

import os
import random

import numpy as np
import pytest

from riffcat.llm.best_fit import best_fit_decreasing, fill_sequences, least_sequences, plan_sequences, sequence_bounds, whole_documents


def fewest(lengths, capacity, bins=()):
    """The least number of bins, by trying every way."""
    if not lengths:
        return len(bins)
    first, rest = lengths[0], lengths[1:]
    ways = [fewest(rest, capacity, bins[:k] + (b - first,) + bins[k + 1:]) for k, b in enumerate(bins) if b >= first and b not in bins[:k]]
    return min([*ways, fewest(rest, capacity, (*bins, capacity - first))])


def test_bounds_lie_below_the_best_packing():
    rng, reached = random.Random(2), 0
    for _ in range(150):
        capacity = rng.randint(4, 30)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 7))])
        least, best = least_sequences(lengths, capacity), fewest(tuple(lengths.tolist()), capacity)
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        assert least <= best <= len(room) and (room >= 0).all()
        for k in range(len(room)):
            own = np.flatnonzero(sequence == k)
            own = own[np.argsort(offset[own])]
            assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist() and room[k] == capacity - lengths[own].sum()
        reached += least == best
    assert reached > 140


def test_partitions_exchange_documents(spark):
    # 100 pairs that fill a sequence only together; dealt at random, most partitions hold too many of one half.
    rows = [(k, 0, 30 if k % 2 else 70) for k in range(200)] + [(k, 0, 100) for k in range(200, 220)] + [(7, 0, 1)] * 3
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    plan = plan_sequences(pieces, capacity=100, per_partition=150)
    assert plan.count() == len(rows)
    used, least = sequence_bounds(plan, 100)
    assert least == 121 and used <= 122
    taken = {}
    for r in plan.collect():
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in taken.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 100


TEXTS = [None, "", " ", "Hello,  world's\n\n end. ", "a\x00b\x1fc d e", "ÉCOLE naïve ½ ١٢", "😀😀 word", "<|endoftext|> x", "word " * 3_000, "x" * 500]  # made up for the test


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_sequences_hold_whole_documents(spark, make_docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = whole_documents(make_docs(texts or ["x"]).limit(len(texts)), path, 0, capacity=64)
    plan = plan_sequences(pieces.drop("ids"), capacity=64)
    filled = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in fill_sequences(pieces, plan, 9, capacity=64).collect()}
    got = {}
    for r in plan.orderBy("doc_id", "piece").collect():
        assert r.start == 64 * r.piece == len(got.get(r.doc_id, []))
        got.setdefault(r.doc_id, []).extend(filled[r.sequence_id][r.offset:r.offset + r.length].tolist())
    assert got == {k: plain.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(texts)}
    assert all(len(ids) == 64 for ids in filled.values())
