"""Exact copies, near copies and repeated lines, held against plain versions of the same rules."""

import hashlib
import random
import uuid
from itertools import combinations

from riffcat.llm.components import connected_components
from riffcat.llm.exact_dedup import DigestIndex, drop_copies, find_copies
from riffcat.llm.line_dedup import CHARS, drop_repeated_lines, find_repeated_lines
from riffcat.llm.ngram_join import keep_one_per_group, link_documents
from riffcat.session import run_dir


def index(spark, name=None):
    return DigestIndex(spark, name or f"t_{uuid.uuid4().hex}", run_dir(spark, "test-index"), buckets=4)


def test_largest_id_stays_and_nulls_are_empty(spark, make_docs):
    texts = ["a", "b", "a", None, "", "a ", "é" * 50_000]
    got = {r.doc_id: r for r in find_copies(index(spark), make_docs(texts)).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {0: 2, 1: 1, 2: 2, 3: 4, 4: 4, 5: 5, 6: 6}
    assert {i: r.group_size for i, r in got.items()} == {0: 2, 1: 1, 2: 2, 3: 2, 4: 2, 5: 1, 6: 1}
    assert all(r.text_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest() and r.kept == (r.keep_id == i) for i, r in got.items())


def test_known_texts_win_over_later_deliveries(spark, make_docs):
    known = index(spark)
    assert [r.doc_id for r in drop_copies(known, make_docs(["a", "b"])).orderBy("doc_id").collect()] == [0, 1]
    second = make_docs(["b", "c", "c"], first=10)
    for _ in range(2):  # a repeated delivery gives the same answer and adds nothing
        kept = drop_copies(known, second)
        assert [r.doc_id for r in kept.collect()] == [12] and kept.columns == second.columns
        assert known.table().count() == 3


def test_empty_tables(spark, make_docs):
    none = make_docs(["x"]).limit(0)
    assert find_copies(index(spark), none).count() == link_documents(none).count() == find_repeated_lines(none).count() == 0


def plain_groups(texts):
    sets = []
    for t in texts:
        w = [x for x in (t or "").translate({**{k: 32 for k in range(9, 14)}, **{k: k + 32 for k in range(65, 91)}}).split(" ") if x]
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {k: (len(s), find(k)) for k, s in enumerate(sets)}


def test_links_equal_all_pairs(spark, make_docs, words):
    rng, texts = random.Random(4), [None, "", " \t", "One two", "one TWO", "one  two\n", "two one", "a b c d e", "a b c d e f"]
    passage = words(9000, 60)
    for base in range(6):
        text = words(1000 * base, 30 + 40 * base)
        texts += [" ".join(text), " ".join(text)]
        for _ in range(12):  # near copies on both sides of the threshold, some with a passage that all groups share
            changed = [f"n{rng.random()}" if rng.random() < 0.03 else w for w in text]
            texts.append(" ".join(changed + (passage if rng.random() < 0.3 else [])))
    texts.append(" ".join(words(50_000, 20_000)))
    want = plain_groups(texts)
    assert len({g for _, g in want.values()}) < len(texts) - 20
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(make_docs(texts)).collect()} == want
    kept = keep_one_per_group(make_docs(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in want.values()})


def test_missing_and_reused_ids_lose_no_text(spark, words):
    one, two, three, four = (" ".join(words(1000 * k, 40)) for k in range(4))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, four), (8, three), (9, two), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)
    assert got(drop_copies(index(spark), docs)) == sorted([(None, one), (9, two), (8, three), (7, four), (7, None)], key=repr)
    assert got(keep_one_per_group(docs)) == sorted([(None, one), (9, two), (7, three), (7, four), (7, None)], key=repr)
    assert sorted(((r.doc_id, r.component_id) for r in link_documents(docs).collect()), key=repr) == sorted(
        [(None, None), (None, 9), (None, 9), (7, 7), (7, 7), (8, 7), (9, 9), (7, 7)], key=repr)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 130)]
    edges = chain + [(1, k) for k in range(2, 30)] + [(50, 50), (60, 61), (61, 60)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 131)}, **{k: 1 for k in range(1, 30)}, 50: 50, 60: 60, 61: 60}


def test_copies_are_joined_by_the_line_they_are_all_similar_to(spark, make_docs, words):
    # Made up for the test: each copy has another letter changed, so most are too different from each other.
    line = " ".join(words(0, 40))[:14 * CHARS]
    copies = [line[:k] + "#" + line[k + 1:] for k in range(1, len(line), 2)]
    got = {r.doc_id: r.dropped for r in find_repeated_lines(make_docs([*copies, line])).collect()}
    assert got.pop(0) == [] and set(map(tuple, got.values())) == {(0,)}


def test_a_short_line_with_one_letter_changed_is_a_copy(spark, make_docs, words):
    line = " ".join(words(0, 40))[:60]  # made up, like its copy
    docs = make_docs([line, line[:30] + "#" + line[31:], line[:20]])
    assert {r.doc_id: r.dropped for r in find_repeated_lines(docs).collect()} == {0: [], 1: [0], 2: []}


def test_one_line_of_each_near_copy_stays(spark, make_docs, words):
    long_line, other = " ".join(words(0, 40)), " ".join(words(700, 40))
    near = long_line.replace("b1w", "bXw")
    docs = make_docs([f"{long_line}\n\nshort\n{other}", f"{near}\nown line of text\n\nshort", None, "", f"{other} end\n{other}", "日本語の行です\n日本語の行です"])
    got = {r.doc_id: (r.n_lines, r.dropped) for r in find_repeated_lines(docs).collect()}
    assert got == {0: (4, []), 1: (4, [0, 3]), 2: (0, []), 3: (1, []), 4: (2, [0, 1]), 5: (2, [1])}
    texts = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert texts[1] == "own line of text\n" and texts[4] == "" and texts[2] is None and texts[5] == "日本語の行です"
