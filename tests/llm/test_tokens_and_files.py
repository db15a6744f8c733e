"""Tokenizing, packing, sharding, archives and vector search: exact round trips and plain versions."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riffcat.llm import byte_bpe
from riffcat.llm.byte_bpe import SPLIT_PATTERN, decode_documents, encode_documents, read_ranks
from riffcat.llm.jobs import archived_pages
from riffcat.llm.packing import binary_pieces, pack_documents
from riffcat.llm.sharding import assign_shards, write_shards
from riffcat.llm.vector_search import best_rows, nearest_neighbours, search_block
from riffcat.llm.warc import compress_records, make_record, parse_record, read_archives, split_frames, write_archives
from riffcat.llm.word_tokens import documents_as_ids
from riffcat.session import run_dir

# Made-up texts with odd white space, scripts and signs.
TEXTS = [None, "", " ", "Hello,  world's\n\n end ", "a\x00b\x1fc d  e", "ÉCOLE naïve ½ ١٢", "😀😀 word", "<|endoftext|> x", "é ́ ", "word " * 30_000, "x" * 5_000]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark, make_docs):
    import tiktoken
    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(f.read()), special_tokens={})
    got = {r.doc_id: r for r in decode_documents(encode_documents(make_docs(TEXTS), path), path).collect()}
    for k, text in enumerate(TEXTS):
        assert got[k].ids == plain.encode_ordinary(text or "")
        assert bytes(got[k].decoded) == (text or "").encode()
    assert encode_documents(make_docs(["x"]).limit(0), path).count() == 0


def test_words_are_put_in_place_run_by_run(monkeypatch):
    monkeypatch.setattr(byte_bpe, "WORDS_PLACED", 3)
    size, table = np.array([1, 2, 3]), np.arange(6, dtype=np.int32)
    ids, ends = byte_bpe._put_in_place(np.array([2, 0, 1, 1, 2, 0, 0]), size, np.array([0, 1, 3]), table)
    assert ids.tolist() == [3, 4, 5, 0, 1, 2, 1, 2, 3, 4, 5, 0, 0] and ends.tolist() == [0, 3, 4, 6, 8, 11, 12, 13]


def test_a_block_of_texts_is_held_once():
    letters = "bcdfghjklmnpqrst"
    words = ["".join(letters[k >> s & 15] for s in (0, 4, 8, 12, 16)) for k in range(100_000)]
    batch = pa.RecordBatch.from_pydict({"doc": [1], "text": [" ".join(words)]})
    tracemalloc.start()
    try:
        blocks = byte_bpe._blocks(iter([batch]))
        block = next(blocks)
        assert len(block[4]) == 100_000 and tracemalloc.get_traced_memory()[0] < 10_000_000
    finally:
        tracemalloc.stop()


def test_many_texts_are_tokenized_in_little_memory():
    with open(tokenizer("word_bpe_49k.json"), "rb") as f:
        vocabulary = f.read()
    batch = pa.RecordBatch.from_pydict({"doc": list(range(800)), "text": ["a b c d e " * 1000] * 800})
    list(documents_as_ids(iter([batch.slice(0, 1)]), vocabulary, 1))
    tracemalloc.start()
    try:
        assert sum(len(ids) for _, ids, _ in documents_as_ids(iter([batch]), vocabulary, 1)) == 800 * 5001
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


def test_pieces_are_powers_of_two_and_hold_every_token_once(spark, make_docs):
    from tokenizers import Tokenizer
    path = tokenizer("word_bpe_49k.json")
    plain, rows = Tokenizer.from_file(path), pack_documents(make_docs(TEXTS), path, 1, longest=64).collect()
    for k, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.doc_tokens == len(ids) and r.offset == 0 for r in pieces)
    assert all(r.length <= 64 and r.length & r.length - 1 == 0 for r in rows)
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    assert binary_pieces(13, 4) == [(0, 4), (4, 4), (8, 4), (12, 1)] and binary_pieces(0, 4) == []


def test_shards_are_even_gapless_and_keep_copies_together(spark, make_docs):
    rng = random.Random(5)
    texts = ["copy"] * 700 + ["x" * rng.randint(0, 60) + str(k) for k in range(1300)] + [None, "long" * 500]
    docs = make_docs(texts)
    rows = assign_shards(docs, 8).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 2 * 2001
    for s in range(8):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    copies = {r.shard for r in rows if r.doc_id < 700}
    assert len(copies) <= 3  # a hot text is cut only at shard borders
    out = run_dir(spark, "test-shards")
    write_shards(docs, assign_shards(docs, 8), out)
    assert spark.read.parquet(out).count() == len(texts)
    assert assign_shards(docs.limit(0), 8).count() == 0


def test_archives_give_every_page_back(spark):
    pages = [(k, f"http://x/{k} é\r\n" if k % 2 else None, h) for k, h in enumerate(["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "é" * 70_000, "\r\n\r\n"])]
    folder = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2024-01-01T00:00:00Z", "page_id", "url", "html", archive_bytes=50_000)
    got = {int(r.record_id.split(":")[-1]): r for r in read_archives(spark, folder).collect()}
    assert len(got) == len(pages) and all(r.problem is None for r in got.values())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {0: "urn:page:2", 3: "urn:page:4"}
    for k, _, html in pages:
        assert got[k].payload_bytes == len((html or "").encode()) and got[k].payload_digest == got[k].payload_digest.upper()
        if got[k].record_type == "response":
            assert bytes(got[k].payload) == (html or "").encode()


def test_payloads_are_dealt_once_into_as_many_archives_as_they_fill(spark):
    # Pages made up for the test; every tenth payload comes twice.
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "concat('page ', id - if(id % 10 = 1, 1, 0)) AS html")
    folder, joined = run_dir(spark, "test-few-archives"), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        written = write_archives(pages, folder, "2024-01-01T00:00:00Z", "page_id", "url", "html", archive_bytes=1000).collect()
    finally:
        spark.conf.set(joined, before)
    assert len(written) == 3 and sum(r.records for r in written) == 300
    assert read_archives(spark, folder).filter("record_type = 'revisit'").count() == 30


def archived(spark, rows):
    """What the job reads back from made-up pages."""
    folder = run_dir(spark, "test-pages")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to, r.problem) for r in archived_pages(spark, folder).collect()), key=repr)


def test_odd_pages_lose_no_record(spark):
    assert archived(spark, []) == []
    rows = [(1, None, "aa"), (1, None, "aa"), (2, None, "b"), (2, None, "ccc"), (3, None, "b"), (None, None, "dddd"), (None, None, "ccc")]
    assert archived(spark, rows) == sorted([(1, 2, "response", None, None)] * 2 + [(2, 1, "revisit", 3, None), (2, 3, "response", None, None), (3, 1, "response", None, None),
                                                                                  (None, 4, "response", None, None), (None, 3, "revisit", 2, None)], key=repr)


def test_damaged_records_are_reported():
    record = make_record("urn:page:1", "http://x", b"payload", None, "2024-01-01T00:00:00Z")
    archive = b"".join(compress_records(iter([record] * 3)))
    assert [r for r, _ in split_frames(archive)] == [record] * 3
    assert [bool(p) for _, p in split_frames(archive[:-5])] == [False, False, True]
    assert parse_record(record)["problem"] is None
    assert "Content-Length" in parse_record(record.replace(b"payload", b"pay"))["problem"]
    assert "digest" in parse_record(record.replace(b"payload", b"PAYLOAD"))["problem"]
    assert "missing" in parse_record(record.replace(b"WARC-Date", b"X-Date"))["problem"]


@pytest.mark.parametrize("copies", [0, 400])
def test_neighbours_equal_an_exhaustive_search(spark, copies):
    rng = np.random.default_rng(6)
    vectors = [*rng.normal(size=(1500, 48)), *[np.ones(48)] * copies]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [float("inf")] + [0.0] * 47, [None] + [1.0] * 47]
    table = spark.createDataFrame(rows + [(20 * (k + 200), v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    v, hits = np.array(vectors), 0
    assert sorted(got) == list(range(0, len(v), 20))
    for q in got:
        score = np.round(v @ v[q], 9)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(v)), -score))[:10]) & set(got[q]))
    assert hits >= 0.99 * 10 * len(got)


def test_repeated_rows_have_each_neighbour_once(spark):
    rng = np.random.default_rng(8)
    rows = [(k, [float(x) for x in rng.normal(size=16)]) for k in range(60)]
    table = spark.createDataFrame([*rows, *rows, rows[0], (3, [0.0] * 16), (None, rows[5][1])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, 20, error_width=100.0).orderBy("query_id", "rank").collect()
    v = np.array([r[1] for r in rows])
    for q in (0, 20, 40):
        score = v @ v[q]
        score[q] = -np.inf
        assert [r.vec_id for r in got if r.query_id == q] == np.argsort(-score)[:20].tolist()


def test_only_the_best_candidates_are_sorted():
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 24))
    vectors[100:130] = vectors[0] * 3  # equal vectors, which all tie for the last places
    ids, rows = rng.permutation(3000), np.arange(1, 3000)
    kept = best_rows(vectors, rows, vectors[0], 20, 1e-9)
    assert sorted(kept) == list(range(100, 130))
    assert best_rows(vectors, rows[:5], vectors[0], 20, 1e-9).tolist() == [1, 2, 3, 4, 5]
    found = search_block(ids, vectors, ids[:1], vectors[:1], 20, 100.0)
    assert found["vec_id"].tolist() == sorted(ids[100:130])[:20]


def test_single_precision_vectors_are_shuffled_as_they_are(spark):
    rng = np.random.default_rng(10)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(rng.normal(size=(90, 16)).astype(np.float32))]
    found = [nearest_neighbours(spark.createDataFrame([*rows, rows[20], (91, None), (None, rows[0][1])], f"vec_id long, embedding array<{kind}>"), F.col("vec_id") % 20 == 0, 20)
             for kind in ("float", "double")]
    assert sorted(found[0].collect()) == sorted(found[1].collect()) and found[0].count() == 100
    plan = found[0]._jdf.queryExecution().executedPlan().toString()
    assert "vector:array<float>" in plan and "vector:array<double>" not in plan
