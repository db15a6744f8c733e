"""The jobs of this package over whole tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffcat.llm.alignment import align_documents
from riffcat.llm.best_fit import plan_sequences, whole_documents
from riffcat.llm.byte_bpe import decode_documents, encode_documents
from riffcat.llm.exact_dedup import DigestIndex, find_copies
from riffcat.llm.language_id import identify_languages, train_language_model
from riffcat.llm.line_dedup import find_repeated_lines
from riffcat.llm.manifest import build_manifest, digest, fold, prove_rows, row_digest
from riffcat.llm.ngram_join import link_documents
from riffcat.llm.packing import cut_documents, number_sequences
from riffcat.llm.sharding import assign_shards
from riffcat.llm.stored import store
from riffcat.llm.toxicity import draw_labelled, score_toxicity, train_toxicity_model
from riffcat.llm.vector_search import nearest_neighbours
from riffcat.llm.warc import read_archives, write_archives
from riffcat.session import run_dir
from riffcat.sources.tables import read_table

#: Ends a document in the word vocabulary: in sequences of power-of-two lengths, and in shared sequences.
END_ID, SHARED_END_ID = 1, 0


def _fold(id_col: str, folds: int) -> Column:
    """The part of a fixed split of documents that a row belongs to."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_digest_index(spark: SparkSession) -> DigestIndex:
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", run_dir(spark, "digest-index"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of the learning."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(_fold("doc_id", 5) != 0)
    model = train_toxicity_model(draw_labelled(docs, labels, "doc_id", "text", "toxic"))
    return score_toxicity(docs, model).select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one keeps its text; all documents are one delivery to a new digest index."""
    return find_copies(new_digest_index(spark), read_table(spark, tables_dir, "documents"))


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.filter(_fold("doc_id", 4) != 2))
    return identify_languages(docs, model).select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents as training sequences of at most 2048 tokens, with checksums in place of the ids."""
    pieces = cut_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return number_sequences(store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "piece-checksums"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report what each record says."""
    folder = run_dir(spark, "page-archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder, "2024-01-01T00:00:00Z", "page_id", "url", "html")
    records = read_archives(spark, folder, with_payload=False)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 5-word shingles."""
    return link_documents(read_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the lines that a similar earlier line stands for."""
    return find_repeated_lines(read_table(spark, tables_dir, "documents"))


def shared_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole documents packed into as few training sequences of 2048 tokens as possible, with checksums in place of the ids."""
    pieces = whole_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), SHARED_END_ID)
    return plan_sequences(store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "piece-checksums"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against a manifest of all; of every third one a copy with its capitals lost is presented."""
    docs = read_table(spark, tables_dir, "documents")
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.when(_fold("doc_id", 3) == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    presented = docs.withColumn("presented", row_digest(*map(F.col, values[:-1]), changed))
    manifest = build_manifest(presented, "doc_id", "lang", values, keep=["presented"])
    proven = prove_rows(manifest, "doc_id").withColumn("folded_root", fold(F.col("presented"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), digest(F.array_join("path.others", "")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.lit(manifest.root)).alias("verified"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut every document, and how usual their common boundaries are."""
    return align_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
