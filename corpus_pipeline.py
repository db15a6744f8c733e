"""From raw documents to packed training sequences.

Documents in no recognised language and toxic documents are dropped, then exact copies and near copies; what stays is tokenized and
packed. Each stage is written as Parquet and read back for the next one, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riffcat.llm import jobs
from riffcat.llm.exact_dedup import drop_copies
from riffcat.llm.language_id import keep_recognised, train_language_model
from riffcat.llm.ngram_join import keep_one_per_group
from riffcat.llm.packing import pack_documents
from riffcat.llm.stored import store
from riffcat.llm.toxicity import draw_labelled, keep_harmless, train_toxicity_model
from riffcat.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those whose language can't be told; the languages are learned from the documents that state theirs."""
    return keep_recognised(docs, train_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic, learning from those that ``labels`` covers."""
    labels = read_table(spark, tables_dir, "labels")
    return keep_harmless(docs, train_toxicity_model(draw_labelled(docs, labels, "doc_id", "text", "toxic")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(jobs.new_digest_index(spark), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that is linked by common 5-word shingles."""
    return keep_one_per_group(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into training sequences of at most 2048 tokens."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
