"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffcat.llm.stored import join_groups, new_name, store


class DigestIndex:
    """A table with one row per known text: ``digest, keep_id``.

    The table is bucketed and sorted by ``digest``. New documents are compared with it by a
    sort-merge anti-join that reads the index in place, without shuffling it again,
    and only unknown digests are appended. ``path`` must be shared by all executors; opening the
    same ``name`` and ``path`` again continues the index. A new index gets as many buckets as the session has
    shuffle partitions, unless ``buckets`` says otherwise.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int | None = None, id_type: str = "bigint"):
        self.spark, self.name = spark, name
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id {id_type}) USING parquet CLUSTERED BY (digest) "
                  f"SORTED BY (digest) INTO {buckets or spark.conf.get('spark.sql.shuffle.partitions')} BUCKETS LOCATION '{path}'")
        # An index made earlier keeps its number of buckets, and each delivery adds one file to each.
        self.buckets = int(spark.sql(f"DESCRIBE EXTENDED {name}").filter("col_name = 'Num Buckets'").first()["data_type"])

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_unknown(self, groups: DataFrame) -> None:
        """Add the rows of ``groups`` (``digest, keep_id``) whose digest the index lacks."""
        unknown = groups.hint("merge").join(self.table().hint("merge"), "digest", "left_anti")
        # Stored first: a table can't be appended to while a query reads it.
        unknown = store(unknown.select("digest", "keep_id"), "unknown-digests")
        unknown.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def text_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def find_copies(index: DigestIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents of a delivery are new texts, and which copies of a known one.

    Texts are equal when identical; a null text counts as empty. A text that the index knows
    keeps the document it has there. Of equal new texts the largest id stays. Delivering the same
    documents again gives the same answer, so a stopped run can simply be repeated.

    Returns one row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size`` (documents of this
    delivery with that text), ``kept`` and ``text_sha256``. Rows repeated with their id count as
    separate documents and get equal answers. Rows without an id are never kept while
    their text has a row with one. Other columns are ignored, whatever their names.
    """
    digests = store(docs.select(F.col(id_col).alias("id"),
                                text_digest(F.col(text_col)).alias("digest")),
                    "digests")
    groups = store(digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")),
                   "digest-groups")
    index.append_unknown(groups)
    known = groups.drop("keep_id").hint("merge").join(index.table().hint("merge"), "digest")
    found = join_groups(digests, known, "digest", "group_size", digests.count())
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(index: DigestIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose text another one keeps; all columns stay.

    Rows that repeat an id with its text are reduced to one. Rows with different texts are different documents, whatever their ids, and
    a text that only rows without an id have stays too.
    """
    digest, kept_id, kept_digest = (new_name(docs, name) for name in ("digest", "kept_id", "kept_digest"))
    kept = find_copies(index, docs, id_col, text_col).filter("kept").select(F.col(id_col).alias(kept_id), F.col("text_sha256").alias(kept_digest)).distinct()
    same = (F.col(digest) == F.col(kept_digest)) & F.col(id_col).eqNullSafe(F.col(kept_id))
    return docs.withColumn(digest, text_digest(F.col(text_col))).join(kept, same, "left_semi").dropDuplicates([digest]).select(*docs.columns)
