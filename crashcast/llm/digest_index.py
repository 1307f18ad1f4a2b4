"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest.  New
documents are reduced to one row per digest, joined against the index by a
sort-merge anti-join that does not shuffle the index, and what is new is
appended.  A digest once indexed keeps its document, so deliver the documents
that should win first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.llm.staging import Staging, other_columns
from crashcast.sources.tables import read_table

#: Parts into which the rows of one text are split, so that no task counts or joins all copies of it.
SALTS = 256
#: A new index has a bucket for so many rows, within these limits.
BUCKET_ROWS, MIN_BUCKETS, MAX_BUCKETS = 500_000, 8, 50_000


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


class DigestIndex:
    """A table ``(digest BINARY, keep_id)`` with one row per distinct text seen so far."""

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Appends the texts of ``digests`` (digest, doc_id) that the index lacks, each with its largest doc_id."""
        new = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        if self.spark.catalog.tableExists(self.table):
            new = new.join(self.rows().hint("merge"), "digest", "left_anti")
        (
            new.repartition(self.buckets, "digest")
            .write.mode("append")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .option("path", self.path)
            .saveAsTable(self.table)
        )


def index_documents(docs: DataFrame, stage: Staging) -> tuple[DataFrame, DigestIndex]:
    """Digests of all documents, and a new index to which they were added, the newer half first.

    Ids are taken to grow with time.  As the newer half is indexed first, the
    index keeps the largest doc_id of every text although it only appends.
    """
    spark = stage.spark
    digests = stage.put("digests", docs.select("doc_id", text_digest().alias("digest")))
    n, middle = digests.agg(F.count("*"), F.percentile_approx("doc_id", 0.5)).first()
    buckets = min(max(n // BUCKET_ROWS, MIN_BUCKETS), MAX_BUCKETS)
    index = DigestIndex(spark, f"digest_index_{uuid.uuid4().hex}", stage.path("index"), buckets)
    newer = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    index.add(digests.where(newer))
    index.add(digests.where(~newer))
    return digests, index


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest doc_id.

    Texts are equal when identical; null counts as empty.  Rows that repeat a
    doc_id with the same text are one document and share its mark; a null
    doc_id loses to any other.  An empty table gives an empty report.  Other
    columns are not read.
    """
    stage = Staging(docs.sparkSession, "exact-dedup")
    digests, index = index_documents(docs, stage)
    salted = digests.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    parts = salted.groupBy("digest", "salt").agg(F.count("*").alias("n"))
    groups = parts.join(index.rows(), "digest").select(
        "digest", "salt", "keep_id", F.sum("n").over(Window.partitionBy("digest")).alias("group_size")
    )
    return salted.join(groups, ["digest", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows that repeat id and text, one."""
    stage = Staging(docs.sparkSession, "exact-dedup")
    _, index = index_documents(docs, stage)
    columns = other_columns(docs)
    own = docs.select(*columns, text_digest().alias("__digest"), F.col("doc_id").alias("__id"))
    keep = index.rows().select(F.col("digest").alias("__digest"), F.col("keep_id").alias("__keep"))
    same = (own["__digest"] == keep["__digest"]) & own["__id"].eqNullSafe(keep["__keep"])
    return own.dropDuplicates(["__digest", "__id"]).join(keep, same, "left_semi").select(*columns)


def run_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among all stored documents."""
    return duplicate_report(read_table(spark, base, "documents"))
