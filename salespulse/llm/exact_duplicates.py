"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, that keeps one
row per text ever taken in: its digest and the document that stays. New
documents are reduced to their digests, sort-merge anti-joined with the index
and only the texts it lacks are appended. All steps are DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm.staging import staged, with_group_totals
from salespulse.session import run_dir


def text_digest(text="text"):
    """SHA-256 of the whole text as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


class DigestIndex:
    """One row per known text: `digest` and `keep_id`, the document that stays.

    The table lives under `path`; opening a path that already holds an index
    continues it (pass the same `buckets`). By default it has as many buckets
    as the session has shuffle partitions, so grouped digests are appended and
    joined without another shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame) -> DataFrame:
        """Take in `documents` (doc_id, text) and say which rows stay.

        Of equal texts the row with the largest doc_id stays (of repeated rows
        of that id, one); a text the index already knew keeps its earlier
        document, so all its new rows go. Returns one row per input row:
        doc_id, digest, keep_id, group_size (rows of this call with that text)
        and kept. Adding the same documents again gives the same answer, so a
        stopped run can be repeated. An empty table gives no rows.
        """
        digests = staged(
            documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"))
            .withColumn("row_id", F.monotonically_increasing_id()),
            "text_digests",
        )
        row = F.struct("doc_id", "row_id")
        # Stored before the join: the optimiser would otherwise join first, with all rows of a common text in one task.
        texts = staged(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id")), "new_texts")
        fresh = texts.join(self.rows().hint("merge"), "digest", "left_anti")
        fresh.select("digest", "keep_id").write.insertInto(self.table)

        grouped = with_group_totals(
            digests, ["digest"],
            {"last_row": F.max(row), "n_rows": F.count(F.lit(1))},
            {"last_row": F.max("last_row"), "group_size": F.sum("n_rows")},
            extend=lambda texts: texts.join(self.rows(), "digest"),
        )
        # A text known before has another keep_id than its newest row, and none of its rows stay.
        stays = (F.col("row_id") == F.col("last_row.row_id")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return grouped.select("doc_id", "digest", "keep_id", "group_size", stays.alias("kept"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh folder of the shared storage."""
    return DigestIndex(spark, run_dir(spark, "digest_index"))


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents whose text is new, one row per text, with all their columns."""
    decisions = staged(index.add(documents), "exact_duplicates")
    keyed = documents.withColumn("text_digest_", text_digest())
    on = F.col("text_digest_").eqNullSafe(F.col("gone_digest")) & F.col("doc_id").eqNullSafe(F.col("gone_id"))
    pairs = decisions.groupBy(F.col("digest").alias("gone_digest"), F.col("doc_id").alias("gone_id")).agg(
        F.count(F.lit(1)).alias("n"), F.max("kept").alias("stays"))
    single = keyed.join(pairs.where("not stays or n > 1"), on, "left_anti")
    repeated = keyed.join(pairs.where("stays and n > 1"), on, "left_semi").dropDuplicates(["text_digest_", "doc_id"])
    return single.unionByName(repeated).select(*documents.columns)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts: doc_id, keep_id, group_size, kept, text_sha256."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    result = new_index(spark).add(documents)
    return result.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
