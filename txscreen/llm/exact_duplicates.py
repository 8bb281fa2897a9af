"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row for
every distinct text seen so far. A new batch is reduced to its distinct
digests, anti-joined with the index in digest order, and what is new is
appended. The first batch to bring a text owns it; within a batch the row
with the largest id does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm.storage import materialise


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COLUMNS = "digest binary, keep_id long, group_size long"


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text in UTF-8 after lower-casing A-Z only, in binary; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()).cast("binary"), 256))


class DigestIndex:
    """A digest table under ``path``; opening a path that already holds one continues it.

    ``buckets`` must be the same each time. Size it so that one bucket of
    distinct digests (about 50 bytes each) fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} ({COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Appends the texts of (digest, id) that the index lacks; adding a batch again changes nothing."""
        # Written first, since Spark would else join before it groups, and bring all copies of a text to one task.
        groups = materialise(digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
        new = groups.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        (new.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds a batch to the index and tells for each of its rows which row owns the text.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Returns, for each input row, the id, ``keep_id`` and
    ``group_size`` (of the batch that brought the text first), ``kept`` and
    ``text_sha256``. If a batch repeats the largest id with the same text,
    those rows are all kept. A null id never wins over another.
    """
    digests = docs.select(F.col(id_col).cast("long").alias("id"), text_digest(text_col).alias("digest"))
    index.add(digests)
    # The digests are read by path here: without bucketing, a text with very many copies can be split over tasks.
    owners = index.spark.read.schema(COLUMNS).parquet(index.path)
    return digests.join(owners, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
