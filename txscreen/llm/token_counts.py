"""Token totals kept current by signed changes.

A batch of inserts, deletes and revised counts is reduced to signed sums per
source, language and tokenizer version, and written as one small delta. Totals
are the sum of all deltas. A batch is known by its name: however often it is
committed, it counts once.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "version")
DELTA = "source string, lang string, version string, documents long, tokens long"
#: How words, numbers, symbols and white space are set apart before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def with_token_count(docs: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """Adds ``tokens``, the length of the text in a byte-pair vocabulary, and ``version``, the vocabulary's name.

    ``ranks_file`` has a base64 token and its rank per line. Null counts as
    empty. Columns of these names in the input are replaced.
    """
    docs = docs.drop("tokens", "version")
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    name = os.path.basename(ranks_file).rsplit(".", 1)[0]

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn("tokens", count(text_col)).withColumn("version", F.lit(name))


def inserted(counted: DataFrame) -> DataFrame:
    """Changes for new documents of (source, lang, version, tokens)."""
    return counted.select(*KEYS, F.lit(1).alias("documents"), F.coalesce("tokens", F.lit(0)).alias("tokens"))


def deleted(counted: DataFrame) -> DataFrame:
    """Changes for documents that go, with the counts they had."""
    return inserted(counted).withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose text, source, language or tokenizer changed."""
    return deleted(before).union(inserted(after))


class TokenTotals:
    """Token totals under ``path``; any number of sessions may commit to it.

    Each commit adds one file, which appears whole or not at all. If a batch is
    committed twice, also at the same time, readers take one of its files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _deltas(self) -> DataFrame:
        return self.spark.read.schema(f"{DELTA}, batch string, attempt string").parquet(self.path)

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Adds the signed changes of a named batch. An empty batch leaves the totals as they are."""
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        (sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
         .coalesce(1).write.mode("append").parquet(self.path))

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` for each source, language and version that still has documents."""
        deltas = self._deltas()
        counted = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return (deltas.join(counted, ["batch", "attempt"], "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))
