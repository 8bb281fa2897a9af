"""The corpus pipeline: from raw documents to piece ids, in five stages.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm import jobs
from txscreen.llm.exact_duplicates import DigestIndex, exact_duplicates
from txscreen.llm.mixing import mix, repeated
from txscreen.llm.near_duplicates import near_duplicates
from txscreen.llm.sentence_pieces import encode_documents
from txscreen.llm.storage import materialise, work_folder


ROW = "_row"


def _one_of_each(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``judge`` keeps, told apart by a key of their own, since ids may repeat or be null.

    Its upper bits come from what a row holds, so that reruns keep the same
    documents, and its lower 24 from where the row lies, so that repeated rows differ.
    """
    if not docs.inputFiles():
        docs = materialise(docs)
    content, place, low = F.xxhash64(*docs.columns), F.xxhash64("_metadata.file_path", "_metadata.row_index"), (1 << 24) - 1
    docs = docs.withColumn(ROW, content.bitwiseAND(F.lit(~low)).bitwiseOR(place.bitwiseAND(F.lit(low))))
    return docs.join(judge(docs).where("not kept").select(ROW), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are toxic with a probability of a half or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return jobs.scored_documents(docs, labels).where("toxicity.toxic < 0.5").drop("toxicity")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    index = DigestIndex(spark, work_folder(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _one_of_each(docs, lambda rows: exact_duplicates(rows, index, id_col=ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return _one_of_each(docs, lambda rows: near_duplicates(rows, id_col=ROW))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source gives its share of words."""
    return repeated(mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns each document into SentencePiece ids."""
    return encode_documents(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of a folder; each result is written and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    import sys

    session = SparkSession.builder.getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
