"""Named corpus jobs: each reads its tables from a folder and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm import exact_duplicates as exact
from txscreen.llm import near_duplicates as near
from txscreen.llm.licences import licence_notices
from txscreen.llm.main_text import main_texts
from txscreen.llm.mixing import mix
from txscreen.llm.sentence_pieces import encode_documents
from txscreen.llm.storage import work_folder
from txscreen.llm.top_k import top_k
from txscreen.llm.toxicity import Chain, toxicity_scores, train_chain
from txscreen.llm.url_filter import judge_urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near.near_duplicates(_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each distinct text, by a digest index that starts empty."""
    index = exact.DigestIndex(spark, work_folder(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return exact.exact_duplicates(_table(spark, data_dir, "documents"), index)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scoring other vectors of every 20th embedding."""
    return top_k(_table(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mix(_table(spark, data_dir, "documents")).select("doc_id", "mix.*")


def judged_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks the URL of every page; pages whose main text is poor or toxic speak against their part of the host."""
    chain = quality_chain(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    pages = toxicity_scores(main_texts(_table(spark, data_dir, "pages")), chain)
    bad = F.when(F.col("n_chars") > 0, F.greatest("toxicity.poor", "toxicity.toxic") >= 0.5)
    return judge_urls(pages.select("page_id", "url", bad.alias("bad")), bad_col="bad")


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probabilities that each document is of poor quality and that it is toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return scored_documents(docs, _table(spark, data_dir, "labels")).select(
        "doc_id", "toxicity.*", (F.col("toxicity.toxic") >= 0.5).alias("rejected"))


def quality_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """A chain from poor quality to toxic language, trained on the labelled documents."""
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return train_chain(docs.select("doc_id", "text").join(labels, "doc_id"), ("poor", "toxic"))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``toxicity``, the probabilities of poor quality and of toxic language, learned from the labelled documents."""
    return toxicity_scores(docs, quality_chain(docs, labels))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licence_notices(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_documents(_table(spark, data_dir, "documents"), piece_model())


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
