"""Table access by name under a data folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reads name their columns so that Parquet prunes what a query does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for derived tables and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``; every executor can read
    it, unlike a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work folder."""
    import uuid

    return os.path.join(work_dir(spark), "txscreen", f"{purpose}-{uuid.uuid4().hex[:12]}")
