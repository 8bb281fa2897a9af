"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``.

    A machine-local folder is used only where the session names none, as in tests on one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="txscreen-llm-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/txscreen-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Writes a frame to a shared folder and reads it back.

    This cuts the lineage with files that outlive any executor, and gives
    the planner the true size of the result.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
