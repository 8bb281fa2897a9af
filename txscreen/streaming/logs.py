"""Logs that streaming queries write, one partition per micro-batch.

Running a micro-batch again after a failure overwrites its own partition, so no
row is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txscreen.sources.sinks import write_batch


def batch_writer(path: str):
    """``foreachBatch`` function writing each batch into its own partition."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def run_available(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Runs a streaming query over everything available, then stops (resumable from ``checkpoint``)."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Final rows of an update-mode log: for each key, the row of the newest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    agg = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
