"""Result sinks: logs by batch and message topics.

Logs are Parquet or JSON folders.  Each batch is its own ``batch_id``
partition and overwrites only that, so a retried batch replaces its own output
and never duplicates it.  Tables with one row per key are in ``keyed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.schemas import ALERT_COLUMNS, CLEAN_COLUMNS, TRANSACTION_COLUMNS

# -- messages ---------------------------------------------------------------


def _json(cols: list[Column]) -> Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Unkeyed JSON messages of alerts (the alert topic's shape)."""
    return alerts.select(F.lit(None).cast("string").alias("key"),
                         _json([F.col(c) for c in ALERT_COLUMNS]).alias("value"))


def transaction_messages(typed: DataFrame) -> DataFrame:
    """JSON messages keyed by account, one per ``record_id``; NaN amounts become null."""
    rows = typed.dropDuplicates(["record_id"])
    cols = [F.when(~F.isnan("amount"), F.col("amount")).alias("amount") if c == "amount" else F.col(c)
            for c in TRANSACTION_COLUMNS]
    return rows.select(F.col("account_id").alias("key"), _json(cols).alias("value"))


def clean_messages(clean: DataFrame) -> DataFrame:
    """Clean rows as JSON messages keyed by account (the clean-transaction topic)."""
    return clean.select(F.col("account_id").alias("key"),
                        _json([F.col(c) for c in CLEAN_COLUMNS]).alias("value"))


def write_messages(messages: DataFrame, target: str, fmt: str = "json", topic: str | None = None,
                   compression: str = "lz4", mode: str = "errorifexists", **options) -> None:
    """Writes ``(key, value)`` messages to a Kafka topic or a folder of JSON lines."""
    if fmt == "kafka":
        w = messages.write.format("kafka").option("topic", topic).options(**options)
        w.option("kafka.bootstrap.servers", target).option("kafka.compression.type", compression).save()
        return
    messages.write.mode(mode).option("compression", compression).json(target)


def read_messages(spark: SparkSession, *paths: str) -> DataFrame:
    """Messages written to folders by ``write_messages``."""
    return spark.read.schema("key string, value string").json(list(paths))


# -- logs by batch ------------------------------------------------------------


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one batch as partition ``batch_id``, replacing only that partition."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").format(fmt).save(path))


def latest_clean_view(log: DataFrame) -> DataFrame:
    """Clean table from a clean-row log: latest row per ``transaction_id``, first ``created_at``."""
    order = F.struct(F.col("created_at"), F.col("record_id"))
    value_cols = [c for c in CLEAN_COLUMNS if c != "transaction_id"]
    agg = log.groupBy("transaction_id").agg(
        F.max_by(F.struct(*value_cols), order).alias("_v"),
        F.min("created_at").alias("created_at"))
    return agg.select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in value_cols], "created_at")
