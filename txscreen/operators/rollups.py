"""Stored per-minute alert figures, brought up to date from new alerts alone.

Each batch stores one row per minute, alert type and account. That is small
next to the alerts and still tells distinct accounts over any number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.functions.text import minute
from txscreen.operators.screening import SCREEN_BACKFILL_SQL
from txscreen.sources.sinks import write_batch

STORED = ("minute_bucket timestamp, fraud_type string, account_id string, fraud_count long, risk_sum long, risk_n long, max_risk int, "
          "min_risk int, amount_blocked double, batch_id long")


def add_alerts(path: str, alerts: DataFrame, batch_id: int) -> None:
    """Stores the figures of one batch of alerts. A batch that comes again replaces its own figures."""
    figures = alerts.where(F.col("created_at").isNotNull()).groupBy(minute("created_at").alias("minute_bucket"), "fraud_type", "account_id").agg(
        F.count(F.lit(1)).alias("fraud_count"), F.sum("risk_score").alias("risk_sum"), F.count("risk_score").alias("risk_n"),
        F.max("risk_score").alias("max_risk"), F.min("risk_score").alias("min_risk"), F.sum(F.abs("amount")).alias("amount_blocked"))
    write_batch(figures, path, batch_id)


def minute_figures(spark: SparkSession, path: str) -> DataFrame:
    """Figures per minute and alert type, and per minute over all types, where the type is null."""
    stored, sets = spark.read.schema(STORED).parquet(path), [["minute_bucket", "fraud_type"], ["minute_bucket"]]
    return stored.groupingSets([[F.col(c) for c in some] for some in sets], "minute_bucket", "fraud_type").agg(
        F.sum("fraud_count").alias("fraud_count"), F.countDistinct("account_id").alias("unique_accounts"),
        F.try_divide(F.sum("risk_sum"), F.sum("risk_n")).cast("double").alias("avg_risk"), F.max("max_risk").alias("max_risk"),
        F.min("min_risk").alias("min_risk"), F.sum("amount_blocked").alias("amount_blocked"))


def frauds_per_minute(figures: DataFrame) -> DataFrame:
    """The chart of alerts per minute and type, over whole minutes."""
    return figures.where("fraud_type is not null").select(
        F.col("minute_bucket").alias("time"), F.col("fraud_type").alias("metric"), F.col("fraud_count").alias("value")).orderBy("time", "metric")


def risk_timeline(figures: DataFrame) -> DataFrame:
    """The chart of risk per minute, over whole minutes."""
    return figures.where("fraud_type is null").select(F.col("minute_bucket").alias("time"), "avg_risk", "max_risk", "min_risk").orderBy("time")


MAINTAIN_MINUTE_ROLLUPS_SQL = f"""
WITH a AS (SELECT created_at, fraud_type, account_id, risk_score, amount FROM fraud_records
           UNION ALL SELECT created_at, fraud_type, account_id, risk_score, amount FROM ({SCREEN_BACKFILL_SQL}))
SELECT date_trunc('minute', timezone('UTC', created_at)) AS minute_bucket, fraud_type, count(*)::BIGINT AS fraud_count,
       count(DISTINCT account_id)::BIGINT AS unique_accounts, avg(risk_score) AS avg_risk, max(risk_score) AS max_risk, min(risk_score) AS min_risk,
       sum(abs(amount)) AS amount_blocked
FROM a WHERE created_at IS NOT NULL GROUP BY GROUPING SETS ((1, 2), (1))
"""
