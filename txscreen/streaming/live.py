"""Live reports: streaming aggregations kept current as result rows arrive.

Each report is a stateful streaming aggregate in update mode whose changed
groups are written per micro-batch; the report is the newest row of each
group.  State and sink writes are tied to the checkpoint, so a restart
neither loses nor double-counts a row.  Reports over a look-back span use
a watermark equal to the span on ``created_at``, which drops only rows and
state that the span can no longer reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.functions.text import band, minute, round_half_up


def frauds_per_minute(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("created_at").isNotNull()).groupBy(
        F.window("created_at", "1 minute").start.alias("time"), F.col("fraud_type").alias("metric")
    ).agg(F.count(F.lit(1)).alias("value"))


def account_moments(alerts: DataFrame, span: str = "1441 minutes") -> DataFrame:
    """Totals per account and exact ``created_at``, the first of two steps to ``hourly_report``.

    No state row holds a set of accounts, and the minute at the edge of the
    look-back can be cut at any instant. State is kept a minute longer than
    the look-back of 24 hours, so that a row at its very edge counts even if it comes last.
    """
    rows = alerts.where(F.col("created_at").isNotNull()).withWatermark("created_at", span)
    return rows.groupBy("created_at", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("risk_score").alias("risk_sum"), F.count("risk_score").alias("risk_n"),
        F.sum(F.abs("amount")).alias("amount"))


def hourly_report(moments: DataFrame, span: str = "24 hours") -> DataFrame:
    """Per-minute statistics over ``span`` before the newest alert."""
    as_of = moments.agg(F.max("created_at")).scalar()
    return moments.where(F.col("created_at") >= as_of - F.expr(f"INTERVAL {span}")).groupBy(minute("created_at").alias("minute_bucket")).agg(
        F.sum("n").alias("fraud_count"), F.countDistinct("account_id").alias("unique_accounts"),
        F.try_divide(F.sum("risk_sum"), F.sum("risk_n")).cast("double").alias("avg_risk"), F.sum("amount").alias("amount_blocked"),
    ).orderBy("minute_bucket")


def risk_timeline(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("created_at").isNotNull()).groupBy(
        F.window("created_at", "1 minute").start.alias("time")).agg(
        F.avg("risk_score").alias("avg_risk"), F.max("risk_score").alias("max_risk"),
        F.min("risk_score").alias("min_risk"))


def fraud_distribution(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(F.col("fraud_type").alias("metric")).agg(F.count(F.lit(1)).alias("value"))


def account_totals(alerts: DataFrame) -> DataFrame:
    """Per-account running totals; the top ten are read from the result."""
    return alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fraud_count"),
        F.max("risk_score").alias("max_risk"),
        F.sum(F.abs("amount")).alias("_blocked"),
        F.collect_set("fraud_type").alias("_types"),
    )


def top_accounts(totals: DataFrame, n: int = 10) -> DataFrame:
    return totals.select(
        "account_id", "fraud_count", "max_risk",
        round_half_up("_blocked", 2).alias("total_blocked_usd"),
        F.array_join(F.sort_array("_types"), ", ").alias("fraud_types"),
    ).orderBy(F.desc("fraud_count"), F.asc_nulls_last("account_id")).limit(n)


def throughput_windows(log: DataFrame, range_s: int = 30, step_s: int = 5, lateness: str = "1 minute") -> DataFrame:
    """Sliding-range send counts on arrival time.

    The range of evaluation time ``t`` is ``(t - range, t]``; shifting each
    arrival back by 1 ms turns it into Spark's half-open window
    ``[t - range, t)``, whose end is ``t``.
    """
    ev = log.select(F.timestamp_millis(F.col("arrival_ms") - 1).alias("_ev"), "tx_type")
    ev = ev.withWatermark("_ev", lateness)
    normal = F.col("tx_type") == "normal"
    return ev.groupBy(F.window("_ev", f"{range_s} seconds", f"{step_s} seconds").alias("w")).agg(
        F.count_if(normal).alias("_normal"), F.count_if(~normal).alias("_other")
    ).select(F.col("w.end").alias("t"), "_normal", "_other")


def throughput_report(windows: DataFrame, range_s: int = 30) -> DataFrame:
    out = windows.select(
        "t", (F.col("_normal") / F.lit(float(range_s))).alias("normal_tps"),
        (F.col("_other") / F.lit(float(range_s))).alias("anomalous_tps"))
    out = out.withColumn("total_tps", F.col("normal_tps") + F.col("anomalous_tps"))
    return out.withColumn("band", band("total_tps", (500, 2000))).orderBy("t")


def health_counts(alerts: DataFrame, clean: DataFrame, span: str = "61 minutes") -> DataFrame:
    """Counts per exact ``created_at`` of both tables, kept a little longer than the look-back of one hour,
    so that a row at its very edge counts even if it comes last.

    Each input has its own watermark; the query uses the lower one, so the
    alert span is never cut short by newer clean rows.
    """
    a = alerts.where(F.col("created_at").isNotNull()).withWatermark("created_at", span).select(
        "created_at", F.lit("alert").alias("kind"), "risk_score")
    c = clean.where(F.col("created_at").isNotNull()).withWatermark("created_at", span).select(
        "created_at", F.lit("clean").alias("kind"), F.lit(None).cast("int").alias("risk_score"))
    return a.unionByName(c).groupBy("created_at", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.sum("risk_score").alias("risk_sum"),
        F.count("risk_score").alias("risk_n"))


def health_report(counts: DataFrame) -> DataFrame:
    alerts = counts.where(F.col("kind") == "alert")
    as_of = alerts.agg(F.max("created_at")).scalar()
    start = as_of - F.expr("INTERVAL 1 HOUR")
    in_hour = F.col("created_at") >= start
    valid = counts.where((F.col("kind") == "clean") & in_hour).agg(F.sum("n")).scalar()
    return alerts.agg(
        F.coalesce(F.sum(F.when(in_hour, F.col("n"))), F.lit(0)).cast("bigint").alias("frauds_last_hour"),
        F.try_divide(F.sum(F.when(in_hour, F.col("risk_sum"))),
                     F.sum(F.when(in_hour, F.col("risk_n")))).cast("double").alias("avg_risk_last_hour"),
        F.max("created_at").alias("last_fraud_detected"),
    ).select("frauds_last_hour", F.coalesce(valid, F.lit(0)).cast("bigint").alias("valid_last_hour"),
             "avg_risk_last_hour", "last_fraud_detected")
