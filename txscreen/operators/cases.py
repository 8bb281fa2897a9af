"""Views of alerts for the people who work with them: episodes of a busy account, and what new settings would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.config import ScreenConfig
from txscreen.operators.screening import SCREEN_BACKFILL_CUSTOM_SETTINGS_SQL, SCREEN_BACKFILL_SQL


def _joined(spans: DataFrame, part: list[Column], gap_ms: int) -> DataFrame:
    """Joins spans of an account that begin at most ``gap_ms`` after all before them have ended."""
    order = Window.partitionBy("account_id", *part).orderBy("started_ms")
    ended = F.max("ended_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("started_ms") - ended <= gap_ms, 0).otherwise(1)
    number = F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = spans.withColumn("begins", begins).withColumn("number", number)
    return spans.groupBy("account_id", *part, "number").agg(
        F.min("started_ms").alias("started_ms"), F.max("ended_ms").alias("ended_ms"), F.sum("alerts").alias("alerts"),
        F.max("peak_count").alias("peak_count"), F.sum("amount").alias("amount")).drop("number")


def velocity_episodes(counted: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Joins an account's velocity alerts into episodes, in which each comes at most one window after the one before.

    ``counted`` has screened rows with ``tx_count_window``. Alerts are first
    joined within time slices, so that a busy account is spread over tasks, and what is left of them over all slices.
    """
    alerts = counted.where(F.col("tx_count_window") > cfg.max_tx).select(
        "account_id", F.col("arrival_ms").alias("started_ms"), F.col("arrival_ms").alias("ended_ms"), F.lit(1).alias("alerts"),
        F.col("tx_count_window").alias("peak_count"), "amount", F.floor(F.col("arrival_ms") / cfg.bucket_ms).alias("slice"))
    return _joined(_joined(alerts, [F.col("slice")], cfg.window_ms), [], cfg.window_ms)


def settings_change(alerts_now: DataFrame, alerts_proposed: DataFrame) -> DataFrame:
    """Per alert type, how alerts under proposed settings differ from those under the present ones.

    Alerts are the same if record and type are. ``newly_alerted`` counts
    gained alerts of transactions that have none of any type now.
    """
    both = alerts_now.select("record_id", F.col("fraud_type").alias("now"), F.lit(None).cast("string").alias("proposed")).unionByName(
        alerts_proposed.select("record_id", F.lit(None).cast("string").alias("now"), F.col("fraud_type").alias("proposed")))
    # A record has at most one alert of its rules and one of its account's velocity.
    types = both.groupBy("record_id").agg(F.collect_set("now").alias("now"), F.collect_set("proposed").alias("proposed"))
    rows = types.select("now", F.explode(F.array_union("now", "proposed")).alias("fraud_type"), "proposed")
    now, proposed = F.array_contains("now", F.col("fraud_type")), F.array_contains("proposed", F.col("fraud_type"))
    return rows.groupBy("fraud_type").agg(
        F.count_if(now).alias("alerts_now"), F.count_if(proposed).alias("alerts_proposed"), F.count_if(proposed & ~now).alias("gained"),
        F.count_if(now & ~proposed).alias("lost"), F.count_if(F.size("now") == 0).alias("newly_alerted"))


VELOCITY_EPISODES_SQL = f"""
WITH a AS (SELECT a.*, epoch_ms(created_at) AS ms, try_cast(regexp_extract(fraud_reason, 'made ([0-9]+) ', 1) AS BIGINT) AS peak
           FROM ({SCREEN_BACKFILL_SQL}) a WHERE fraud_type = 'VELOCITY_FRAUD'),
b AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY account_id ORDER BY ms) <= 60000 THEN 0 ELSE 1 END AS begins FROM a),
c AS (SELECT *, sum(begins) OVER (PARTITION BY account_id ORDER BY ms) AS number FROM b)
SELECT account_id, min(ms) AS started_ms, max(ms) AS ended_ms, count(*)::BIGINT AS alerts, max(peak) AS peak_count, sum(amount) AS amount
FROM c GROUP BY account_id, number
"""

PREVIEW_SETTINGS_CHANGE_SQL = f"""
WITH n AS ({SCREEN_BACKFILL_SQL}), p AS ({SCREEN_BACKFILL_CUSTOM_SETTINGS_SQL})
SELECT coalesce(n.fraud_type, p.fraud_type) AS fraud_type, count(n.record_id)::BIGINT AS alerts_now, count(p.record_id)::BIGINT AS alerts_proposed,
       count(*) FILTER (WHERE n.record_id IS NULL)::BIGINT AS gained, count(*) FILTER (WHERE p.record_id IS NULL)::BIGINT AS lost,
       count(*) FILTER (WHERE n.record_id IS NULL AND p.record_id NOT IN (SELECT record_id FROM n))::BIGINT AS newly_alerted
FROM n FULL JOIN p ON n.record_id = p.record_id AND n.fraud_type = p.fraud_type GROUP BY 1
"""
