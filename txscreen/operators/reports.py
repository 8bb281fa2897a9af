"""Reports over the two result tables.

``alerts`` has the alert-table columns (``fraud_records``) and ``clean``
those of the clean-transaction table (``valid_transactions``).  Every
report is a grouped or global aggregate with partial (map-side)
aggregation, so a hot account or type is pre-combined before the shuffle.
Look-back reports take ``as_of``: a timestamp literal, a Column, or None
for the newest ``created_at`` of the alert table (a scalar subquery, not a
join).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.functions.text import band, minute, round_half_up

ALERT_PANEL_COLUMNS = [
    "fraud_id", "transaction_id", "account_id", "amount", "currency", "merchant",
    "fraud_type", "fraud_reason", "risk_score", "detected_at",
]


def newest(df: DataFrame, column: str = "created_at") -> Column:
    """Greatest value of a column, as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def _as_of(alerts: DataFrame, as_of) -> Column:
    if as_of is None:
        return newest(alerts)
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (dt.datetime, str)):
        return F.lit(as_of).cast("timestamp")
    raise TypeError("as_of must be None, a Column, a datetime or a string")


def lookback(df: DataFrame, as_of: Column, span: str) -> DataFrame:
    """Rows with ``created_at >= as_of - span``; no upper bound, null never passes."""
    return df.where(F.col("created_at") >= as_of - F.expr(f"INTERVAL {span}"))


def time_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Rows with ``start <= created_at <= end``."""
    return df.where(F.col("created_at").between(start, end))


def _range(alerts: DataFrame, start, end, default_span: str = "30 minutes"):
    end_c = _as_of(alerts, end)
    start_c = _as_of(alerts, start) if start is not None else end_c - F.expr(f"INTERVAL {default_span}")
    return start_c, end_c


def mean_half_up(total: Column, n: Column, digits: int) -> Column:
    """Exact mean ``total / n`` of integers, rounded half away from zero; null when n = 0."""
    scale = 10 ** digits
    t = total.cast("decimal(38,0)")
    q = (F.abs(t) * (2 * scale) + n) / (n * 2)
    r = F.floor(q) / F.lit(scale)
    return F.when(n > 0, (F.signum(t) * r).cast("double"))


def blocked(amount: str = "amount") -> Column:
    return F.abs(F.col(amount))


def fraud_summary_by_type(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("total_frauds"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
        F.sum(blocked()).alias("total_amount_blocked"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    ).orderBy(F.desc("total_frauds"), F.asc("fraud_type"))


def fraud_by_account(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fraud_count"),
        F.max("risk_score").alias("max_risk"),
        F.sum(blocked()).alias("total_flagged_amount"),
        F.sort_array(F.collect_set("fraud_type")).alias("fraud_types"),
        F.max("created_at").alias("last_fraud_at"),
    ).orderBy(F.desc("fraud_count"), F.asc_nulls_last("account_id"))


def hourly_fraud_stats(alerts: DataFrame, as_of=None, span: str = "24 hours",
                       bucket: str = "minute") -> DataFrame:
    """Per-bucket statistics over ``span`` before ``as_of`` (bucketed by minute by default)."""
    rows = lookback(alerts, _as_of(alerts, as_of), span)
    return rows.groupBy(F.date_trunc(bucket, "created_at").alias("minute_bucket")).agg(
        F.count(F.lit(1)).alias("fraud_count"),
        F.countDistinct("account_id").alias("unique_accounts"),
        F.avg("risk_score").alias("avg_risk"),
        F.sum(blocked()).alias("amount_blocked"),
    ).orderBy("minute_bucket")


def transaction_health(alerts: DataFrame, clean: DataFrame, as_of=None) -> DataFrame:
    """One row: alerts and clean rows of the last hour, their mean risk, newest alert."""
    a = _as_of(alerts, as_of)
    start = a - F.expr("INTERVAL 1 HOUR")
    in_hour = F.col("created_at") >= start
    valid = clean.where(F.col("created_at") >= start).agg(F.count(F.lit(1))).scalar()
    return alerts.agg(
        F.count_if(in_hour).alias("frauds_last_hour"),
        F.avg(F.when(in_hour, F.col("risk_score"))).alias("avg_risk_last_hour"),
        F.max("created_at").alias("last_fraud_detected"),
    ).select(
        "frauds_last_hour",
        valid.cast("bigint").alias("valid_last_hour"),
        "avg_risk_last_hour",
        "last_fraud_detected",
    )


def total_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value"))


def recent_avg_risk(alerts: DataFrame, as_of=None, span: str = "5 minutes") -> DataFrame:
    rows = lookback(alerts, _as_of(alerts, as_of), span)
    avg = mean_half_up(F.sum("risk_score"), F.count("risk_score"), 1)
    return rows.agg(avg.alias("avg_risk")).select("avg_risk", band("avg_risk", (50, 80)).alias("band"))


def frauds_per_minute(alerts: DataFrame, start=None, end=None) -> DataFrame:
    s, e = _range(alerts, start, end)
    return time_range(alerts, s, e).groupBy(
        minute("created_at").alias("time"), F.col("fraud_type").alias("metric")
    ).agg(F.count(F.lit(1)).alias("value")).orderBy("time", "metric")


def fraud_distribution(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(F.col("fraud_type").alias("metric")).agg(
        F.count(F.lit(1)).alias("value")).orderBy(F.desc("value"), F.asc("metric"))


def fraud_types_last_hour(alerts: DataFrame, as_of=None) -> DataFrame:
    return fraud_distribution(lookback(alerts, _as_of(alerts, as_of), "1 HOUR"))


def risk_timeline(alerts: DataFrame, start=None, end=None) -> DataFrame:
    s, e = _range(alerts, start, end)
    return time_range(alerts, s, e).groupBy(minute("created_at").alias("time")).agg(
        F.avg("risk_score").alias("avg_risk"),
        F.max("risk_score").alias("max_risk"),
        F.min("risk_score").alias("min_risk"),
    ).orderBy("time")


def account_totals(alerts: DataFrame) -> DataFrame:
    """Per account group: alert count, top risk, amount blocked (2 decimals), types seen."""
    return alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fraud_count"),
        F.max("risk_score").alias("max_risk"),
        round_half_up(F.sum(blocked()), 2).alias("total_blocked_usd"),
        F.array_join(F.sort_array(F.collect_set("fraud_type")), ", ").alias("fraud_types"),
    )


def top_accounts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with most alerts; a top-k, planned as TakeOrderedAndProject."""
    return account_totals(alerts).orderBy(
        F.desc("fraud_count"), F.asc_nulls_last("account_id")).limit(n)


def fraud_by_currency(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(F.coalesce(F.col("currency"), F.lit("UNKNOWN")).alias("currency")).agg(
        F.count(F.lit(1)).alias("count"),
        round_half_up(F.sum(blocked()), 2).alias("total_amount"),
    ).orderBy(F.desc("count"), F.asc("currency"))


def fraud_stats(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("count"),
        mean_half_up(F.sum("risk_score"), F.count("risk_score"), 1).alias("avg_risk"),
    ).orderBy(F.desc("count"), F.asc("fraud_type"))


def valid_stats(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("total_valid"),
        round_half_up(F.avg("amount"), 2).alias("avg_amount"),
        F.max("created_at").alias("last_processed"),
    )


def _newest_first(alerts: DataFrame, n: int, columns: list[str]) -> DataFrame:
    return alerts.orderBy(F.desc_nulls_first("created_at"), F.asc("fraud_id")).limit(n).select(*columns)


def latest_alerts(alerts: DataFrame, n: int = 50) -> DataFrame:
    return _newest_first(alerts, n, ALERT_PANEL_COLUMNS)


def recent_frauds(alerts: DataFrame, n: int = 20) -> DataFrame:
    return _newest_first(alerts, n, ["fraud_id", "account_id", "amount", "fraud_type",
                                     "risk_score", "detected_at"])


def alert_risk_bands(alerts: DataFrame, thresholds=(40, 70, 90)) -> DataFrame:
    return alerts.groupBy(band("risk_score", thresholds).alias("band")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("risk_score").alias("min_risk"),
        F.max("risk_score").alias("max_risk"),
    ).orderBy(F.asc_nulls_last("band"))


def alerts_vs_clean_per_minute(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """Per minute, alert and clean-row counts; one shuffle over the union of both tables."""
    a = alerts.where(F.col("created_at").isNotNull()).select(
        minute("created_at").alias("minute"), F.lit(1).alias("_a"), F.lit(0).alias("_c"))
    c = clean.where(F.col("created_at").isNotNull()).select(
        minute("created_at").alias("minute"), F.lit(0).alias("_a"), F.lit(1).alias("_c"))
    out = a.unionByName(c).groupBy("minute").agg(
        F.sum("_a").cast("bigint").alias("alerts"), F.sum("_c").cast("bigint").alias("clean_rows"))
    share = F.lit(100.0) * F.col("alerts") / (F.col("alerts") + F.col("clean_rows"))
    return out.withColumn("share_pct", share).withColumn(
        "band", band("share_pct", (15, 30))).orderBy("minute")


def account_risk_profile(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """Per account, its alerts beside its clean rows; one shuffle over the union."""
    a = alerts.where(F.col("account_id").isNotNull()).select(
        "account_id", F.lit(1).alias("_a"), F.lit(0).alias("_c"),
        F.col("risk_score").alias("_risk"), F.abs("amount").alias("_flagged"),
        F.lit(None).cast("double").alias("_clean"))
    c = clean.where(F.col("account_id").isNotNull()).select(
        "account_id", F.lit(0).alias("_a"), F.lit(1).alias("_c"),
        F.lit(None).cast("int").alias("_risk"), F.lit(None).cast("double").alias("_flagged"),
        F.col("amount").alias("_clean"))
    out = a.unionByName(c).groupBy("account_id").agg(
        F.sum("_a").cast("bigint").alias("alerts"),
        F.sum("_c").cast("bigint").alias("clean_rows"),
        F.max("_risk").alias("max_risk"),
        F.sum("_flagged").alias("flagged_amount"),
        F.sum("_clean").alias("clean_amount"),
    )
    return out.withColumn(
        "alert_share", F.col("alerts") / (F.col("alerts") + F.col("clean_rows"))
    ).orderBy(F.desc("alerts"), F.asc("account_id"))


# -- SQL statements of the results ------------------------------------------------------------
# Each report stated in plain SQL over tables named ``fraud_records`` and
# ``valid_transactions`` (DuckDB dialect), used by the tests as an
# independent statement of what the report returns.  ``as_of`` is the newest
# ``created_at`` of the alert table; times are compared and bucketed in UTC.

FRAUD_SUMMARY_BY_TYPE_SQL = """
SELECT fraud_type, count(*)::BIGINT AS total_frauds, avg(risk_score) AS avg_risk_score,
       max(risk_score) AS max_risk_score, sum(abs(amount)) AS total_amount_blocked,
       timezone('UTC', min(created_at)) AS first_seen, timezone('UTC', max(created_at)) AS last_seen
FROM fraud_records GROUP BY fraud_type ORDER BY total_frauds DESC, fraud_type
"""

FRAUD_BY_ACCOUNT_SQL = """
SELECT account_id, count(*)::BIGINT AS fraud_count, max(risk_score) AS max_risk,
       sum(abs(amount)) AS total_flagged_amount,
       list_sort(list_distinct(list(fraud_type))) AS fraud_types,
       timezone('UTC', max(created_at)) AS last_fraud_at
FROM fraud_records GROUP BY account_id ORDER BY fraud_count DESC, account_id NULLS LAST
"""

HOURLY_FRAUD_STATS_SQL = """
SELECT date_trunc('minute', timezone('UTC', created_at)) AS minute_bucket, count(*)::BIGINT AS fraud_count,
       count(DISTINCT account_id)::BIGINT AS unique_accounts, avg(risk_score) AS avg_risk,
       sum(abs(amount)) AS amount_blocked
FROM fraud_records
WHERE created_at >= (SELECT max(created_at) FROM fraud_records) - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
"""

TRANSACTION_HEALTH_SQL = """
WITH a AS (SELECT max(created_at) AS m FROM fraud_records)
SELECT (SELECT count(*) FROM fraud_records, a WHERE created_at >= a.m - INTERVAL 1 HOUR)::BIGINT AS frauds_last_hour,
       (SELECT count(*) FROM valid_transactions, a WHERE created_at >= a.m - INTERVAL 1 HOUR)::BIGINT AS valid_last_hour,
       (SELECT avg(risk_score) FROM fraud_records, a WHERE created_at >= a.m - INTERVAL 1 HOUR) AS avg_risk_last_hour,
       (SELECT timezone('UTC', m) FROM a) AS last_fraud_detected
"""

TOTAL_FRAUDS_SQL = "SELECT count(*)::BIGINT AS value FROM fraud_records"

TOTAL_VALID_SQL = "SELECT count(*)::BIGINT AS value FROM valid_transactions"

RECENT_AVG_RISK_SQL = """
WITH s AS (
  SELECT sum(risk_score) AS t, count(risk_score) AS n FROM fraud_records
  WHERE created_at >= (SELECT max(created_at) FROM fraud_records) - INTERVAL 5 MINUTE),
r AS (SELECT CASE WHEN n > 0 THEN sign(t) * ((abs(t) * 20 + n) // (2 * n)) / 10.0 END AS avg_risk FROM s)
SELECT avg_risk::DOUBLE AS avg_risk,
       CASE WHEN avg_risk IS NOT NULL THEN (avg_risk >= 50)::INT + (avg_risk >= 80)::INT END AS band
FROM r
"""

FRAUDS_PER_MINUTE_SQL = """
WITH a AS (SELECT max(created_at) AS m FROM fraud_records)
SELECT date_trunc('minute', timezone('UTC', created_at)) AS time, fraud_type AS metric, count(*)::BIGINT AS value
FROM fraud_records, a WHERE created_at BETWEEN a.m - INTERVAL 30 MINUTE AND a.m
GROUP BY 1, 2 ORDER BY 1, 2
"""

FRAUD_DISTRIBUTION_SQL = """
SELECT fraud_type AS metric, count(*)::BIGINT AS value FROM fraud_records GROUP BY 1 ORDER BY value DESC, metric
"""

FRAUD_TYPES_LAST_HOUR_SQL = """
SELECT fraud_type AS metric, count(*)::BIGINT AS value FROM fraud_records
WHERE created_at >= (SELECT max(created_at) FROM fraud_records) - INTERVAL 1 HOUR
GROUP BY 1 ORDER BY value DESC, metric
"""

RISK_TIMELINE_SQL = """
WITH a AS (SELECT max(created_at) AS m FROM fraud_records)
SELECT date_trunc('minute', timezone('UTC', created_at)) AS time, avg(risk_score) AS avg_risk,
       max(risk_score) AS max_risk, min(risk_score) AS min_risk
FROM fraud_records, a WHERE created_at BETWEEN a.m - INTERVAL 30 MINUTE AND a.m
GROUP BY 1 ORDER BY 1
"""

TOP_ACCOUNTS_SQL = """
SELECT account_id, count(*)::BIGINT AS fraud_count, max(risk_score) AS max_risk,
       round(sum(abs(amount))::DECIMAL(38, 10), 2)::DOUBLE AS total_blocked_usd,
       array_to_string(list_sort(list_distinct(list(fraud_type))), ', ') AS fraud_types
FROM fraud_records GROUP BY account_id ORDER BY fraud_count DESC, account_id NULLS LAST LIMIT 10
"""

FRAUD_BY_CURRENCY_SQL = """
SELECT coalesce(currency, 'UNKNOWN') AS currency, count(*)::BIGINT AS count,
       round(sum(abs(amount))::DECIMAL(38, 10), 2)::DOUBLE AS total_amount
FROM fraud_records GROUP BY 1 ORDER BY count DESC, currency
"""

FRAUD_STATS_SQL = """
SELECT fraud_type, count(*)::BIGINT AS count,
       (CASE WHEN count(risk_score) > 0 THEN sign(sum(risk_score)) * ((abs(sum(risk_score)) * 20 + count(risk_score))
             // (2 * count(risk_score))) / 10.0 END)::DOUBLE AS avg_risk
FROM fraud_records GROUP BY fraud_type ORDER BY count DESC, fraud_type
"""

VALID_STATS_SQL = """
SELECT count(*)::BIGINT AS total_valid, round(avg(amount)::DECIMAL(38, 10), 2)::DOUBLE AS avg_amount,
       timezone('UTC', max(created_at)) AS last_processed
FROM valid_transactions
"""

LATEST_ALERTS_SQL = """
SELECT fraud_id, transaction_id, account_id, amount, currency, merchant, fraud_type, fraud_reason, risk_score,
       detected_at
FROM fraud_records ORDER BY created_at DESC NULLS FIRST, fraud_id LIMIT 50
"""

RECENT_FRAUDS_SQL = """
SELECT fraud_id, account_id, amount, fraud_type, risk_score, detected_at
FROM fraud_records ORDER BY created_at DESC NULLS FIRST, fraud_id LIMIT 20
"""

ALERT_RISK_BANDS_SQL = """
SELECT CASE WHEN risk_score IS NOT NULL
            THEN (risk_score >= 40)::INT + (risk_score >= 70)::INT + (risk_score >= 90)::INT END AS band,
       count(*)::BIGINT AS alerts, min(risk_score) AS min_risk, max(risk_score) AS max_risk
FROM fraud_records GROUP BY 1 ORDER BY 1 NULLS LAST
"""

ALERTS_VS_CLEAN_PER_MINUTE_SQL = """
WITH u AS (
  SELECT date_trunc('minute', timezone('UTC', created_at)) AS minute, 1 AS a, 0 AS c
  FROM fraud_records WHERE created_at IS NOT NULL
  UNION ALL
  SELECT date_trunc('minute', timezone('UTC', created_at)), 0, 1
  FROM valid_transactions WHERE created_at IS NOT NULL),
g AS (SELECT minute, sum(a)::BIGINT AS alerts, sum(c)::BIGINT AS clean_rows FROM u GROUP BY minute)
SELECT minute, alerts, clean_rows, 100.0 * alerts / (alerts + clean_rows) AS share_pct,
       (100.0 * alerts / (alerts + clean_rows) >= 15)::INT + (100.0 * alerts / (alerts + clean_rows) >= 30)::INT AS band
FROM g ORDER BY minute
"""

ACCOUNT_RISK_PROFILE_SQL = """
WITH u AS (
  SELECT account_id, 1 AS a, 0 AS c, risk_score AS r, abs(amount) AS f, NULL::DOUBLE AS k
  FROM fraud_records WHERE account_id IS NOT NULL
  UNION ALL
  SELECT account_id, 0, 1, NULL, NULL, amount FROM valid_transactions WHERE account_id IS NOT NULL)
SELECT account_id, sum(a)::BIGINT AS alerts, sum(c)::BIGINT AS clean_rows, max(r) AS max_risk,
       sum(f) AS flagged_amount, sum(k) AS clean_amount, sum(a) / (sum(a) + sum(c)) AS alert_share
FROM u GROUP BY account_id ORDER BY alerts DESC, account_id
"""
