"""All dashboard panels as they stood at one moment, for a look back at an incident."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.operators import metrics as M
from txscreen.operators import reports as R

GAUGES = ("produce_errors_total", "producer_queue_size")
LONGEST_RANGE_MS = 60_000  # the rates look back this far from each sample


def dashboard_at(alerts: DataFrame, clean: DataFrame, samples: DataFrame, as_of_ms: int | None, span_ms: int = 30 * 60_000) -> DataFrame:
    """One row per value that a panel showed: ``panel``, ``instance``, ``time``, ``metric``, ``value``.

    Only rows inserted or sampled up to ``as_of_ms`` are seen. Charts over
    time begin ``span_ms`` earlier. Columns that a panel has no use for are
    null. Without a time, nothing is seen and only the totals have rows.
    """
    start, end = (F.timestamp_millis(F.lit(ms).cast("long")) for ms in (None if as_of_ms is None else as_of_ms - span_ms, as_of_ms))
    alerts, clean = (table.where(F.col("created_at") <= end) for table in (alerts, clean))
    charted = F.timestamp_millis("sample_ms").between(start, end)
    # A rate needs no sample from before its range, so the history isn't read.
    samples = samples.where(F.timestamp_millis("sample_ms") <= end)
    if as_of_ms is not None:
        samples = samples.where(F.col("sample_ms").between(as_of_ms - span_ms - LONGEST_RANGE_MS, as_of_ms))

    def panel(name: str, rows: DataFrame, metrics: dict[str, str] | None = None, metric: Column | str | None = None,
              value: str = "value", time: Column | str | None = None) -> DataFrame:
        """Rows of a report as panel rows; ``metrics`` names columns that each become a row."""
        text = F.lit(None).cast("string")
        pairs = [(F.lit(m), F.col(c)) for m, c in metrics.items()] if metrics else [(text if metric is None else F.col(metric), F.col(value))]
        return rows.select(
            F.lit(name).alias("panel"), (F.col("instance") if "instance" in rows.columns else text).alias("instance"),
            (F.timestamp_millis("sample_ms") if "sample_ms" in rows.columns else F.lit(None).cast("timestamp") if time is None else F.col(time)).alias("time"),
            F.inline(F.array(*[F.struct(m.alias("metric"), v.cast("double").alias("value")) for m, v in pairs])))

    quantiles = M.latency_quantiles_over_resets(samples).where(charted).withColumn("metric", F.when(F.col("q") == 0.5, "p50").otherwise("p99"))
    gauges = samples.where(F.col("series").isin(*GAUGES) & charted).dropDuplicates(["instance", "series", "sample_ms"])
    panels = [
        panel("total_frauds", R.total_rows(alerts)),
        panel("total_valid", R.total_rows(clean)),
        panel("recent_avg_risk", R.recent_avg_risk(alerts, end), value="avg_risk"),
        panel("fraud_distribution", R.fraud_distribution(alerts), metric="metric"),
        panel("fraud_types_last_hour", R.fraud_types_last_hour(alerts, end), metric="metric"),
        panel("frauds_per_minute", R.frauds_per_minute(alerts, start, end), metric="metric", time="time"),
        panel("risk_timeline", R.risk_timeline(alerts, start, end), {m: m for m in ("avg_risk", "max_risk", "min_risk")}, time="time"),
        panel("top_accounts", R.top_accounts(alerts), metric="account_id", value="fraud_count"),
        panel("fraud_by_currency", R.fraud_by_currency(alerts), metric="currency", value="count"),
        panel("latest_alerts", R.latest_alerts(alerts), metric="fraud_id", value="risk_score"),
        panel("throughput_from_counters", M.throughput_from_counters(samples).where(charted),
              {m: m for m in ("normal_tps", "anomalous_tps", "total_tps")}),
        panel("anomaly_share_from_counters", M.anomaly_share_from_counters(samples).where(charted), {"share_pct": "share_pct"}),
        panel("latency_quantiles_from_buckets_oracle", quantiles, metric="metric", value="latency_s"),
        panel("samples", gauges, metric="series"),
    ]
    return functools.reduce(DataFrame.unionByName, panels)


# The panels stated in plain SQL (DuckDB dialect) as of the newest counter sample, used by the tests.
DASHBOARD_AT_SQL = f"""
WITH e AS (SELECT make_timestamp(max(sample_ms) * 1000) AS t FROM counter_samples),
a AS (SELECT * REPLACE (timezone('UTC', created_at) AS created_at), t FROM fraud_records, e WHERE timezone('UTC', created_at) <= t),
c AS (SELECT * FROM valid_transactions, e WHERE timezone('UTC', created_at) <= t),
m AS (SELECT date_trunc('minute', created_at) AS minute, * FROM a WHERE created_at >= t - INTERVAL 30 MINUTE),
p AS (
  SELECT 'total_frauds' AS panel, NULL::VARCHAR AS instance, NULL::TIMESTAMP AS time, NULL::VARCHAR AS metric, count(*)::DOUBLE AS value FROM a
  UNION ALL SELECT 'total_valid', NULL, NULL, NULL, count(*) FROM c
  UNION ALL SELECT 'recent_avg_risk', NULL, NULL, NULL, round(avg(risk_score), 1) FROM a WHERE created_at >= t - INTERVAL 5 MINUTE
  UNION ALL SELECT 'fraud_distribution', NULL, NULL, fraud_type, count(*) FROM a GROUP BY fraud_type
  UNION ALL SELECT 'fraud_types_last_hour', NULL, NULL, fraud_type, count(*) FROM a WHERE created_at >= t - INTERVAL 1 HOUR GROUP BY fraud_type
  UNION ALL SELECT 'frauds_per_minute', NULL, minute, fraud_type, count(*) FROM m GROUP BY minute, fraud_type
  UNION ALL SELECT 'risk_timeline', NULL, minute, 'avg_risk', avg(risk_score) FROM m GROUP BY minute
  UNION ALL SELECT 'risk_timeline', NULL, minute, 'max_risk', max(risk_score) FROM m GROUP BY minute
  UNION ALL SELECT 'risk_timeline', NULL, minute, 'min_risk', min(risk_score) FROM m GROUP BY minute
  UNION ALL SELECT 'top_accounts', NULL, NULL, account_id, n FROM (
    SELECT account_id, count(*) AS n FROM a GROUP BY account_id ORDER BY n DESC, account_id NULLS LAST LIMIT 10)
  UNION ALL SELECT 'fraud_by_currency', NULL, NULL, coalesce(currency, 'UNKNOWN'), count(*) FROM a GROUP BY 4
  UNION ALL SELECT 'latest_alerts', NULL, NULL, fraud_id, risk_score FROM (SELECT * FROM a ORDER BY created_at DESC, fraud_id LIMIT 50)),
s AS (
  SELECT 'throughput_from_counters' AS panel, instance, sample_ms, metric, value
  FROM (SELECT instance, sample_ms, unnest(['normal_tps', 'anomalous_tps', 'total_tps']) AS metric,
               unnest([normal_tps, anomalous_tps, total_tps]) AS value FROM ({M.THROUGHPUT_FROM_COUNTERS_SQL}))
  UNION ALL SELECT 'anomaly_share_from_counters', instance, sample_ms, 'share_pct', share_pct FROM ({M.ANOMALY_SHARE_FROM_COUNTERS_SQL})
  UNION ALL SELECT 'latency_quantiles_from_buckets_oracle', instance, sample_ms, CASE q WHEN 0.5 THEN 'p50' ELSE 'p99' END, latency_s
  FROM ({M.LATENCY_QUANTILES_OVER_RESETS_SQL})
  UNION ALL SELECT DISTINCT 'samples', instance, sample_ms, series, value FROM counter_samples WHERE series IN {GAUGES})
SELECT * FROM p
UNION ALL SELECT panel, instance, make_timestamp(sample_ms * 1000), metric, value FROM s, e WHERE make_timestamp(sample_ms * 1000) >= t - INTERVAL 30 MINUTE
"""
