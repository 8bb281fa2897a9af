"""Each job equals the SQL statement of its result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import duckdb_over, multiset_diff
from txscreen.functions import sql
from txscreen.operators import cases, coverage, dashboard, metrics, quality, reports, rescreen, rollups, screening
from txscreen.plans import jobs

CASES = [
    (jobs.fraud_summary_by_type, reports.FRAUD_SUMMARY_BY_TYPE_SQL),
    (jobs.fraud_by_account, reports.FRAUD_BY_ACCOUNT_SQL),
    (jobs.hourly_fraud_stats, reports.HOURLY_FRAUD_STATS_SQL),
    (jobs.transaction_health, reports.TRANSACTION_HEALTH_SQL),
    (jobs.total_frauds, reports.TOTAL_FRAUDS_SQL),
    (jobs.total_valid, reports.TOTAL_VALID_SQL),
    (jobs.recent_avg_risk, reports.RECENT_AVG_RISK_SQL),
    (jobs.frauds_per_minute, reports.FRAUDS_PER_MINUTE_SQL),
    (jobs.fraud_distribution, reports.FRAUD_DISTRIBUTION_SQL),
    (jobs.fraud_types_last_hour, reports.FRAUD_TYPES_LAST_HOUR_SQL),
    (jobs.risk_timeline, reports.RISK_TIMELINE_SQL),
    (jobs.top_accounts, reports.TOP_ACCOUNTS_SQL),
    (jobs.fraud_by_currency, reports.FRAUD_BY_CURRENCY_SQL),
    (jobs.fraud_stats, reports.FRAUD_STATS_SQL),
    (jobs.valid_stats, reports.VALID_STATS_SQL),
    (jobs.latest_alerts, reports.LATEST_ALERTS_SQL),
    (jobs.recent_frauds, reports.RECENT_FRAUDS_SQL),
    (jobs.alert_risk_bands, reports.ALERT_RISK_BANDS_SQL),
    (jobs.alerts_vs_clean_per_minute, reports.ALERTS_VS_CLEAN_PER_MINUTE_SQL),
    (jobs.account_risk_profile, reports.ACCOUNT_RISK_PROFILE_SQL),
    (jobs.produce_counter_samples, metrics.PRODUCE_COUNTER_SAMPLES_SQL),
    (jobs.throughput_by_type, metrics.THROUGHPUT_BY_TYPE_SQL),
    (jobs.anomaly_share, metrics.ANOMALY_SHARE_SQL),
    (jobs.latency_histogram, metrics.LATENCY_HISTOGRAM_SQL),
    (jobs.latency_percentiles, metrics.LATENCY_PERCENTILES_SQL),
    (jobs.produce_error_total, metrics.PRODUCE_ERROR_TOTAL_SQL),
    (jobs.queue_depth_series, metrics.QUEUE_DEPTH_SERIES_SQL),
    (jobs.interval_tps, metrics.INTERVAL_TPS_SQL),
    (jobs.counter_rate, metrics.COUNTER_RATE_SQL),
    (jobs.throughput_from_counters, metrics.THROUGHPUT_FROM_COUNTERS_SQL),
    (jobs.anomaly_share_from_counters, metrics.ANOMALY_SHARE_FROM_COUNTERS_SQL),
    (jobs.flag_transactions, screening.FLAG_TRANSACTIONS_SQL),
    (jobs.rule_alerts, screening.RULE_ALERTS_SQL),
    (jobs.clean_rows, screening.CLEAN_ROWS_SQL),
    (jobs.velocity_counts, screening.VELOCITY_COUNTS_SQL),
    (jobs.velocity_alerts, screening.VELOCITY_ALERTS_SQL),
    (jobs.velocity_hot_accounts, screening.VELOCITY_HOT_ACCOUNTS_SQL),
    (jobs.watchlist_screen, screening.WATCHLIST_SCREEN_SQL),
    (jobs.parse_wire, screening.PARSE_WIRE_SQL),
    (jobs.dead_letter_wire, screening.DEAD_LETTER_WIRE_SQL),
    (jobs.screen_backfill, screening.SCREEN_BACKFILL_SQL),
    (jobs.screen_backfill_custom_settings, screening.SCREEN_BACKFILL_CUSTOM_SETTINGS_SQL),
    (jobs.screen_wire_batch, screening.SCREEN_WIRE_BATCH_SQL),
    (jobs.explain_rule_alerts, screening.EXPLAIN_RULE_ALERTS_SQL),
    (jobs.backfill_alert_summary, screening.BACKFILL_ALERT_SUMMARY_SQL),
    (jobs.sink_width_violations, screening.SINK_WIDTH_VIOLATIONS_SQL),
    (jobs.upsert_clean_rows, screening.UPSERT_CLEAN_ROWS_SQL),
    (jobs.upsert_alert_records, screening.UPSERT_ALERT_RECORDS_SQL),
    (jobs.reused_transaction_ids, coverage.REUSED_TRANSACTION_IDS_SQL),
    (jobs.rule_contribution, coverage.RULE_CONTRIBUTION_SQL),
    (jobs.screen_backfill_highest_mode, screening.SCREEN_BACKFILL_HIGHEST_MODE_SQL),
    (jobs.velocity_counts_skewed, screening.VELOCITY_COUNTS_SKEWED_SQL),
    (jobs.latency_quantiles_over_resets, metrics.LATENCY_QUANTILES_OVER_RESETS_SQL),
    (jobs.velocity_episodes, cases.VELOCITY_EPISODES_SQL),
    (jobs.preview_settings_change, cases.PREVIEW_SETTINGS_CHANGE_SQL),
    (jobs.maintain_minute_rollups, rollups.MAINTAIN_MINUTE_ROLLUPS_SQL),
    (jobs.compare_ranges_in_sql, sql.COMPARE_RANGES_SQL),
    (jobs.dashboard_at, dashboard.DASHBOARD_AT_SQL),
    (jobs.rescreen_clean_table, rescreen.RESCREEN_CLEAN_TABLE_SQL),
    (jobs.schema_violations, quality.SCHEMA_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_its_sql(spark, data_root, folder, job, statement):
    import os

    d = os.path.join(data_root, folder)
    got = job(spark, d).toPandas()
    want = duckdb_over(d).sql(statement).df()
    assert list(want.columns) == list(got.columns)
    only_spark, only_sql = multiset_diff(got, want)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
    assert len(got) > 0
