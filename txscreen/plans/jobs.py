"""Named jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns the result as a lazy DataFrame,
except the jobs whose result is a written table (upserts, resets, stream
runs): those write under the session's shared checkpoint folder and return
the table read back.  Look-back reports use the newest ``created_at`` of
the alert table as "now", so that they are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.config import ScreenConfig
from txscreen.functions.rules import FLAG_COLUMNS
from txscreen.functions.sql import COMPARE_RANGES, SCREEN_WITH_SQL, register_reports, register_sql
from txscreen.operators import cases as E
from txscreen.operators import coverage as C
from txscreen.operators import dashboard as B
from txscreen.operators import metrics as M
from txscreen.operators import quality as Q
from txscreen.operators import reports as R
from txscreen.operators import rollups as U
from txscreen.operators import screening as S
from txscreen.operators import synth as G
from txscreen.operators.watchlist import watchlist_screen as _watchlist_screen
from txscreen.plans import screen_job as J
from txscreen.sources import by_date as D
from txscreen.sources import sinks as K
from txscreen.sources.tables import fresh_dir, read_table
from txscreen.sources.wire import dead_letters, parse_wire as _parse_wire

CUSTOM_SETTINGS = ScreenConfig(high_amount=5000, max_tx=3, window_s=30, late_hours=2)


def _backfill(spark, d):
    return read_table(spark, d, "tx_backfill")


def _wire(spark, d):
    return read_table(spark, d, "tx_wire")


def _alerts(spark, d):
    return read_table(spark, d, "fraud_records")


def _clean(spark, d):
    return read_table(spark, d, "valid_transactions")


def _log(spark, d):
    return read_table(spark, d, "produce_log")


def _samples(spark, d):
    return read_table(spark, d, "counter_samples")


# -- decoding -----------------------------------------------------------------

def parse_wire(spark: SparkSession, d: str) -> DataFrame:
    return _parse_wire(_wire(spark, d))


def dead_letter_wire(spark: SparkSession, d: str) -> DataFrame:
    return dead_letters(_wire(spark, d))


def schema_violations(spark: SparkSession, d: str) -> DataFrame:
    return Q.schema_violations(_wire(spark, d))


# -- screening ------------------------------------------------------------------

def flag_transactions(spark: SparkSession, d: str) -> DataFrame:
    return S.flag_transactions(_backfill(spark, d)).select("record_id", *FLAG_COLUMNS)


def rule_alerts(spark: SparkSession, d: str) -> DataFrame:
    return S.rule_alerts(S.flag_transactions(_backfill(spark, d)))


def explain_rule_alerts(spark: SparkSession, d: str) -> DataFrame:
    return S.explain_alerts(S.flag_transactions(_backfill(spark, d)))


def clean_rows(spark: SparkSession, d: str) -> DataFrame:
    return S.clean_rows(S.flag_transactions(_backfill(spark, d)))


def _velocity_counts(spark, d, cfg=ScreenConfig()):
    return S.velocity_counts_of(_backfill(spark, d), cfg)


def velocity_counts(spark: SparkSession, d: str) -> DataFrame:
    return _velocity_counts(spark, d)


def velocity_alerts(spark: SparkSession, d: str) -> DataFrame:
    return S.velocity_alerts(_velocity_counts(spark, d))


def _outputs(spark: SparkSession, purpose: str) -> J.JobOutputs:
    """New outputs, with as many buckets as the session has shuffle partitions."""
    return J.JobOutputs(fresh_dir(spark, purpose), int(spark.conf.get("spark.sql.shuffle.partitions")))


def screen_backfill(spark: SparkSession, d: str) -> DataFrame:
    """Screens the backfill into the result tables and messages; returns its alerts as stored."""
    return J.run_typed_batch(spark, _backfill(spark, d), _outputs(spark, "screen-backfill"), 0).alerts


def screen_backfill_highest_mode(spark: SparkSession, d: str) -> DataFrame:
    return S.screen(_backfill(spark, d), ScreenConfig(score_mode="highest")).alerts


def screen_backfill_custom_settings(spark: SparkSession, d: str, cfg: ScreenConfig = CUSTOM_SETTINGS) -> DataFrame:
    return S.screen(_backfill(spark, d), cfg).alerts


def screen_wire_batch(spark: SparkSession, d: str) -> DataFrame:
    """Screens the topic into all outputs of the job; returns its alerts as stored."""
    return J.run_screen_batch(spark, _wire(spark, d), _outputs(spark, "screen-wire"), 0).alerts


def run_screening_job(spark: SparkSession, d: str) -> DataFrame:
    """Screens the topic into all outputs of the job and counts what each holds afterwards."""
    outputs = _outputs(spark, "screening-job")
    outputs.start_from(spark, _alerts(spark, d), _clean(spark, d))
    J.run_screen_batch(spark, _wire(spark, d), outputs, 0)
    return J.count_outputs(spark, outputs)


def load_backfill_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Loads the backfill into the result tables day by day and reports what each day changed."""
    outputs = _outputs(spark, "load-by-day")
    outputs.start_from(spark, _alerts(spark, d), _clean(spark, d))
    return J.load_by_day(spark, _backfill(spark, d), outputs)


def rescreen_clean_table(spark: SparkSession, d: str) -> DataFrame:
    """Screens the clean table again and moves what is flagged now to the alert table; returns the moved rows."""
    outputs = _outputs(spark, "rescreen")
    outputs.start_from(spark, _alerts(spark, d), _clean(spark, d))
    return J.rescreen_clean_table(spark, outputs, 0).select(
        "transaction_id", "account_id", "amount", "currency", "merchant", "fraud_type", "fraud_reason", "risk_score", "original_ts")


def rule_contribution(spark: SparkSession, d: str) -> DataFrame:
    return C.rule_contribution(S.screen(_backfill(spark, d)))


def reused_transaction_ids(spark: SparkSession, d: str) -> DataFrame:
    return C.reused_transaction_ids(_parse_wire(_wire(spark, d)))


def velocity_counts_skewed(spark: SparkSession, d: str) -> DataFrame:
    """Velocity counts where one account dominates; how its rows were shared out is stored beside them."""
    root = fresh_dir(spark, "velocity-skewed")
    counts = S.velocity_counts_of(read_table(spark, d, "tx_backfill_skewed"))
    counts.write.parquet(f"{root}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{root}/counts")
    S.velocity_shares(counts).write.parquet(f"{root}/shares")
    return counts


def backfill_alert_summary(spark: SparkSession, d: str) -> DataFrame:
    return R.fraud_summary_by_type(S.screen(_backfill(spark, d)).alerts)


def velocity_hot_accounts(spark: SparkSession, d: str) -> DataFrame:
    return S.velocity_hot_accounts(_velocity_counts(spark, d))


def velocity_episodes(spark: SparkSession, d: str) -> DataFrame:
    return E.velocity_episodes(S.screen(_backfill(spark, d)).rows)


def preview_settings_change(spark: SparkSession, d: str, cfg: ScreenConfig = CUSTOM_SETTINGS) -> DataFrame:
    """Per alert type, what proposed settings would add to the backfill's alerts and what they would lose."""
    return E.settings_change(S.screen(_backfill(spark, d)).alerts, S.screen(_backfill(spark, d), cfg).alerts)


def sink_width_violations(spark: SparkSession, d: str) -> DataFrame:
    screened = S.screen(_backfill(spark, d))
    return Q.width_violations(screened.alerts, screened.clean)


def watchlist_screen(spark: SparkSession, d: str) -> DataFrame:
    return _watchlist_screen(_backfill(spark, d), read_table(spark, d, "account_watchlist"))


# -- reports ----------------------------------------------------------------------

def fraud_summary_by_type(spark, d):
    return R.fraud_summary_by_type(_alerts(spark, d))


def fraud_by_account(spark, d):
    return R.fraud_by_account(_alerts(spark, d))


def hourly_fraud_stats(spark, d):
    return R.hourly_fraud_stats(_alerts(spark, d))


def transaction_health(spark, d):
    return R.transaction_health(_alerts(spark, d), _clean(spark, d))


def total_frauds(spark, d):
    return R.total_rows(_alerts(spark, d))


def total_valid(spark, d):
    return R.total_rows(_clean(spark, d))


def recent_avg_risk(spark, d):
    return R.recent_avg_risk(_alerts(spark, d))


def frauds_per_minute(spark, d):
    return R.frauds_per_minute(_alerts(spark, d))


def fraud_distribution(spark, d):
    return R.fraud_distribution(_alerts(spark, d))


def fraud_types_last_hour(spark, d):
    return R.fraud_types_last_hour(_alerts(spark, d))


def risk_timeline(spark, d):
    return R.risk_timeline(_alerts(spark, d))


def top_accounts(spark, d):
    return R.top_accounts(_alerts(spark, d))


def fraud_by_currency(spark, d):
    return R.fraud_by_currency(_alerts(spark, d))


def fraud_stats(spark, d):
    return R.fraud_stats(_alerts(spark, d))


def valid_stats(spark, d):
    return R.valid_stats(_clean(spark, d))


def latest_alerts(spark, d):
    return R.latest_alerts(_alerts(spark, d))


def recent_frauds(spark, d):
    return R.recent_frauds(_alerts(spark, d))


def alert_risk_bands(spark, d):
    return R.alert_risk_bands(_alerts(spark, d))


def alerts_vs_clean_per_minute(spark, d):
    return R.alerts_vs_clean_per_minute(_alerts(spark, d), _clean(spark, d))


def account_risk_profile(spark, d):
    return R.account_risk_profile(_alerts(spark, d), _clean(spark, d))


def dashboard_at(spark: SparkSession, d: str, as_of_ms: int | None = None) -> DataFrame:
    """Every dashboard panel at a moment in epoch ms, by default that of the newest counter sample."""
    samples = _samples(spark, d)
    if as_of_ms is None:
        as_of_ms = samples.agg(F.max("sample_ms")).first()[0]
    return B.dashboard_at(_alerts(spark, d), _clean(spark, d), samples, as_of_ms)


def maintain_minute_rollups(spark: SparkSession, d: str) -> DataFrame:
    """Stores the figures of the alert table, and adds those of the backfill's alerts day by day."""
    path = fresh_dir(spark, "minute-rollups")
    U.add_alerts(path, _alerts(spark, d), -1)
    alerts, day = f"{path}-alerts", F.floor(F.unix_seconds("created_at") / 86_400)
    new = S.screen(_backfill(spark, d)).alerts.withColumn("day", day)
    new.write.partitionBy("day").parquet(alerts)
    new = spark.read.schema(new.schema).parquet(alerts)
    for (number,) in new.select("day").distinct().orderBy("day").collect():  # a row per day
        U.add_alerts(path, new.where(F.col("day") == number), number)
    return U.minute_figures(spark, path)


# -- sinks --------------------------------------------------------------------------

def _upserted(outputs: J.JobOutputs, name: str, start: DataFrame, rows: DataFrame) -> DataFrame:
    table = outputs.table(start.sparkSession, name)
    table.upsert(start)
    table.upsert(rows, version=0)
    return table.rows()


def upsert_clean_rows(spark: SparkSession, d: str) -> DataFrame:
    new_rows = S.clean_rows(S.flag_transactions(_backfill(spark, d)))
    return _upserted(_outputs(spark, "upsert-clean"), "valid_transactions", _clean(spark, d), new_rows)


def upsert_alert_records(spark: SparkSession, d: str) -> DataFrame:
    return _upserted(_outputs(spark, "upsert-alerts"), "fraud_records", _alerts(spark, d), S.screen(_backfill(spark, d)).alerts)


def store_results_by_date(spark: SparkSession, d: str) -> DataFrame:
    """Stores both result tables by insert date and counts what each date holds."""
    root, counts = fresh_dir(spark, "by-date"), []
    for name, table in (("fraud_records", _alerts(spark, d)), ("valid_transactions", _clean(spark, d))):
        D.store_by_date(f"{root}/{name}", table)
        counts.append(D.rows_per_date(D.read_dates(spark, f"{root}/{name}", table.schema), name))
    return counts[0].unionByName(counts[1])


def reset_result_tables(spark: SparkSession, d: str) -> DataFrame:
    """Empties both result tables and counts what is left in them."""
    outputs, left = _outputs(spark, "reset"), []
    outputs.start_from(spark, _alerts(spark, d), _clean(spark, d))
    for name in ("fraud_records", "valid_transactions"):
        table = outputs.table(spark, name)
        table.clear()
        left.append(table.rows().agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(name).alias("table_name"), "rows_after"))
    return left[0].unionByName(left[1])


def _published(spark, messages: DataFrame) -> DataFrame:
    """Writes messages to a new folder and returns them read back."""
    path = fresh_dir(spark, "messages")
    K.write_messages(messages, path)
    return K.read_messages(spark, path)


def publish_alert_messages(spark, d):
    return _published(spark, K.alert_messages(S.screen(_backfill(spark, d)).alerts))


def publish_transaction_messages(spark, d):
    return _published(spark, K.transaction_messages(_backfill(spark, d)))


def publish_clean_messages(spark, d):
    return _published(spark, K.clean_messages(S.clean_rows(S.flag_transactions(_backfill(spark, d)))))


# -- traffic metrics -------------------------------------------------------------------

def produce_counter_samples(spark, d):
    return M.produce_counter_samples(_log(spark, d))


def counter_rate(spark, d):
    return M.counter_rate(_samples(spark, d))


def throughput_by_type(spark, d):
    return M.throughput_by_type(_log(spark, d))


def anomaly_share(spark, d):
    return M.anomaly_share(_log(spark, d))


def latency_histogram(spark, d):
    return M.latency_histogram(_log(spark, d))


def latency_quantiles_from_buckets(spark, d):
    return M.latency_quantiles_from_buckets(_samples(spark, d))


def latency_quantiles_over_resets(spark, d):
    return M.latency_quantiles_over_resets(_samples(spark, d))


def latency_percentiles(spark, d):
    return M.latency_percentiles(_log(spark, d))


def latency_percentiles_approx(spark, d):
    return M.latency_percentiles_approx(_log(spark, d))


def produce_error_total(spark, d):
    return M.produce_error_total(_log(spark, d))


def queue_depth_series(spark, d):
    return M.queue_depth_series(_log(spark, d))


def interval_tps(spark, d):
    return M.interval_tps(_log(spark, d))


def throughput_from_counters(spark, d):
    return M.throughput_from_counters(_samples(spark, d))


def anomaly_share_from_counters(spark, d):
    return M.anomaly_share_from_counters(_samples(spark, d))


# -- labelled data --------------------------------------------------------------------

def inject_anomalies(spark, d, rate: float = 0.30, seed: int = 42):
    return G.inject_anomalies(_backfill(spark, d), rate, seed)


def screen_injected_traffic(spark, d, rate: float = 0.30, seed: int = 42):
    """Screens seeded traffic and reports per pattern what the screen catches."""
    return C.caught_per_pattern(G.inject_anomalies(_backfill(spark, d), rate, seed))


def inject_duplicates(spark, d, rate: float = G.DUPLICATE_RATE, seed: int = 42):
    return G.inject_duplicates(_backfill(spark, d), rate, seed)


def inject_bursts(spark, d, rate: float = 0.01, seed: int = 42):
    return G.inject_bursts(_backfill(spark, d), rate, seed).select(
        "record_id", "burst_of", "account_id", "transaction_id", "amount", "arrival_ms", "tx_type")


# -- SQL access ------------------------------------------------------------------------

def sql_screening_functions(spark: SparkSession, d: str) -> DataFrame:
    """Registers the SQL functions and report views, then screens the backfill in SQL."""
    _backfill(spark, d).createOrReplaceTempView("tx_backfill")
    register_sql(spark, _alerts(spark, d), _clean(spark, d))
    flags = spark.sql(SCREEN_WITH_SQL.format(table="tx_backfill"))
    flags.createOrReplaceTempView("screened_flags")
    return spark.sql("""
        SELECT record_id,
               risk_score(flag_missing_fields, flag_blacklisted, flag_negative_amount, flag_invalid_account_fmt,
                          flag_structuring, flag_high_amount, flag_invalid_currency, flag_suspicious_merchant,
                          flag_future_timestamp, flag_round_online, flag_late_transaction) AS risk_score,
               flag_missing_fields OR flag_blacklisted OR flag_negative_amount OR flag_invalid_account_fmt
                 OR flag_structuring OR flag_high_amount OR flag_invalid_currency OR flag_suspicious_merchant
                 OR flag_future_timestamp OR flag_round_online OR flag_late_transaction AS flagged
        FROM screened_flags""")


def compare_ranges_in_sql(spark: SparkSession, d: str) -> DataFrame:
    """Compares the alerts of the last half hour with those of the half hour before, by SQL functions over tables stored by date."""
    root, tables = fresh_dir(spark, "sql-by-date"), []
    for name, table in (("fraud_records", _alerts(spark, d)), ("valid_transactions", _clean(spark, d))):
        D.store_by_date(f"{root}/{name}", table)
        tables.append(D.read_dates(spark, f"{root}/{name}", table.schema))
    register_reports(*tables)
    end = tables[0].agg(F.max("created_at")).first()[0]
    return spark.sql(COMPARE_RANGES, {"start": end - dt.timedelta(minutes=30), "end": end})
