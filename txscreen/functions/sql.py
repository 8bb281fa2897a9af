"""SQL access: the rule predicates and score as SQL functions, the reports as views.

``register_sql`` creates temporary SQL functions (bodies are SQL
expressions, so they stay native and inlinable) and temporary views of the
four standing reports, for users who work in ``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscreen.config import ScreenConfig, number_text
from txscreen.functions.rules import BLANK_TEXT, MALFORMED_ACCOUNT_CHARS


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _list(values) -> str:
    return ", ".join(_quote(v) if isinstance(v, str) else repr(float(v)) for v in values)


def function_definitions(cfg: ScreenConfig = ScreenConfig()) -> dict[str, str]:
    """Name -> ``CREATE TEMPORARY FUNCTION`` statement."""
    kw = " OR ".join(f"contains(lower(merchant), {_quote(k)})" for k in cfg.suspicious_keywords)
    scores = cfg.scores
    order = ["MISSING_REQUIRED_FIELDS", "BLACKLISTED_ACCOUNT", "INVALID_AMOUNT", "INVALID_ACCOUNT_FORMAT",
             "STRUCTURING", "HIGH_AMOUNT", "INVALID_CURRENCY", "SUSPICIOUS_MERCHANT", "FUTURE_TIMESTAMP",
             "ROUND_NUMBER_ONLINE", "LATE_TRANSACTION"]
    args = ", ".join(f"f{i + 1} BOOLEAN" for i in range(11))
    parts = ", ".join(f"CASE WHEN f{i + 1} THEN {scores[t]} END" for i, t in enumerate(order))
    fold = "least" if cfg.score_mode == "lowest" else "greatest"
    return {
        "is_blacklisted": "CREATE OR REPLACE TEMPORARY FUNCTION is_blacklisted(account_id STRING) RETURNS BOOLEAN "
                          f"RETURN coalesce(startswith(account_id, {_quote(cfg.blacklist_prefix)})"
                          + (f" OR account_id IN ({_list(cfg.blacklist)})" if cfg.blacklist else "") + ", false)",
        "is_valid_currency": "CREATE OR REPLACE TEMPORARY FUNCTION is_valid_currency(currency STRING) RETURNS BOOLEAN "
                             f"RETURN coalesce(upper(currency) IN ({_list(cfg.valid_currencies)}), false)",
        "is_suspicious_merchant": "CREATE OR REPLACE TEMPORARY FUNCTION is_suspicious_merchant(merchant STRING) "
                                  "RETURNS BOOLEAN RETURN merchant IS NULL OR merchant RLIKE "
                                  f"{_quote(BLANK_TEXT)} OR {kw}",
        "is_late_transaction": "CREATE OR REPLACE TEMPORARY FUNCTION is_late_transaction(ts BIGINT, now_ms BIGINT) "
                               f"RETURNS BOOLEAN RETURN coalesce(ts, 0) < now_ms - {cfg.late_ms}",
        "is_future_timestamp": "CREATE OR REPLACE TEMPORARY FUNCTION is_future_timestamp(ts BIGINT, now_ms BIGINT) "
                               f"RETURNS BOOLEAN RETURN coalesce(ts > now_ms + {cfg.future_ms}, false)",
        "is_round_amount": "CREATE OR REPLACE TEMPORARY FUNCTION is_round_amount(amount DOUBLE) RETURNS BOOLEAN "
                           f"RETURN coalesce(amount IN ({_list(cfg.round_amounts)}), false)",
        "is_invalid_account_format": "CREATE OR REPLACE TEMPORARY FUNCTION is_invalid_account_format(account_id STRING) "
                                     f"RETURNS BOOLEAN RETURN account_id IS NULL OR length(account_id) < "
                                     f"{cfg.min_account_length} OR account_id RLIKE {_quote(MALFORMED_ACCOUNT_CHARS)}",
        "risk_score": f"CREATE OR REPLACE TEMPORARY FUNCTION risk_score({args}) RETURNS INT "
                      f"RETURN coalesce({fold}({parts}), 0)",
        "high_amount_threshold": "CREATE OR REPLACE TEMPORARY FUNCTION high_amount_threshold() RETURNS DOUBLE "
                                 f"RETURN {number_text(cfg.high_amount)}D",
    }


def register_sql(spark: SparkSession, alerts: DataFrame | None = None, clean: DataFrame | None = None,
                 cfg: ScreenConfig = ScreenConfig(), as_of=None) -> list[str]:
    """Registers the SQL functions and, given the result tables, the report views."""
    for stmt in function_definitions(cfg).values():
        spark.sql(stmt)
    names = list(function_definitions(cfg))
    if alerts is not None:
        from txscreen.operators import reports as R

        views = {
            "fraud_summary_by_type": R.fraud_summary_by_type(alerts),
            "fraud_by_account": R.fraud_by_account(alerts),
            "hourly_fraud_stats": R.hourly_fraud_stats(alerts, as_of),
        }
        if clean is not None:
            views["transaction_health"] = R.transaction_health(alerts, clean, as_of)
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        names += list(views)
    return names


def report_functions(dated: bool = False) -> dict[str, str]:
    """Name -> statement that lets SQL text call a time-bound report with times of its own, as in
    ``SELECT * FROM frauds_per_minute(TIMESTAMP '...', TIMESTAMP '...')``.

    The reports read views named ``fraud_records`` and ``valid_transactions``.
    With ``dated``, these are stored by UTC date of insert, and a call reads only the dates it needs.
    """
    def since(start: str) -> str:
        date = f" AND created_date >= date_from_unix_date(CAST(floor(unix_seconds({start}) / 86400) AS INT))" if dated else ""
        return f"created_at >= {start}{date}"

    def between(start: str, end: str) -> str:
        date = f" AND created_date <= date_from_unix_date(CAST(floor(unix_seconds({end}) / 86400) AS INT))" if dated else ""
        return f"{since(start)} AND created_at <= {end}{date}"

    bodies = {
        "frauds_per_minute(range_start TIMESTAMP, range_end TIMESTAMP)": (
            "time TIMESTAMP, metric STRING, value BIGINT",
            f"SELECT date_trunc('minute', created_at), fraud_type, count(*) FROM fraud_records WHERE {between('range_start', 'range_end')} GROUP BY ALL"),
        "risk_timeline(range_start TIMESTAMP, range_end TIMESTAMP)": (
            "time TIMESTAMP, avg_risk DOUBLE, max_risk INT, min_risk INT",
            "SELECT date_trunc('minute', created_at), avg(risk_score), max(risk_score), min(risk_score) FROM fraud_records "
            f"WHERE {between('range_start', 'range_end')} GROUP BY ALL"),
        "hourly_fraud_stats(as_of TIMESTAMP)": (
            "minute_bucket TIMESTAMP, fraud_count BIGINT, unique_accounts BIGINT, avg_risk DOUBLE, amount_blocked DOUBLE",
            "SELECT date_trunc('minute', created_at), count(*), count(DISTINCT account_id), avg(risk_score), sum(abs(amount)) FROM fraud_records "
            f"WHERE {since('as_of - INTERVAL 24 HOURS')} GROUP BY ALL"),
        "transaction_health(as_of TIMESTAMP)": (
            "frauds_last_hour BIGINT, valid_last_hour BIGINT, avg_risk_last_hour DOUBLE, last_fraud_detected TIMESTAMP",
            "SELECT coalesce(sum(alert), 0), coalesce(sum(clean), 0), avg(risk), max(at) FROM ("
            f"SELECT 1 AS alert, 0 AS clean, risk_score AS risk, created_at AS at FROM fraud_records WHERE {since('as_of - INTERVAL 1 HOUR')} "
            f"UNION ALL SELECT 0, 1, NULL, NULL FROM valid_transactions WHERE {since('as_of - INTERVAL 1 HOUR')} "
            "UNION ALL SELECT 0, 0, NULL, max(created_at) FROM fraud_records)"),
        "recent_avg_risk(as_of TIMESTAMP)": (
            "avg_risk DOUBLE, band INT",
            "SELECT a, CASE WHEN a >= 80 THEN 2 WHEN a >= 50 THEN 1 WHEN a IS NOT NULL THEN 0 END FROM ("
            "SELECT CAST(round(CAST(sum(risk_score) AS DECIMAL(20, 0)) / count(risk_score), 1) AS DOUBLE) AS a FROM fraud_records "
            f"WHERE {since('as_of - INTERVAL 5 MINUTES')})"),
        "fraud_types_last_hour(as_of TIMESTAMP)": (
            "metric STRING, value BIGINT",
            f"SELECT fraud_type, count(*) FROM fraud_records WHERE {since('as_of - INTERVAL 1 HOUR')} GROUP BY ALL"),
    }
    return {head.split("(")[0]: f"CREATE OR REPLACE TEMPORARY FUNCTION {head} RETURNS TABLE({columns}) RETURN {body}"
            for head, (columns, body) in bodies.items()}


def register_reports(alerts: DataFrame, clean: DataFrame) -> None:
    """Registers the result tables and the functions of ``report_functions`` over them."""
    alerts.createOrReplaceTempView("fraud_records")
    clean.createOrReplaceTempView("valid_transactions")
    for statement in report_functions("created_date" in alerts.columns and "created_date" in clean.columns).values():
        alerts.sparkSession.sql(statement)


COMPARE_RANGES = """
SELECT fraud_type, sum(current) AS current_count, sum(previous) AS previous_count, sum(current) - sum(previous) AS change
FROM (SELECT metric AS fraud_type, value AS current, 0 AS previous FROM frauds_per_minute(:start, :end)
      UNION ALL SELECT metric, 0, value FROM frauds_per_minute(:start - INTERVAL 30 MINUTES, :start))
GROUP BY fraud_type
"""

COMPARE_RANGES_SQL = """
WITH e AS (SELECT max(created_at) AS t FROM fraud_records),
r AS (SELECT fraud_type, created_at BETWEEN t - INTERVAL 30 MINUTE AND t AS c, created_at BETWEEN t - INTERVAL 60 MINUTE AND t - INTERVAL 30 MINUTE AS p
      FROM fraud_records, e)
SELECT fraud_type, count(*) FILTER (WHERE c)::BIGINT AS current_count, count(*) FILTER (WHERE p)::BIGINT AS previous_count,
       (count(*) FILTER (WHERE c) - count(*) FILTER (WHERE p))::BIGINT AS change
FROM r WHERE c OR p GROUP BY fraud_type
"""


SCREEN_WITH_SQL = """
SELECT record_id,
       coalesce(transaction_id, '') = '' OR coalesce(account_id, '') = '' AS flag_missing_fields,
       is_blacklisted(coalesce(account_id, '')) AS flag_blacklisted,
       coalesce(nanvl(amount, 0D), 0D) <= 0 AS flag_negative_amount,
       is_invalid_account_format(coalesce(account_id, '')) AS flag_invalid_account_fmt,
       coalesce(nanvl(amount, 0D), 0D) BETWEEN 9000 AND 9999.99 AS flag_structuring,
       coalesce(nanvl(amount, 0D), 0D) > high_amount_threshold() AS flag_high_amount,
       NOT is_valid_currency(coalesce(currency, '')) AS flag_invalid_currency,
       is_suspicious_merchant(coalesce(merchant, '')) AS flag_suspicious_merchant,
       is_future_timestamp(coalesce(ts, 0), arrival_ms) AS flag_future_timestamp,
       coalesce(is_online, false) AND is_round_amount(coalesce(nanvl(amount, 0D), 0D)) AS flag_round_online,
       is_late_transaction(ts, arrival_ms) AS flag_late_transaction
FROM (SELECT DISTINCT * FROM {table})
"""
