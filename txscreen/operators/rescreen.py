"""Alerts for stored clean rows that the rules of today flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.config import ScreenConfig
from txscreen.functions import scoring
from txscreen.functions.text import stamp
from txscreen.operators import screening as S
from txscreen.schemas import STRING_FIELDS


def late_alert_id() -> Column:
    """Id of the alert that a clean row gets afterwards; the same each time."""
    return S.alert_id(F.col("transaction_id"), "rescreen")


def late_alerts(clean: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """One alert, in the alert-table shape, for each row of the clean table that any row rule flags.

    "Now" is when the row was processed, or inserted if that text can't be
    read. If both are unknown, the rules on time don't fire: their flags are
    null, which counts as unset. Velocity plays no part.
    """
    processed = F.try_to_timestamp(F.concat("processed_at", F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ss.SSSZ"))
    rows = clean.withColumns({"arrival_ms": F.unix_millis(F.coalesce(processed, "created_at")),
                              **{c: F.lit("") for c in STRING_FIELDS if c not in clean.columns}})
    flagged = S.add_flags(S.normalize(rows), cfg).where(scoring.any_flag())
    return flagged.select(
        late_alert_id().alias("fraud_id"), "transaction_id", "account_id", "amount", "currency", "merchant",
        scoring.fraud_type().alias("fraud_type"), scoring.fraud_reason(cfg).alias("fraud_reason"), stamp("arrival_ms").alias("detected_at"),
        scoring.risk_score(cfg).alias("risk_score"), F.col("ts").alias("original_ts"), "created_at")


# The moved rows stated in plain SQL over ``valid_transactions`` (DuckDB dialect), used by the tests.
RESCREEN_CLEAN_TABLE_SQL = f"""
SELECT transaction_id, account_id, amount, currency, merchant, fraud_type, fraud_reason, risk_score, original_ts
FROM ({S._screen_sql('''SELECT *, transaction_id AS record_id,
  coalesce(epoch_ms(try_strptime(processed_at, '%Y-%m-%d %H:%M:%S.%g')), epoch_ms(created_at)) AS arrival_ms FROM valid_transactions''')})
WHERE fraud_type <> 'VELOCITY_FRAUD'
"""
