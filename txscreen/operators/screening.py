"""The screening job as DataFrame operators.

Pipeline (one shuffle for a whole batch):

    typed rows -> normalize -> flag (11 rules) -+- any flag  -> rule alert
                                                +- no flag   -> clean row
                                                +- eligible  -> velocity count -> > max_tx -> velocity alert

Copies of a ``record_id`` are removed inside the same shuffle that groups
rows by account and time slice for the velocity count, so a batch screen
shuffles its input once.  All rules are native expressions; no Python runs
on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.config import VELOCITY_FRAUD, ScreenConfig, number_text
from txscreen.functions import scoring
from txscreen.functions.rules import FLAG_COLUMNS, rules
from txscreen.functions.text import stamp
from txscreen.schemas import STRING_FIELDS, TRANSACTION_COLUMNS

BASE_COLUMNS = ["record_id", "arrival_ms", *TRANSACTION_COLUMNS]


def normalize(df: DataFrame) -> DataFrame:
    """Fills nulls: text with '', amount (and NaN) with 0.0, ts with 0, is_online with false."""
    fills = {c: F.coalesce(F.col(c), F.lit("")) for c in STRING_FIELDS}
    fills["amount"] = F.when(F.isnan("amount") | F.col("amount").isNull(), F.lit(0.0)).otherwise(F.col("amount"))
    fills["ts"] = F.coalesce(F.col("ts"), F.lit(0).cast("bigint"))
    fills["is_online"] = F.coalesce(F.col("is_online"), F.lit(False))
    return df.withColumns(fills)


def add_flags(df: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Adds the 11 boolean rule flags to normalized rows, in one projection."""
    return df.withColumns({r.flag: r.predicate(cfg) for r in rules()})


def flag_transactions(df: DataFrame, cfg: ScreenConfig = ScreenConfig(), dedupe: bool = True) -> DataFrame:
    """Normalized rows with their flags, one per ``record_id``."""
    if dedupe:
        df = df.dropDuplicates(["record_id"])
    return add_flags(normalize(df), cfg)


def eligible() -> Column:
    """Rows that enter the velocity count: neither missing ids nor a non-positive amount."""
    return ~F.col("flag_missing_fields") & ~F.col("flag_negative_amount")


def rule_alerts(flagged: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """One alert per flagged row, whatever the number of rules it breaks."""
    return flagged.where(scoring.any_flag()).select(
        "record_id",
        scoring.fraud_type().alias("fraud_type"),
        scoring.risk_score(cfg, "lowest").alias("risk_score"),
        scoring.risk_score(cfg, "highest").alias("risk_score_highest"),
        scoring.flag_count().alias("flag_count"),
    )


def explain_alerts(flagged: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Fraud type and reason text of each rule alert."""
    return flagged.where(scoring.any_flag()).select(
        "record_id",
        scoring.fraud_type().alias("fraud_type"),
        scoring.fraud_reason(cfg).alias("fraud_reason"),
    )


def clean_rows(flagged: DataFrame) -> DataFrame:
    """Rows no rule flags, in the shape of the clean table (city, IP and device dropped)."""
    return flagged.where(~scoring.any_flag()).select(*clean_projection())


def clean_projection() -> list[Column]:
    return [
        F.col("record_id"),
        *[F.col(c) for c in ("transaction_id", "account_id", "amount", "currency", "merchant",
                             "merchant_category", "location_country", "card_type", "is_online")],
        stamp("arrival_ms").alias("processed_at"),
        F.col("ts"),
        F.timestamp_millis(F.col("arrival_ms")).alias("created_at"),
    ]


def velocity_counts(flagged: DataFrame, cfg: ScreenConfig = ScreenConfig(),
                    keep: list[str] | None = None) -> DataFrame:
    """Trailing-window count per eligible row (see ``count_velocity``)."""
    counted = count_velocity(flagged, cfg, keep=keep)
    return counted.where(F.col("tx_count_window").isNotNull())


def count_velocity(rows: DataFrame, cfg: ScreenConfig = ScreenConfig(),
                   keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Adds ``tx_count_window`` to every row (null for ineligible rows).

    The count of a row at arrival ``t`` is the number of eligible rows of the
    same account with arrival in ``[t - window, t]``.  It is computed as the
    difference of two running counts, ``#(arrival <= t)`` minus
    ``#(arrival <= t - window - 1)``, both over frames that start at the
    partition's first row; Spark evaluates such frames incrementally, so a
    partition costs one sort and one pass however dense the traffic.

    Rows are partitioned by account and by time slice of ``bucket_ms``;
    ineligible rows, which are never counted, spread by ``record_id``.  A
    row in the last ``window`` of a slice is also sent, as context, to the
    next slice, so every row sees all rows of its window inside its own
    partition.  A busy account therefore spreads over one task per slice
    instead of landing in a single task.  Copies of a ``record_id`` are
    dropped after this shuffle, inside the same sort, as they share account,
    slice and arrival.
    """
    w_ms, b_ms = cfg.window_ms, cfg.bucket_ms
    keep = keep if keep is not None else rows.columns
    elig = eligible()
    slice_ = F.expr(f"(arrival_ms - pmod(arrival_ms, {b_ms})) div {b_ms}")
    near_end = F.col("arrival_ms") >= (slice_ + 1) * F.lit(b_ms) - F.lit(w_ms)
    shifts = F.when(elig & near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    payload = [c for c in keep if c not in ("record_id", "account_id", "arrival_ms")]
    exploded = rows.select(
        "record_id", "account_id", "arrival_ms",
        elig.alias("_eligible"),
        *payload,
        slice_.alias("_home"),
        F.explode(shifts).alias("_shift"),
    )
    exploded = exploded.withColumns({
        "_slice": F.col("_home") + F.col("_shift"),
        "_context": F.col("_shift") == 1,
    })
    # Context copies carry only what the count needs.
    exploded = exploded.select(
        "record_id", "account_id", "arrival_ms", "_eligible", "_slice", "_context",
        F.when(F.col("_eligible"), F.col("account_id")).otherwise(F.col("record_id").cast("string")).alias("_group"),
        *[F.when(~F.col("_context"), F.col(c)).alias(c) for c in payload],
    )
    parted = exploded.repartition("_group", "_slice")
    part = Window.partitionBy("_group", "_slice")
    if dedupe:
        # Copies share account, slice and arrival, so they sit next to each
        # other in this sort; all but the first are dropped from the counts.
        prev = F.lag("record_id").over(part.orderBy("arrival_ms", "record_id"))
        first = prev.isNull() | (prev != F.col("record_id"))
    else:
        first = F.lit(True)
    parted = parted.withColumn("_first", first)
    win = part.orderBy("arrival_ms")
    hits = F.count(F.when(F.col("_eligible") & F.col("_first"), 1))
    upto = hits.over(win.rangeBetween(Window.unboundedPreceding, 0))
    before = hits.over(win.rangeBetween(Window.unboundedPreceding, -(w_ms + 1)))
    counted = parted.withColumn(
        "tx_count_window", F.when(F.col("_eligible"), upto - before).cast("bigint"))
    return counted.where(~F.col("_context") & F.col("_first")).select(
        "record_id", "account_id", "arrival_ms", *payload, "tx_count_window")


def velocity_reason(cfg: ScreenConfig, count: Column) -> Column:
    return F.concat(
        F.lit("Account "), F.col("account_id"), F.lit(" made "), count.cast("string"),
        F.lit(f" transactions within {int(cfg.window_s)}s (limit={int(cfg.max_tx)})"),
    )


def velocity_alerts(counts: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Every counted row above ``max_tx`` becomes a VELOCITY_FRAUD alert; nothing is suppressed."""
    return counts.where(F.col("tx_count_window") > cfg.max_tx).select(
        "record_id", "account_id", "tx_count_window",
        F.lit(VELOCITY_FRAUD).alias("fraud_type"),
        F.lit(cfg.velocity_score).cast("int").alias("risk_score"),
        velocity_reason(cfg, F.col("tx_count_window")).alias("fraud_reason"),
    )


def alert_id(record_id: Column, branch: str) -> Column:
    """Alert id stable across runs: a UUID-shaped digest of record id and branch."""
    h = F.md5(F.concat_ws(":", record_id.cast("string"), F.lit(branch)))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


ALERT_OUTPUT = [
    "record_id", "fraud_id", "transaction_id", "account_id", "amount", "currency", "merchant",
    "fraud_type", "fraud_reason", "detected_at", "risk_score", "original_ts", "created_at",
]


def _alert_struct(branch: str, ftype: Column, reason: Column, score: Column) -> Column:
    return F.struct(
        alert_id(F.col("record_id"), branch).alias("fraud_id"),
        ftype.alias("fraud_type"),
        reason.alias("fraud_reason"),
        score.cast("int").alias("risk_score"),
    )


def screen_alerts(counted: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Rule and velocity alerts of flagged, counted rows, in the alert-table shape.

    Both branches come out of one pass: each row emits zero, one or two
    alert structs, which are then exploded (a union of the rule and
    velocity alerts that reads the rows once).
    """
    rule = F.when(scoring.any_flag(), _alert_struct(
        "rule", scoring.fraud_type(), scoring.fraud_reason(cfg), scoring.risk_score(cfg)))
    vel = F.when(F.col("tx_count_window") > cfg.max_tx, _alert_struct(
        "velocity", F.lit(VELOCITY_FRAUD), velocity_reason(cfg, F.col("tx_count_window")),
        F.lit(cfg.velocity_score)))
    alerts = F.filter(F.array(rule, vel), lambda x: x.isNotNull())
    return counted.select(
        "record_id", "transaction_id", "account_id", "amount", "currency", "merchant", "ts", "arrival_ms",
        F.explode(alerts).alias("_a"),
    ).select(
        "record_id", "_a.fraud_id", "transaction_id", "account_id", "amount", "currency", "merchant",
        "_a.fraud_type", "_a.fraud_reason",
        stamp("arrival_ms").alias("detected_at"),
        "_a.risk_score",
        F.col("ts").alias("original_ts"),
        F.timestamp_millis(F.col("arrival_ms")).alias("created_at"),
    )


@dataclass
class Screened:
    """Flagged and counted rows of one screen; alerts and clean rows derive from it."""

    rows: DataFrame
    cfg: ScreenConfig

    @property
    def alerts(self) -> DataFrame:
        return screen_alerts(self.rows, self.cfg)

    @property
    def clean(self) -> DataFrame:
        return self.rows.where(~scoring.any_flag()).select(*clean_projection())


def screen(typed: DataFrame, cfg: ScreenConfig = ScreenConfig(), dedupe: bool = True,
           carry: tuple[str, ...] = ()) -> Screened:
    """Normalizes, flags and velocity-counts typed transactions in one shuffle.

    ``typed`` has ``record_id``, ``arrival_ms`` and the 13 transaction fields;
    copies of a ``record_id`` may be present and count once.  The screened
    rows also keep the columns named in ``carry``.
    """
    flagged = add_flags(normalize(typed.select(*BASE_COLUMNS, *carry)), cfg)
    counted = count_velocity(flagged, cfg, dedupe=dedupe)
    return Screened(counted, cfg)


def velocity_counts_of(typed: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Velocity counts of typed rows, carrying only the columns the count needs."""
    need = typed.select(
        "record_id", "arrival_ms",
        F.coalesce(F.col("account_id"), F.lit("")).alias("account_id"),
        F.coalesce(F.col("transaction_id"), F.lit("")).alias("transaction_id"),
        F.when(F.isnan("amount") | F.col("amount").isNull(), F.lit(0.0)).otherwise(F.col("amount")).alias("amount"),
    ).withColumns({
        "flag_missing_fields": (F.col("transaction_id") == "") | (F.col("account_id") == ""),
        "flag_negative_amount": F.col("amount") <= 0,
    })
    return count_velocity(need.where(eligible()), cfg, keep=[]).select(
        "record_id", "account_id", "arrival_ms", "tx_count_window")


def velocity_shares(counts: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """How many counted rows of the busiest account each share of its work held.

    A share is the time slice that ``count_velocity`` hands to one task.
    """
    slice_start = F.col("arrival_ms") - F.pmod(F.col("arrival_ms"), F.lit(cfg.bucket_ms))
    shares = counts.groupBy("account_id", slice_start.alias("slice_start_ms")).agg(F.count(F.lit(1)).alias("rows"))
    busiest = shares.groupBy("account_id").agg(F.sum("rows").alias("_all")).orderBy(F.desc("_all"), "account_id").limit(1)
    return shares.join(busiest, "account_id").select("account_id", "slice_start_ms", "rows").orderBy("slice_start_ms")


def velocity_hot_accounts(counts: DataFrame, cfg: ScreenConfig = ScreenConfig(), n: int = 20) -> DataFrame:
    """Accounts with the most velocity alerts, with their peak window count (a top-k)."""
    over = F.col("tx_count_window") > cfg.max_tx
    return counts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("eligible_rows"),
        F.count_if(over).alias("velocity_alerts"),
        F.max("tx_count_window").alias("peak_count"),
        F.min(F.when(over, F.col("arrival_ms"))).alias("first_alert_ms"),
    ).orderBy(F.desc("velocity_alerts"), F.asc("account_id")).limit(n)


# -- SQL statements of the results ------------------------------------------------------------
# The screen stated in plain SQL over a table named ``tx_backfill`` (DuckDB
# dialect): one row per record, nulls filled, the eleven flags, then the
# alert type, score and velocity count.  The tests compare the operators
# with these statements.  RE2 has no Unicode ``\s``, so the white-space
# class of the blank-merchant rule is spelled out.

_BACKFILL_ROWS = "SELECT * FROM tx_backfill QUALIFY row_number() OVER (PARTITION BY record_id) = 1"

_NUMBER_TEXT_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _json_field(name: str) -> str:
    return f"json_extract_string(value, '$.{name}') AS {name}"


# Accepted messages of ``tx_wire`` decoded to typed rows, one per record.
WIRE_ROWS = f"""
SELECT record_id, epoch_ms(broker_ts) AS arrival_ms,
  {_json_field('transaction_id')}, {_json_field('account_id')},
  CASE WHEN json_type(value, '$.amount') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
         THEN json_extract(value, '$.amount')::DOUBLE
       WHEN json_type(value, '$.amount') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(value, '$.amount'), '{_NUMBER_TEXT_RE}')
         THEN TRY_CAST(json_extract_string(value, '$.amount') AS DOUBLE) END AS amount,
  {_json_field('currency')}, {_json_field('merchant')}, {_json_field('merchant_category')},
  CASE WHEN json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT', 'HUGEINT')
         THEN TRY_CAST(json_extract(value, '$.ts') AS BIGINT)
       WHEN json_type(value, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.ts'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS ts,
  {_json_field('location_country')}, {_json_field('location_city')}, {_json_field('ip_address')},
  {_json_field('device_id')}, {_json_field('card_type')},
  CASE WHEN json_type(value, '$.is_online') = 'BOOLEAN' THEN json_extract(value, '$.is_online')::BOOLEAN END AS is_online
FROM (SELECT * FROM tx_wire QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
WHERE coalesce(try(json_type(value)) = 'OBJECT', false)
"""

PARSE_WIRE_SQL = WIRE_ROWS

DEAD_LETTER_WIRE_SQL = """
SELECT record_id, "partition", "offset", msg_key, value, timezone('UTC', broker_ts) AS broker_ts
FROM (SELECT * FROM tx_wire QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
WHERE NOT coalesce(try(json_type(value)) = 'OBJECT', false)
"""


def _flagged_sql(rows: str = _BACKFILL_ROWS, high: float = 10000.0, late_ms: int = 3_600_000) -> str:
    return r"""
WITH d AS (""" + rows + r"""),
n AS (
  SELECT record_id, arrival_ms,
         coalesce(transaction_id, '') AS transaction_id, coalesce(account_id, '') AS account_id,
         CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount,
         coalesce(currency, '') AS currency, coalesce(merchant, '') AS merchant,
         coalesce(merchant_category, '') AS merchant_category, coalesce(ts, 0) AS ts,
         coalesce(location_country, '') AS location_country, coalesce(card_type, '') AS card_type,
         coalesce(is_online, false) AS is_online
  FROM d),
f AS (
  SELECT *,
    transaction_id = '' OR account_id = '' AS flag_missing_fields,
    starts_with(account_id, 'ACC_BLACKLIST_') AS flag_blacklisted,
    amount <= 0 AS flag_negative_amount,
    length(account_id) < 3 OR regexp_matches(account_id, '[ !"#$%&''()*+,/:;<=>?@\[\\\]^`{|}~]') AS flag_invalid_account_fmt,
    amount BETWEEN 9000.0 AND 9999.99 AS flag_structuring,
    amount > """ + repr(float(high)) + r""" AS flag_high_amount,
    upper(currency) NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'CAD', 'AUD', 'CHF', 'CNY', 'AED', 'IRR', 'TRY', 'SAR',
                            'SGD', 'HKD', 'NOK', 'SEK', 'DKK', 'NZD') AS flag_invalid_currency,
    regexp_full_match(merchant, '[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
      OR contains(lower(merchant), 'casino') OR contains(lower(merchant), 'gambling')
      OR contains(lower(merchant), 'lottery') OR contains(lower(merchant), 'bitcoin')
      OR contains(lower(merchant), 'crypto') OR contains(lower(merchant), 'adult')
      OR contains(lower(merchant), 'pawn') OR contains(lower(merchant), 'payday')
      OR contains(lower(merchant), 'loan shark') AS flag_suspicious_merchant,
    ts > arrival_ms + 300000 AS flag_future_timestamp,
    is_online AND amount IN (500.0, 1000.0, 2000.0, 3000.0, 5000.0, 10000.0) AS flag_round_online,
    ts < arrival_ms - """ + str(int(late_ms)) + r""" AS flag_late_transaction
  FROM n)
"""


_FLAGGED_SQL = _flagged_sql()

FLAG_TRANSACTIONS_SQL = _FLAGGED_SQL + """
SELECT record_id, flag_missing_fields, flag_blacklisted, flag_negative_amount, flag_invalid_account_fmt,
       flag_structuring, flag_high_amount, flag_invalid_currency, flag_suspicious_merchant,
       flag_future_timestamp, flag_round_online, flag_late_transaction
FROM f
"""

_ANY_FLAG = """(flag_missing_fields OR flag_blacklisted OR flag_negative_amount OR flag_invalid_account_fmt
  OR flag_structuring OR flag_high_amount OR flag_invalid_currency OR flag_suspicious_merchant
  OR flag_future_timestamp OR flag_round_online OR flag_late_transaction)"""

_SCORES = """CASE WHEN flag_missing_fields THEN 95 END, CASE WHEN flag_blacklisted THEN 100 END,
  CASE WHEN flag_negative_amount THEN 90 END, CASE WHEN flag_invalid_account_fmt THEN 85 END,
  CASE WHEN flag_structuring THEN 80 END, CASE WHEN flag_high_amount THEN 75 END,
  CASE WHEN flag_invalid_currency THEN 70 END, CASE WHEN flag_suspicious_merchant THEN 65 END,
  CASE WHEN flag_future_timestamp THEN 60 END, CASE WHEN flag_round_online THEN 55 END,
  CASE WHEN flag_late_transaction THEN 40 END"""

RULE_ALERTS_SQL = _FLAGGED_SQL + f"""
SELECT record_id,
  CASE WHEN flag_missing_fields THEN 'MISSING_REQUIRED_FIELDS' WHEN flag_blacklisted THEN 'BLACKLISTED_ACCOUNT'
       WHEN flag_negative_amount THEN 'INVALID_AMOUNT' WHEN flag_invalid_account_fmt THEN 'INVALID_ACCOUNT_FORMAT'
       WHEN flag_structuring THEN 'STRUCTURING' WHEN flag_high_amount THEN 'HIGH_AMOUNT'
       WHEN flag_invalid_currency THEN 'INVALID_CURRENCY' WHEN flag_suspicious_merchant THEN 'SUSPICIOUS_MERCHANT'
       WHEN flag_future_timestamp THEN 'FUTURE_TIMESTAMP' WHEN flag_round_online THEN 'ROUND_NUMBER_ONLINE'
       ELSE 'LATE_TRANSACTION' END AS fraud_type,
  least({_SCORES}) AS risk_score,
  greatest({_SCORES}) AS risk_score_highest,
  (flag_missing_fields::INT + flag_blacklisted::INT + flag_negative_amount::INT + flag_invalid_account_fmt::INT
   + flag_structuring::INT + flag_high_amount::INT + flag_invalid_currency::INT + flag_suspicious_merchant::INT
   + flag_future_timestamp::INT + flag_round_online::INT + flag_late_transaction::INT) AS flag_count
FROM f WHERE {_ANY_FLAG}
"""

CLEAN_ROWS_SQL = _FLAGGED_SQL + f"""
SELECT record_id, transaction_id, account_id, amount, currency, merchant, merchant_category, location_country,
       card_type, is_online, strftime(make_timestamp(arrival_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS processed_at,
       ts, make_timestamp(arrival_ms * 1000) AS created_at
FROM f WHERE NOT {_ANY_FLAG}
"""

VELOCITY_COUNTS_SQL = _FLAGGED_SQL + """
, e AS (SELECT record_id, account_id, arrival_ms FROM f WHERE NOT flag_missing_fields AND NOT flag_negative_amount)
SELECT x.record_id, x.account_id, x.arrival_ms, count(*)::BIGINT AS tx_count_window
FROM e x JOIN e y ON x.account_id = y.account_id AND y.arrival_ms BETWEEN x.arrival_ms - 60000 AND x.arrival_ms
GROUP BY x.record_id, x.account_id, x.arrival_ms
"""

VELOCITY_ALERTS_SQL = """
WITH v AS (""" + VELOCITY_COUNTS_SQL + """)
SELECT record_id, account_id, tx_count_window, 'VELOCITY_FRAUD' AS fraud_type, 85 AS risk_score,
       'Account ' || account_id || ' made ' || tx_count_window || ' transactions within 60s (limit=5)' AS fraud_reason
FROM v WHERE tx_count_window > 5
"""

VELOCITY_HOT_ACCOUNTS_SQL = """
WITH v AS (""" + VELOCITY_COUNTS_SQL + """)
SELECT account_id, count(*)::BIGINT AS eligible_rows, count(*) FILTER (WHERE tx_count_window > 5)::BIGINT AS velocity_alerts,
       max(tx_count_window) AS peak_count, min(arrival_ms) FILTER (WHERE tx_count_window > 5) AS first_alert_ms
FROM v GROUP BY account_id ORDER BY velocity_alerts DESC, account_id LIMIT 20
"""

WATCHLIST_SCREEN_SQL = """
WITH d AS (SELECT record_id, any_value(account_id) AS account_id FROM tx_backfill GROUP BY record_id),
w AS (SELECT account_id, list_sort(list_distinct(list(list_name))) AS names
      FROM account_watchlist WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT d.record_id, d.account_id,
       coalesce(len(w.names), 0) > 0 OR coalesce(starts_with(d.account_id, 'ACC_BLACKLIST_'), false) AS listed,
       coalesce(w.names, []::VARCHAR[]) AS list_names
FROM d LEFT JOIN w ON d.account_id = w.account_id
"""


def _double_text_sql(c: str) -> str:
    """SQL text of a double as Spark writes it: plain from 1e-3 to 1e7, else ``d.dddE±n``."""
    digits = (f"regexp_replace(regexp_replace(regexp_replace(regexp_replace(abs({c})::VARCHAR, '[eE].*$', ''), "
              f"'\\.', ''), '^0+', ''), '0+$', '')")
    sci = (f"(CASE WHEN {c} < 0 THEN '-' ELSE '' END) || substr({digits}, 1, 1) || '.' || "
           f"(CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END) || 'E' || "
           f"floor(log10(abs({c})))::INT::VARCHAR")
    return f"(CASE WHEN {c} = 0 OR (abs({c}) >= 0.001 AND abs({c}) < 10000000) THEN {c}::VARCHAR ELSE {sci} END)"


def _alert_id_sql(branch: str) -> str:
    h = f"md5(record_id::VARCHAR || ':{branch}')"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


def _screen_sql(rows: str = _BACKFILL_ROWS, high: float = 10000.0, late_hours: float = 1, window_s: int = 60,
                max_tx: int = 5, score: str = "least") -> str:
    amt = _double_text_sql("amount")
    unit = "hour" if float(late_hours) == 1 else "hours"
    late_text = f"Late transaction: older than {number_text(late_hours)} {unit}, ts="
    return _flagged_sql(rows, high, int(round(float(late_hours) * 3_600_000))) + f"""
, e AS (SELECT record_id, account_id, arrival_ms FROM f WHERE NOT flag_missing_fields AND NOT flag_negative_amount),
v AS (SELECT x.record_id, count(*)::BIGINT AS c
      FROM e x JOIN e y ON x.account_id = y.account_id
       AND y.arrival_ms BETWEEN x.arrival_ms - {int(window_s) * 1000} AND x.arrival_ms
      GROUP BY x.record_id),
r AS (
  SELECT f.*, v.c,
    CASE WHEN flag_missing_fields THEN 'MISSING_REQUIRED_FIELDS' WHEN flag_blacklisted THEN 'BLACKLISTED_ACCOUNT'
         WHEN flag_negative_amount THEN 'INVALID_AMOUNT' WHEN flag_invalid_account_fmt THEN 'INVALID_ACCOUNT_FORMAT'
         WHEN flag_structuring THEN 'STRUCTURING' WHEN flag_high_amount THEN 'HIGH_AMOUNT'
         WHEN flag_invalid_currency THEN 'INVALID_CURRENCY' WHEN flag_suspicious_merchant THEN 'SUSPICIOUS_MERCHANT'
         WHEN flag_future_timestamp THEN 'FUTURE_TIMESTAMP' WHEN flag_round_online THEN 'ROUND_NUMBER_ONLINE'
         WHEN flag_late_transaction THEN 'LATE_TRANSACTION' END AS rule_type,
    CASE WHEN flag_missing_fields THEN 'Missing transaction_id or account_id'
         WHEN flag_blacklisted THEN 'Blacklisted account: ' || account_id
         WHEN flag_negative_amount THEN 'Invalid amount: ' || {amt}
         WHEN flag_invalid_account_fmt THEN 'Malformed account ID: ' || account_id
         WHEN flag_structuring THEN 'Structuring: amount ' || {amt} || ' just below 10000 threshold'
         WHEN flag_high_amount THEN 'Amount ' || {amt} || ' exceeds high-value threshold of {number_text(high)}'
         WHEN flag_invalid_currency THEN 'Unknown currency code: ' || currency
         WHEN flag_suspicious_merchant THEN 'Suspicious merchant: ' || merchant
         WHEN flag_future_timestamp THEN 'Future timestamp detected: ts=' || ts::VARCHAR
         WHEN flag_round_online THEN 'Suspicious round amount ' || {amt} || ' in online transaction'
         WHEN flag_late_transaction THEN '{late_text}' || ts::VARCHAR END AS rule_reason,
    {score}({_SCORES}) AS rule_score,
    strftime(make_timestamp(arrival_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS detected_at,
    make_timestamp(arrival_ms * 1000) AS created_at
  FROM f LEFT JOIN v USING (record_id))
SELECT record_id, {_alert_id_sql('rule')} AS fraud_id, transaction_id, account_id, amount, currency, merchant,
       rule_type AS fraud_type, rule_reason AS fraud_reason, detected_at, rule_score AS risk_score,
       ts AS original_ts, created_at
FROM r WHERE rule_type IS NOT NULL
UNION ALL
SELECT record_id, {_alert_id_sql('velocity')}, transaction_id, account_id, amount, currency, merchant,
       'VELOCITY_FRAUD', 'Account ' || account_id || ' made ' || c::VARCHAR
         || ' transactions within {int(window_s)}s (limit={int(max_tx)})',
       detected_at, 85, ts, created_at
FROM r WHERE c > {int(max_tx)}
"""


SCREEN_BACKFILL_SQL = _screen_sql()

SCREEN_BACKFILL_CUSTOM_SETTINGS_SQL = _screen_sql(high=5000, late_hours=2, window_s=30, max_tx=3)

SCREEN_WIRE_BATCH_SQL = _screen_sql(WIRE_ROWS)

SCREEN_BACKFILL_HIGHEST_MODE_SQL = _screen_sql(score="greatest")

VELOCITY_COUNTS_SKEWED_SQL = VELOCITY_COUNTS_SQL.replace("tx_backfill", "tx_backfill_skewed")

EXPLAIN_RULE_ALERTS_SQL = ("SELECT record_id, fraud_type, fraud_reason FROM (" + SCREEN_BACKFILL_SQL
                           + ") WHERE fraud_type <> 'VELOCITY_FRAUD'")

BACKFILL_ALERT_SUMMARY_SQL = """
SELECT fraud_type, count(*)::BIGINT AS total_frauds, avg(risk_score) AS avg_risk_score,
       max(risk_score) AS max_risk_score, sum(abs(amount)) AS total_amount_blocked,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (""" + SCREEN_BACKFILL_SQL + """) GROUP BY fraud_type ORDER BY total_frauds DESC, fraud_type
"""

SINK_WIDTH_VIOLATIONS_SQL = """
WITH a AS (""" + SCREEN_BACKFILL_SQL + """),
c AS (""" + CLEAN_ROWS_SQL + """),
lens AS (
  SELECT record_id, 'fraud_records' AS table_name, fraud_type, k.column_name, k.length, k.width
  FROM a, (VALUES ('transaction_id', length(a.transaction_id), 36), ('account_id', length(a.account_id), 100),
                  ('currency', length(a.currency), 10), ('merchant', length(a.merchant), 255),
                  ('fraud_type', length(a.fraud_type), 50), ('detected_at', length(a.detected_at), 50))
       AS k(column_name, length, width)
  UNION ALL
  SELECT record_id, 'valid_transactions', 'CLEAN', k.column_name, k.length, k.width
  FROM c, (VALUES ('transaction_id', length(c.transaction_id), 36), ('account_id', length(c.account_id), 100),
                  ('currency', length(c.currency), 10), ('merchant', length(c.merchant), 255),
                  ('merchant_category', length(c.merchant_category), 100),
                  ('location_country', length(c.location_country), 10), ('card_type', length(c.card_type), 20),
                  ('processed_at', length(c.processed_at), 50)) AS k(column_name, length, width))
SELECT record_id, table_name, fraud_type, column_name, length::INT AS length FROM lens WHERE length > width
"""

UPSERT_CLEAN_ROWS_SQL = """
WITH c AS (""" + CLEAN_ROWS_SQL + """),
latest AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY transaction_id
                                                     ORDER BY created_at DESC, record_id DESC) = 1),
first AS (SELECT transaction_id, min(created_at) AS first_at FROM c GROUP BY transaction_id)
SELECT coalesce(n.transaction_id, v.transaction_id) AS transaction_id,
       CASE WHEN n.transaction_id IS NULL THEN v.account_id ELSE n.account_id END AS account_id,
       CASE WHEN n.transaction_id IS NULL THEN v.amount ELSE n.amount END AS amount,
       CASE WHEN n.transaction_id IS NULL THEN v.currency ELSE n.currency END AS currency,
       CASE WHEN n.transaction_id IS NULL THEN v.merchant ELSE n.merchant END AS merchant,
       CASE WHEN n.transaction_id IS NULL THEN v.merchant_category ELSE n.merchant_category END AS merchant_category,
       CASE WHEN n.transaction_id IS NULL THEN v.location_country ELSE n.location_country END AS location_country,
       CASE WHEN n.transaction_id IS NULL THEN v.card_type ELSE n.card_type END AS card_type,
       CASE WHEN n.transaction_id IS NULL THEN v.is_online ELSE n.is_online END AS is_online,
       CASE WHEN n.transaction_id IS NULL THEN v.processed_at ELSE n.processed_at END AS processed_at,
       CASE WHEN n.transaction_id IS NULL THEN v.ts ELSE n.ts END AS ts,
       CASE WHEN v.transaction_id IS NOT NULL THEN timezone('UTC', v.created_at) ELSE fi.first_at END AS created_at
FROM valid_transactions v
FULL OUTER JOIN latest n ON v.transaction_id = n.transaction_id
LEFT JOIN first fi ON fi.transaction_id = n.transaction_id
"""

UPSERT_ALERT_RECORDS_SQL = """
WITH n AS (""" + SCREEN_BACKFILL_SQL + """)
SELECT coalesce(n.fraud_id, o.fraud_id) AS fraud_id,
       CASE WHEN n.fraud_id IS NULL THEN o.transaction_id ELSE n.transaction_id END AS transaction_id,
       CASE WHEN n.fraud_id IS NULL THEN o.account_id ELSE n.account_id END AS account_id,
       CASE WHEN n.fraud_id IS NULL THEN o.amount ELSE n.amount END AS amount,
       CASE WHEN n.fraud_id IS NULL THEN o.currency ELSE n.currency END AS currency,
       CASE WHEN n.fraud_id IS NULL THEN o.merchant ELSE n.merchant END AS merchant,
       CASE WHEN n.fraud_id IS NULL THEN o.fraud_type ELSE n.fraud_type END AS fraud_type,
       CASE WHEN n.fraud_id IS NULL THEN o.fraud_reason ELSE n.fraud_reason END AS fraud_reason,
       CASE WHEN n.fraud_id IS NULL THEN o.detected_at ELSE n.detected_at END AS detected_at,
       CASE WHEN n.fraud_id IS NULL THEN o.risk_score ELSE n.risk_score END AS risk_score,
       CASE WHEN n.fraud_id IS NULL THEN o.original_ts ELSE n.original_ts END AS original_ts,
       CASE WHEN o.fraud_id IS NOT NULL THEN timezone('UTC', o.created_at) ELSE n.created_at END AS created_at
FROM fraud_records o FULL OUTER JOIN n ON o.fraud_id = n.fraud_id
"""
