"""The eleven per-row screening rules as native column expressions.

Each rule is a ``Rule``: the flag column it sets, the fraud type it gives,
its risk score and a builder of its human-readable reason.  ``rules()``
returns them in classification priority order; the fraud type of a row is
the first rule that fires.  All predicates assume ``normalize`` has filled
nulls, so a flag is never null.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from txscreen.config import ScreenConfig, number_text
from txscreen.functions.text import col, double_text

# ASCII punctuation other than '-', '.' and '_', plus the space: characters
# that make an account id malformed.
MALFORMED_ACCOUNT_CHARS = r"[ !\"#$%&'()*+,/:;<=>?@\[\\\]^`{|}~]"

# A merchant made only of Unicode white space or the separators U+001C-U+001F.
BLANK_TEXT = r"(?U)^[\s\x{1c}-\x{1f}]*\z"


def missing_fields(transaction_id="transaction_id", account_id="account_id") -> Column:
    return (col(transaction_id) == "") | (col(account_id) == "")


def blacklisted(account_id="account_id", cfg: ScreenConfig = ScreenConfig()) -> Column:
    a = col(account_id)
    listed = a.startswith(cfg.blacklist_prefix)
    if cfg.blacklist:
        listed = listed | a.isin(list(cfg.blacklist))
    return listed


def negative_amount(amount="amount") -> Column:
    return col(amount) <= 0


def invalid_account_format(account_id="account_id", cfg: ScreenConfig = ScreenConfig()) -> Column:
    a = col(account_id)
    return (F.length(a) < cfg.min_account_length) | a.rlike(MALFORMED_ACCOUNT_CHARS)


def structuring(amount="amount", cfg: ScreenConfig = ScreenConfig()) -> Column:
    return col(amount).between(cfg.structuring_low, cfg.structuring_high)


def high_amount(amount="amount", cfg: ScreenConfig = ScreenConfig()) -> Column:
    return col(amount) > F.lit(float(cfg.high_amount))


def invalid_currency(currency="currency", cfg: ScreenConfig = ScreenConfig()) -> Column:
    return ~F.upper(col(currency)).isin(list(cfg.valid_currencies))


def suspicious_merchant(merchant="merchant", cfg: ScreenConfig = ScreenConfig()) -> Column:
    m = col(merchant)
    lowered = F.lower(m)
    hit = m.rlike(BLANK_TEXT)
    for k in cfg.suspicious_keywords:
        hit = hit | lowered.contains(k)
    return hit


def future_timestamp(ts="ts", now="arrival_ms", cfg: ScreenConfig = ScreenConfig()) -> Column:
    return col(ts) > col(now) + F.lit(cfg.future_ms)


def round_online(amount="amount", is_online="is_online", cfg: ScreenConfig = ScreenConfig()) -> Column:
    return col(is_online) & col(amount).isin([float(x) for x in cfg.round_amounts])


def late_transaction(ts="ts", now="arrival_ms", cfg: ScreenConfig = ScreenConfig()) -> Column:
    # Written as ts < now - span so that a hostile ts cannot overflow.
    return col(ts) < col(now) - F.lit(cfg.late_ms)


@dataclass(frozen=True)
class Rule:
    flag: str
    fraud_type: str
    predicate: Callable[[ScreenConfig], Column]
    reason: Callable[[ScreenConfig], Column]


def _late_reason(cfg: ScreenConfig) -> Column:
    unit = "hour" if float(cfg.late_hours) == 1 else "hours"
    return F.concat(
        F.lit(f"Late transaction: older than {number_text(cfg.late_hours)} {unit}, ts="),
        F.col("ts").cast("string"),
    )


def rules() -> list[Rule]:
    """The row rules in classification priority order."""
    return [
        Rule("flag_missing_fields", "MISSING_REQUIRED_FIELDS",
             lambda c: missing_fields(),
             lambda c: F.lit("Missing transaction_id or account_id")),
        Rule("flag_blacklisted", "BLACKLISTED_ACCOUNT",
             lambda c: blacklisted(cfg=c),
             lambda c: F.concat(F.lit("Blacklisted account: "), F.col("account_id"))),
        Rule("flag_negative_amount", "INVALID_AMOUNT",
             lambda c: negative_amount(),
             lambda c: F.concat(F.lit("Invalid amount: "), double_text("amount"))),
        Rule("flag_invalid_account_fmt", "INVALID_ACCOUNT_FORMAT",
             lambda c: invalid_account_format(cfg=c),
             lambda c: F.concat(F.lit("Malformed account ID: "), F.col("account_id"))),
        Rule("flag_structuring", "STRUCTURING",
             lambda c: structuring(cfg=c),
             lambda c: F.concat(F.lit("Structuring: amount "), double_text("amount"),
                                F.lit(" just below 10000 threshold"))),
        Rule("flag_high_amount", "HIGH_AMOUNT",
             lambda c: high_amount(cfg=c),
             lambda c: F.concat(F.lit("Amount "), double_text("amount"),
                                F.lit(f" exceeds high-value threshold of {number_text(c.high_amount)}"))),
        Rule("flag_invalid_currency", "INVALID_CURRENCY",
             lambda c: invalid_currency(cfg=c),
             lambda c: F.concat(F.lit("Unknown currency code: "), F.col("currency"))),
        Rule("flag_suspicious_merchant", "SUSPICIOUS_MERCHANT",
             lambda c: suspicious_merchant(cfg=c),
             lambda c: F.concat(F.lit("Suspicious merchant: "), F.col("merchant"))),
        Rule("flag_future_timestamp", "FUTURE_TIMESTAMP",
             lambda c: future_timestamp(cfg=c),
             lambda c: F.concat(F.lit("Future timestamp detected: ts="), F.col("ts").cast("string"))),
        Rule("flag_round_online", "ROUND_NUMBER_ONLINE",
             lambda c: round_online(cfg=c),
             lambda c: F.concat(F.lit("Suspicious round amount "), double_text("amount"),
                                F.lit(" in online transaction"))),
        Rule("flag_late_transaction", "LATE_TRANSACTION",
             lambda c: late_transaction(cfg=c),
             _late_reason),
    ]


FLAG_COLUMNS = [r.flag for r in rules()]
RULE_TYPES = [r.fraud_type for r in rules()]
