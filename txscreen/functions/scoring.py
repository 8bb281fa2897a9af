"""Folds over the rule list: fraud type, reason, risk score and flag count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txscreen.config import ScreenConfig
from txscreen.functions.rules import rules


def any_flag() -> Column:
    out = F.lit(False)
    for r in rules():
        out = out | F.col(r.flag)
    return out


def fraud_type() -> Column:
    """Type of the first rule that fires, in priority order; null if none."""
    out = None
    for r in rules():
        out = F.when(F.col(r.flag), F.lit(r.fraud_type)) if out is None else out.when(F.col(r.flag), F.lit(r.fraud_type))
    return out


def fraud_reason(cfg: ScreenConfig = ScreenConfig()) -> Column:
    """Message of the rule that set the fraud type."""
    out = None
    for r in rules():
        msg = r.reason(cfg)
        out = F.when(F.col(r.flag), msg) if out is None else out.when(F.col(r.flag), msg)
    return out


def risk_score(cfg: ScreenConfig = ScreenConfig(), mode: str | None = None) -> Column:
    """One score from the fired rules, 0 when none fires.

    ``lowest`` keeps the smallest fired score (what the alert table has
    always held); ``highest`` the largest.  ``greatest``/``least`` skip nulls.
    """
    mode = mode or cfg.score_mode
    parts = [F.when(F.col(r.flag), F.lit(cfg.scores[r.fraud_type])) for r in rules()]
    fold = F.least if mode == "lowest" else F.greatest
    return F.coalesce(fold(*parts), F.lit(0)).cast("int")


def flag_count() -> Column:
    total = F.lit(0)
    for r in rules():
        total = total + F.col(r.flag).cast("int")
    return total.cast("int")
