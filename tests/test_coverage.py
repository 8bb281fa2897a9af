"""What the screen catches of seeded traffic."""

from __future__ import annotations

import os

from txscreen.plans import jobs

ALWAYS_CAUGHT = ["HIGH_AMOUNT", "NEGATIVE_AMOUNT", "ZERO_AMOUNT", "LATE_TRANSACTION", "INVALID_CURRENCY", "MISSING_FIELDS",
                 "BLACKLISTED_ACCOUNT", "STRUCTURING", "SUSPICIOUS_MERCHANT", "ROUND_NUMBER", "INVALID_ACCOUNT_FMT"]


def test_certain_patterns_are_always_caught(spark, sf001):
    got = {r.tx_type: r for r in jobs.screen_injected_traffic(spark, sf001).collect()}
    tx = spark.read.parquet(os.path.join(sf001, "tx_backfill.parquet"))
    assert sum(r.transactions for r in got.values()) == tx.select("record_id").distinct().count()
    for name in ALWAYS_CAUGHT:
        assert got[name].rule_alerts == got[name].transactions > 0 and got[name].missed == 0, name
    assert got["normal"].missed > 0
