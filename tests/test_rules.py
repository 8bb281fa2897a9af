"""Boundary cases of the row rules, the alert type, the score in both modes and the clean split.

Rows are built in the test; each changes one clean base row.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txscreen.config import ScreenConfig
from txscreen.functions.rules import FLAG_COLUMNS
from txscreen.operators import screening as S
from txscreen.schemas import TYPED_TRANSACTION

NOW = 1_772_409_600_000
BASE = dict(transaction_id="t1", account_id="ACC_000001", amount=25.0, currency="USD", merchant="Corner Shop",
            merchant_category="grocery", ts=NOW, location_country="US", location_city="Town",
            ip_address="10.0.0.1", device_id="DEV_100001", card_type="VISA", is_online=False)

# (change, expected fraud type or None for clean, lowest score, highest score)
CASES = [
    ({}, None, None, None),
    ({"amount": 0.0}, "INVALID_AMOUNT", 90, 90),
    ({"amount": -0.01}, "INVALID_AMOUNT", 90, 90),
    ({"amount": None}, "INVALID_AMOUNT", 90, 90),
    ({"amount": float("nan")}, "INVALID_AMOUNT", 90, 90),
    ({"amount": 8999.99}, None, None, None),
    ({"amount": 9999.995}, None, None, None),
    ({"amount": 10000.0}, None, None, None),
    ({"amount": 9000.0}, "STRUCTURING", 80, 80),
    ({"amount": 9999.99}, "STRUCTURING", 80, 80),
    ({"amount": 10000.01}, "HIGH_AMOUNT", 75, 75),
    ({"amount": 500.0, "is_online": True}, "ROUND_NUMBER_ONLINE", 55, 55),
    ({"amount": 10000.0, "is_online": True}, "ROUND_NUMBER_ONLINE", 55, 55),
    ({"amount": 4000.0, "is_online": True}, None, None, None),
    ({"currency": "usd"}, None, None, None),
    ({"currency": "INR"}, "INVALID_CURRENCY", 70, 70),
    ({"currency": "USD "}, "INVALID_CURRENCY", 70, 70),
    ({"currency": None}, "INVALID_CURRENCY", 70, 70),
    ({"merchant": None}, "SUSPICIOUS_MERCHANT", 65, 65),
    ({"merchant": "\t"}, "SUSPICIOUS_MERCHANT", 65, 65),
    ({"merchant": " \x1c "}, "SUSPICIOUS_MERCHANT", 65, 65),
    ({"merchant": "Spawn Games"}, "SUSPICIOUS_MERCHANT", 65, 65),
    ({"merchant_category": "gambling"}, None, None, None),
    ({"transaction_id": None}, "MISSING_REQUIRED_FIELDS", 95, 95),
    ({"transaction_id": ""}, "MISSING_REQUIRED_FIELDS", 95, 95),
    ({"account_id": None}, "MISSING_REQUIRED_FIELDS", 85, 95),
    ({"account_id": ""}, "MISSING_REQUIRED_FIELDS", 85, 95),
    ({"account_id": "AB"}, "INVALID_ACCOUNT_FORMAT", 85, 85),
    ({"account_id": "ACC 1"}, "INVALID_ACCOUNT_FORMAT", 85, 85),
    ({"account_id": "a.b-c"}, None, None, None),
    ({"account_id": "acc_blacklist_001"}, None, None, None),
    ({"account_id": "ACC_BLACKLIST_999"}, "BLACKLISTED_ACCOUNT", 100, 100),
    ({"account_id": "ACC_BLACKLIST_001", "transaction_id": ""}, "MISSING_REQUIRED_FIELDS", 95, 100),
    ({"account_id": "ACC_BLACKLIST_001", "ts": NOW - 7_200_000}, "BLACKLISTED_ACCOUNT", 40, 100),
    ({"ts": NOW - 3_600_000}, None, None, None),
    ({"ts": NOW + 300_000}, None, None, None),
    ({"ts": NOW - 3_600_001}, "LATE_TRANSACTION", 40, 40),
    ({"ts": None}, "LATE_TRANSACTION", 40, 40),
    ({"ts": NOW + 300_001}, "FUTURE_TIMESTAMP", 60, 60),
    ({k: None for k in BASE}, "MISSING_REQUIRED_FIELDS", 40, 95),
]


@pytest.fixture(scope="module")
def flagged(spark):
    rows = []
    for i, (change, *_rest) in enumerate(CASES):
        r = dict(BASE, **change)
        rows.append((i, NOW, *[r[c] for c in BASE]))
    df = spark.createDataFrame(rows, TYPED_TRANSACTION)
    return S.flag_transactions(df)


def test_flags_never_null(flagged):
    nulls = flagged.select([F.count_if(F.col(c).isNull()).alias(c) for c in FLAG_COLUMNS]).first()
    assert all(v == 0 for v in nulls)


def test_type_and_scores(flagged):
    got = {r.record_id: r for r in S.rule_alerts(flagged).collect()}
    for i, (change, ftype, low, high) in enumerate(CASES):
        if ftype is None:
            assert i not in got, change
        else:
            assert (got[i].fraud_type, got[i].risk_score, got[i].risk_score_highest) == (ftype, low, high), change


def test_rule_alerts_and_clean_rows_partition_the_input(flagged):
    alerts = {r.record_id for r in S.rule_alerts(flagged).collect()}
    clean = {r.record_id for r in S.clean_rows(flagged).collect()}
    assert not alerts & clean
    assert alerts | clean == set(range(len(CASES)))


def test_reasons_follow_settings(spark):
    cfg = ScreenConfig(high_amount=5000, late_hours=2)
    rows = [(1, NOW, *[dict(BASE, amount=6000.5)[c] for c in BASE]),
            (2, NOW, *[dict(BASE, ts=NOW - 3 * 3_600_000)[c] for c in BASE]),
            (3, NOW, *[dict(BASE, amount=-12.0)[c] for c in BASE]),
            (4, NOW, *[dict(BASE, amount=12345678.0)[c] for c in BASE])]
    flagged = S.flag_transactions(spark.createDataFrame(rows, TYPED_TRANSACTION), cfg)
    got = {r.record_id: r.fraud_reason for r in S.explain_alerts(flagged, cfg).collect()}
    assert got[1] == "Amount 6000.5 exceeds high-value threshold of 5000"
    assert got[2] == f"Late transaction: older than 2 hours, ts={NOW - 3 * 3_600_000}"
    assert got[3] == "Invalid amount: -12.0"
    assert got[4] == "Amount 1.2345678E7 exceeds high-value threshold of 5000"
