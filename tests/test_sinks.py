"""Keyed upserts, resets and message encoding."""

from __future__ import annotations

import json
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import multiset_diff

from txscreen.operators import screening as S
from txscreen.operators.reports import recent_avg_risk
from txscreen.sources import sinks as K
from txscreen.sources.by_date import read_dates, store_by_date
from txscreen.sources.tables import fresh_dir
from txscreen.sources.wire import parse_wire


def _backfill(spark, d):
    return spark.read.parquet(os.path.join(d, "tx_backfill.parquet"))


def test_transaction_messages_round_trip(spark, sf001):
    tx = _backfill(spark, sf001).dropDuplicates(["record_id"])
    msgs = K.transaction_messages(tx).withColumn("record_id", F.monotonically_increasing_id())
    wire = msgs.select("record_id", F.lit("transactions").alias("topic"), F.lit(0).alias("partition"),
                       F.col("record_id").alias("offset"), F.col("key").alias("msg_key"), "value",
                       F.current_timestamp().alias("broker_ts"))
    back = parse_wire(wire).drop("record_id", "arrival_ms")
    orig = tx.select(*[F.when(~F.isnan("amount"), F.col("amount")).alias("amount") if c == "amount" else F.col(c)
                       for c in back.columns])
    only_back, only_orig = multiset_diff(back.toPandas(), orig.toPandas())
    assert not only_back and not only_orig, (only_back[:3], only_orig[:3])


def test_alert_messages_decode_to_alerts(spark, sf0001):
    alerts = S.screen(_backfill(spark, sf0001)).alerts
    msgs = K.alert_messages(alerts).collect()
    assert all(m.key is None for m in msgs)
    decoded = [json.loads(m.value) for m in msgs]
    assert {d["fraud_id"] for d in decoded} == {r.fraud_id for r in alerts.collect()}
    assert set(decoded[0]) == {"fraud_id", "transaction_id", "account_id", "amount", "currency", "merchant",
                               "fraud_type", "fraud_reason", "detected_at", "risk_score", "original_ts"}


def test_tables_by_date_read_back_whole_and_reports_read_few_dates(spark, odd, capsys):
    alerts = spark.read.parquet(os.path.join(odd, "fraud_records.parquet"))
    path = fresh_dir(spark, "test-by-date")
    for _ in range(2):
        store_by_date(path, alerts)
        stored = read_dates(spark, path, alerts.schema).drop("created_date")
        assert stored.schema.simpleString() == alerts.schema.simpleString()
        assert stored.exceptAll(alerts).count() == 0 and alerts.exceptAll(stored).count() == 0
    now = alerts.agg(F.max("created_at")).first()[0]
    recent = read_dates(spark, path, alerts.schema, since=now - timedelta(minutes=5))
    assert recent_avg_risk(recent).collect() == recent_avg_risk(alerts).collect()
    assert len(recent.inputFiles()) > 0
    recent.explain("formatted")
    assert "PartitionFilters: [isnotnull(created_date" in capsys.readouterr().out
