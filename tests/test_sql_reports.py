"""Reports called from SQL text give what the DataFrame reports give for the same times."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import multiset_diff
from txscreen.functions.sql import register_reports
from txscreen.operators import reports as R
from txscreen.operators import rollups as U
from txscreen.sources.by_date import read_dates, store_by_date
from txscreen.sources.tables import fresh_dir


def _same(a, b):
    x, y = multiset_diff(a.toPandas(), b.toPandas())
    assert not x and not y, (x[:3], y[:3])


@pytest.mark.parametrize("dated", [False, True])
def test_sql_functions_equal_the_reports(spark, odd, dated, capsys):
    alerts, clean = (spark.read.parquet(os.path.join(odd, f"{t}.parquet")) for t in ("fraud_records", "valid_transactions"))
    stored = [alerts, clean]
    if dated:
        root = fresh_dir(spark, "test-dated")
        for i, table in enumerate((alerts, clean)):
            store_by_date(f"{root}/{i}", table)
            stored[i] = read_dates(spark, f"{root}/{i}", table.schema)
    register_reports(*stored)
    newest, middle = alerts.agg(F.max("created_at"), F.timestamp_seconds(F.median(F.unix_seconds("created_at")))).first()
    for call, report in ((f"frauds_per_minute(TIMESTAMP '{middle}', TIMESTAMP '{newest}')", R.frauds_per_minute(alerts, middle, newest)),
                         (f"risk_timeline(TIMESTAMP '{middle}', TIMESTAMP '{newest}')", R.risk_timeline(alerts, middle, newest)),
                         (f"hourly_fraud_stats(TIMESTAMP '{middle}')", R.hourly_fraud_stats(alerts, middle)),
                         (f"transaction_health(TIMESTAMP '{middle}')", R.transaction_health(alerts, clean, middle)),
                         (f"recent_avg_risk(TIMESTAMP '{newest}')", R.recent_avg_risk(alerts, newest)),
                         (f"fraud_types_last_hour(TIMESTAMP '{middle}')", R.fraud_types_last_hour(alerts, middle))):
        _same(spark.sql(f"SELECT * FROM {call}"), report)
    capsys.readouterr()
    spark.sql(f"SELECT * FROM frauds_per_minute(TIMESTAMP '{middle}', TIMESTAMP '{newest}')").explain("formatted")
    assert ("PartitionFilters: [isnotnull(created_date" in capsys.readouterr().out) == dated


def test_stored_minute_figures_don_t_depend_on_batches(spark, odd):
    alerts = spark.read.parquet(os.path.join(odd, "fraud_records.parquet"))
    path = fresh_dir(spark, "test-rollups")
    part = F.pmod(F.xxhash64("fraud_id"), F.lit(3))
    for batch in (0, 1, 2, 1):  # one batch comes twice
        U.add_alerts(path, alerts.where(part == batch), batch)
    figures = U.minute_figures(spark, path)
    first, last = alerts.agg(F.min("created_at"), F.max("created_at")).first()
    _same(U.frauds_per_minute(figures), R.frauds_per_minute(alerts, first, last))
    _same(U.risk_timeline(figures), R.risk_timeline(alerts, first, last))
