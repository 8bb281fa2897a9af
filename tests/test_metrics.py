"""Metrics without a SQL statement, checked against brute force in pandas."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd

from txscreen.operators import metrics as M
from txscreen.operators import screening as S
from txscreen.plans import jobs
from txscreen.sources import sinks as K


def test_approximate_percentiles_are_within_rank_bounds(spark, sf001):
    got = jobs.latency_percentiles_approx(spark, sf001).toPandas()
    log = pd.read_parquet(os.path.join(sf001, "produce_log.parquet"))
    log = log[log.latency_s.notna()]
    log["minute"] = pd.to_datetime(log.arrival_ms, unit="ms").dt.floor("min")
    groups = {k: np.sort(g.latency_s.to_numpy()) for k, g in log.groupby("minute")}
    assert len(got) == len(groups)
    for r in got.itertuples():
        xs = groups[pd.Timestamp(r.minute)]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            assert v in xs
            assert (xs < v).sum() <= q * n + 0.01 * n + 1e-9
            assert (xs <= v).sum() >= q * n - 0.01 * n - 1e-9


def _rates(samples: pd.DataFrame, range_ms: int) -> pd.DataFrame:
    out = []
    for (inst, series), g in samples.groupby(["instance", "series"]):
        g = g.drop_duplicates("sample_ms").sort_values("sample_ms")
        t, v = g.sample_ms.to_numpy(), g.value.to_numpy()
        for i in range(len(t)):
            idx = [j for j in range(len(t)) if t[i] - range_ms < t[j] <= t[i]]
            inc = sum((v[j] - v[j - 1]) if v[j] >= v[j - 1] else v[j] for j in idx[1:])
            out.append((inst, series, int(t[i]), inc / (range_ms / 1000)))
    return pd.DataFrame(out, columns=["instance", "series", "sample_ms", "rate"])


def test_bucket_quantiles_equal_brute_force(spark, sf0001):
    got = jobs.latency_quantiles_from_buckets(spark, sf0001).toPandas()
    samples = pd.read_parquet(os.path.join(sf0001, "counter_samples.parquet"))
    samples = samples[samples.series.str.startswith("produce_latency_seconds_bucket")]
    rates = _rates(samples, 60_000)
    rates["le"] = rates.series.str.extract(r'le="([^"]*)"')[0]
    rates["bound"] = rates["le"].map(lambda s: math.inf if s == "+Inf" else float(s))
    want = {}
    for (inst, t), g in rates.groupby(["instance", "sample_ms"]):
        g = g.sort_values("bound")
        b, c = g.bound.to_numpy(), g.rate.to_numpy()
        total = c[b == math.inf][0]
        top = b[b != math.inf].max()
        for q in (0.5, 0.99):
            if total == 0:
                want[(inst, t, q)] = None
                continue
            rank = q * total
            i = int(np.argmax(c >= rank))
            lower, c0 = (b[i - 1], c[i - 1]) if i > 0 else (0.0, 0.0)
            want[(inst, t, q)] = top if b[i] == math.inf else lower + (b[i] - lower) * (rank - c0) / (c[i] - c0)
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[(r.instance, r.sample_ms, r.q)]
        assert (w is None and (r.latency_s is None or math.isnan(r.latency_s))) or abs(r.latency_s - w) < 1e-9


def test_sql_functions_match_dataframe_flags(spark, sf001):
    sql = jobs.sql_screening_functions(spark, sf001).toPandas().set_index("record_id")
    alerts = S.rule_alerts(S.flag_transactions(spark.read.parquet(os.path.join(sf001, "tx_backfill.parquet"))))
    a = alerts.toPandas().set_index("record_id")
    assert set(sql.index[sql.flagged]) == set(a.index)
    assert (sql.loc[a.index, "risk_score"] == a.risk_score).all()
    for view in ("fraud_summary_by_type", "fraud_by_account", "hourly_fraud_stats", "transaction_health"):
        assert spark.table(view).count() > 0


def test_clean_messages_decode_to_clean_rows(spark, sf0001):
    clean = S.clean_rows(S.flag_transactions(spark.read.parquet(os.path.join(sf0001, "tx_backfill.parquet"))))
    msgs = K.clean_messages(clean).collect()
    fields = ["transaction_id", "account_id", "amount", "currency", "merchant", "merchant_category",
              "location_country", "card_type", "is_online", "processed_at", "ts"]
    decoded = sorted((m.key, *[json.loads(m.value)[f] for f in fields]) for m in msgs)
    want = sorted((r.account_id, *[r[f] for f in fields]) for r in clean.collect())
    assert decoded == want
