"""Velocity counts: the documented sequences, a brute-force property, and slice independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txscreen.config import ScreenConfig
from txscreen.operators import screening as S
from txscreen.schemas import TYPED_TRANSACTION

T0 = 1_772_409_600_000


def _rows(arrivals, account="ACC_000001", amounts=None):
    amounts = amounts or [25.0] * len(arrivals)
    return [(i, T0 + a, f"t{i}", account, amounts[i], "USD", "Shop", "grocery", T0 + a, "US", "c", "ip", "d",
             "VISA", False) for i, a in enumerate(arrivals)]


def _screen(spark, rows, cfg=ScreenConfig()):
    sc = S.screen(spark.createDataFrame(rows, TYPED_TRANSACTION), cfg)
    counts = {r.record_id: r.tx_count_window for r in sc.rows.collect()}
    alerts = sc.alerts.collect()
    return counts, alerts


def test_sequences(spark):
    c, a = _screen(spark, _rows([0, 1000, 2000, 3000, 4000]))
    assert sorted(c.values()) == [1, 2, 3, 4, 5] and not a
    c, a = _screen(spark, _rows([0, 1000, 2000, 3000, 4000, 5000, 6000]))
    vel = [x for x in a if x.fraud_type == "VELOCITY_FRAUD"]
    assert len(vel) == 2 and len(a) == 2
    c, a = _screen(spark, _rows([0, 1000, 2000, 3000, 4000, 60000]))
    assert c[5] == 6 and len(a) == 1
    c, a = _screen(spark, _rows([0, 1000, 2000, 3000, 4000, 60001]))
    assert c[5] == 5 and not a
    c, a = _screen(spark, _rows([0] * 6))
    assert set(c.values()) == {6} and len(a) == 6
    c, a = _screen(spark, _rows([0, 1000, 2000, 3000, 4000, 5000], amounts=[25.0, 25.0, 0.0, 25.0, 25.0, 25.0]))
    assert c[2] is None and max(v for v in c.values() if v is not None) == 5 and len(a) == 1
    c, a = _screen(spark, _rows([0, 1000, 2000, 3000, 4000, 5000], account="ACC_BLACKLIST_001"))
    assert sum(x.fraud_type == "VELOCITY_FRAUD" for x in a) == 1 and len(a) == 7


def test_copies_count_once(spark):
    rows = _rows([0, 1000, 2000, 3000, 4000, 5000])
    c, a = _screen(spark, rows + rows[:3])
    assert len(c) == 6 and max(c.values()) == 6 and len(a) == 1


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400_000)), min_size=1, max_size=60),
       st.sampled_from([60, 120, 900]))
def test_counts_equal_brute_force(spark, events, bucket_s):
    rows = []
    for i, (acct, at) in enumerate(events):
        rows += _rows([at], account=f"ACC_00000{acct}")[:1]
        rows[-1] = (i,) + rows[-1][1:]
    cfg = ScreenConfig(velocity_bucket_s=bucket_s)
    counts, _ = _screen(spark, rows, cfg)
    for i, (acct, at) in enumerate(events):
        want = sum(1 for (a2, t2) in events if a2 == acct and at - 60_000 <= t2 <= at)
        assert counts[i] == want
