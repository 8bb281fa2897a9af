"""Physical plans: one shuffle for a batch screen, no Python on the rows, pruned scans."""

from __future__ import annotations

import os


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_screen_has_one_shuffle_and_no_python(spark, sf001):
    from txscreen.operators import screening as S

    plan = _plan(S.screen(spark.read.parquet(os.path.join(sf001, "tx_backfill.parquet"))).alerts)
    assert plan.count("Exchange") == 1, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_reports_read_only_needed_columns(spark, sf001):
    from txscreen.plans import jobs

    plan = _plan(jobs.fraud_distribution(spark, sf001))
    assert "ReadSchema: struct<fraud_type:string>" in plan


def test_watchlist_is_broadcast(spark, sf001):
    from txscreen.plans import jobs

    df = jobs.watchlist_screen(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in _plan(df) or "BroadcastHashJoin" in str(df._jdf.queryExecution().executedPlan())


def test_velocity_window_is_partitioned_by_account_and_slice(spark, sf001):
    from txscreen.plans import jobs

    plan = _plan(jobs.velocity_counts(spark, sf001))
    assert "hashpartitioning(_group" in plan and "_slice" in plan
    # Rows that are never counted are left out below the shuffle.
    below = plan[plan.index("hashpartitioning(_group"):]
    assert "Filter" in below and "amount" in below[below.index("Filter"):].splitlines()[0]
