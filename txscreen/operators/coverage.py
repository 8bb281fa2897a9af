"""How well the screen covers traffic: what each rule adds, what it misses, and which ids are reused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.config import VELOCITY_FRAUD, ScreenConfig
from txscreen.functions import scoring
from txscreen.functions.rules import rules
from txscreen.operators import screening as S
from txscreen.schemas import TRANSACTION_COLUMNS, TRANSACTION_FIELDS


def _too_fast(cfg: ScreenConfig):
    return F.coalesce(F.col("tx_count_window") > cfg.max_tx, F.lit(False))


def rule_contribution(screened: S.Screened) -> DataFrame:
    """Per fraud type: how often its rule fires, names the alert, and is the only one to notice.

    All counts come from one aggregate over the screened rows.
    """
    fast, flags = _too_fast(screened.cfg), scoring.flag_count()
    counts = [(r.fraud_type, F.col(r.flag), scoring.fraud_type() == r.fraud_type,
               F.col(r.flag) & (flags == 1) & ~fast) for r in rules()]
    counts.append((VELOCITY_FRAUD, fast, fast, fast & (flags == 0)))
    total = screened.rows.agg(*[F.count_if(c).alias(f"{kind}{i}") for i, row in enumerate(counts)
                                for kind, c in zip(("fired", "named", "alone"), row[1:])])
    return total.select(F.inline(F.array(*[
        F.struct(F.lit(row[0]).alias("fraud_type"), *[F.col(f"{kind}{i}").alias(kind) for kind in ("fired", "named", "alone")])
        for i, row in enumerate(counts)])))


def caught_per_pattern(labelled: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Per label ``tx_type`` of seeded traffic: rows with a rule alert, a velocity alert, and neither.

    Transaction fields that the labelled rows lack count as null.
    """
    lacking = {n: F.lit(None).cast(t) for n, t in TRANSACTION_FIELDS if n not in labelled.columns}
    rows = S.screen(labelled.withColumns(lacking), cfg, carry=("tx_type",)).rows
    rule, fast = scoring.any_flag(), _too_fast(cfg)
    return rows.groupBy("tx_type").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(rule).alias("rule_alerts"),
        F.count_if(fast).alias("velocity_alerts"), F.count_if(~rule & ~fast).alias("missed"))


def reused_transaction_ids(typed: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Transaction ids that several messages carry; ``typed`` holds one row per ``record_id``.

    ``contents`` tells a resent transaction (1) from a reused id (more).
    Equal messages are counted together before they are grouped by id, so an
    id that is resent very often doesn't burden one task.
    """
    named = typed.where(F.col("transaction_id") != "")
    content = F.struct(*[c for c in TRANSACTION_COLUMNS if c != "transaction_id"])
    flagged = S.flag_transactions(named.withColumn("content", content), cfg, dedupe=False)
    contents = flagged.groupBy("transaction_id", "content").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~scoring.any_flag()).alias("clean"),
        F.min("arrival_ms").alias("first"), F.max("arrival_ms").alias("last"))
    return contents.groupBy("transaction_id").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("contents"),
        F.count_distinct("content.account_id").alias("accounts"), F.sum("clean").alias("clean_messages"),
        F.min("first").alias("first_arrival_ms"), F.max("last").alias("last_arrival_ms"),
    ).where("messages > 1")


# -- SQL statements of the results (DuckDB dialect) -------------------------------------------

_TYPES = [(r.fraud_type, r.flag) for r in rules()]

RULE_CONTRIBUTION_SQL = ("WITH v AS (" + S.VELOCITY_COUNTS_SQL + "), a AS (" + S.SCREEN_BACKFILL_SQL + "), g AS ("
                         + S.FLAG_TRANSACTIONS_SQL + "), s AS (SELECT g.*, coalesce(tx_count_window > 5, false) AS fast, "
                         + " + ".join(f"{flag}::INT" for _, flag in _TYPES)
                         + " AS flags FROM g LEFT JOIN v USING (record_id)), n AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS fraud_type, count(*) FILTER (WHERE {flag}) AS fired, "
    f"count(*) FILTER (WHERE {flag} AND flags = 1 AND NOT fast) AS alone FROM s" for name, flag in _TYPES)
    + " UNION ALL SELECT 'VELOCITY_FRAUD', count(*) FILTER (WHERE fast), count(*) FILTER (WHERE fast AND flags = 0) FROM s) "
    "SELECT fraud_type, fired, (SELECT count(*) FROM a WHERE a.fraud_type = n.fraud_type) AS named, alone FROM n")

REUSED_TRANSACTION_IDS_SQL = "WITH m AS (" + S.WIRE_ROWS + "), g AS (" + S.FLAG_TRANSACTIONS_SQL.replace(
    S._BACKFILL_ROWS, S.WIRE_ROWS) + """)
SELECT transaction_id, count(*) AS messages,
       count(DISTINCT row(""" + ", ".join(c for c in TRANSACTION_COLUMNS if c != "transaction_id") + """)) AS contents,
       count(DISTINCT account_id) AS accounts,
       count(*) FILTER (WHERE NOT """ + S._ANY_FLAG + """) AS clean_messages,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM m JOIN g USING (record_id) WHERE transaction_id <> '' GROUP BY transaction_id HAVING count(*) > 1
"""
