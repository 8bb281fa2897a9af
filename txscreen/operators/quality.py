"""Checks of raw messages against their schema, and of screened rows against the result tables' column widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.schemas import ALERT_WIDTHS, CLEAN_WIDTHS, STRING_FIELDS, TRANSACTION_COLUMNS
from txscreen.sources.wire import is_json_object, with_arrival


def _violations(df: DataFrame, table: str, fraud_type, widths: dict) -> DataFrame:
    checks = [F.when(F.length(c) > w, F.struct(F.lit(c).alias("column_name"),
                                                 F.length(c).cast("int").alias("length")))
              for c, w in widths.items()]
    return df.select(
        "record_id", F.lit(table).alias("table_name"), fraud_type.alias("fraud_type"),
        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_v"),
    ).select("record_id", "table_name", "fraud_type", "_v.column_name", "_v.length")


def width_violations(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per record, table and column whose text is longer than the column allows."""
    a = _violations(alerts, "fraud_records", F.col("fraud_type"), ALERT_WIDTHS)
    c = _violations(clean, "valid_transactions", F.lit("CLEAN"), CLEAN_WIDTHS)
    return a.unionByName(c)


def too_wide(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """Alerts and clean rows that the result tables can't hold, once each, as JSON with their kind."""
    def rows(df: DataFrame, kind, widths: dict) -> DataFrame:
        return df.where(~_fits(widths)).select("record_id", kind.alias("kind"), F.to_json(F.struct("*")).alias("row"))

    return rows(alerts, F.col("fraud_type"), ALERT_WIDTHS).unionByName(rows(clean, F.lit("CLEAN"), CLEAN_WIDTHS))


def _fits(widths: dict) -> Column:
    ok = F.lit(True)
    for c, w in widths.items():
        ok = ok & (F.coalesce(F.length(c), F.lit(0)) <= w)
    return ok


def fits_widths(df: DataFrame, widths: dict) -> DataFrame:
    """Rows whose every bounded column fits; the rest go to ``too_wide``."""
    return df.where(_fits(widths))


def schema_violations(wire: DataFrame) -> DataFrame:
    """How often, and since when, accepted messages depart from the transaction schema.

    Its 13 fields are all required and never null. A field is ``missing``,
    ``null`` or of a ``wrong_type`` (also a number in quotes, or a ``ts`` that
    isn't a plain 64-bit integer); any other name at the top level is
    ``unknown``. A message counts once per field and fault. Of a name that it repeats, the last value counts.
    """
    fields = F.from_json("value", ", ".join(f"{c} variant" for c in TRANSACTION_COLUMNS))
    rows = with_arrival(wire).where(is_json_object("value")).select(
        "record_id", "arrival_ms", fields.alias("fields"), F.json_object_keys("value").alias("names"))

    def fault(name: str) -> Column:
        kind = F.schema_of_variant(F.col("fields")[name])
        right = {"amount": kind.rlike("^(BIGINT|DOUBLE|DECIMAL.*)$"), "ts": kind == "BIGINT", "is_online": kind == "BOOLEAN"}.get(name, kind == "STRING")
        return F.when(~F.array_contains("names", name), "missing").when(kind == "VOID", "null").when(~F.coalesce(right, F.lit(False)), "wrong_type")

    known = F.array(*[F.struct(F.lit(c).alias("field"), fault(c).alias("fault")) for c in TRANSACTION_COLUMNS])
    unknown = F.transform(F.array_except("names", F.array(*map(F.lit, TRANSACTION_COLUMNS))),
                          lambda name: F.struct(name.alias("field"), F.lit("unknown").alias("fault")))
    found = F.filter(F.concat(known, unknown), lambda x: x["fault"].isNotNull())
    # Copies are dropped once the texts are gone and messages without a fault are out.
    faulty = rows.select("record_id", "arrival_ms", found.alias("found")).where(F.size("found") > 0).dropDuplicates(["record_id"])
    return faulty.select("arrival_ms", F.inline("found")).groupBy("field", "fault").agg(
        F.count(F.lit(1)).alias("messages"), F.min("arrival_ms").alias("first_arrival_ms"), F.max("arrival_ms").alias("last_arrival_ms"))


# The faults stated in plain SQL over ``tx_wire`` (DuckDB dialect), used by the tests.
SCHEMA_VIOLATIONS_SQL = f"""
WITH m AS (SELECT record_id, epoch_ms(broker_ts) AS arrival_ms, value, json_keys(value) AS names
           FROM (SELECT * FROM tx_wire QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
           WHERE coalesce(try(json_type(value)) = 'OBJECT', false)),
k AS (SELECT m.*, field, json_type(value, '$.' || field) AS kind FROM m, (SELECT unnest({TRANSACTION_COLUMNS}) AS field)),
f AS (
  SELECT arrival_ms, field, CASE
    WHEN NOT list_contains(names, field) THEN 'missing'
    WHEN kind = 'NULL' THEN 'null'
    WHEN field IN ({", ".join(map(repr, STRING_FIELDS))}) AND kind = 'VARCHAR' OR field = 'is_online' AND kind = 'BOOLEAN'
      OR field = 'amount' AND kind IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
      OR field = 'ts' AND kind IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(value, '$.ts') AS BIGINT) IS NOT NULL THEN NULL
    ELSE 'wrong_type' END AS fault FROM k
  UNION ALL
  SELECT arrival_ms, unnest(list_filter(list_distinct(names), lambda x: NOT list_contains({TRANSACTION_COLUMNS}, x))), 'unknown' FROM m)
SELECT field, fault, count(*)::BIGINT AS messages, min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM f WHERE fault IS NOT NULL GROUP BY ALL
"""
