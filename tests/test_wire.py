"""Decoding of raw messages: lenient fields, rejected junk, and the split into parsed and dead letters.

The messages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from txscreen.functions.text import stamp
from txscreen.operators.quality import schema_violations
from txscreen.schemas import STRING_FIELDS
from txscreen.sources.wire import dead_letters, is_json_object, parse_wire

AT = dt.datetime(2026, 3, 2, 0, 0, 0)
GOOD = '{"transaction_id": "t1", "account_id": "ACC_000001", "amount": 12.5, "ts": 1772409600000, "is_online": true}'
LINES = [
    (1, GOOD.replace("}", ', "extra": {"nested": [1, 2]}}')),   # unknown field: kept
    (2, "{}"),                                                   # kept, all null
    (3, '{"amount": "12.5"}'),                                   # quoted number
    (4, '{"amount": "abc"}'),
    (5, '{"amount": "NaN"}'),
    (6, '{"amount": "1,200.00", "ts": "1772409600000"}'),
    (7, '{"transaction_id": "t7", "ts": 1.5, "is_online": "true", "merchant": 42}'),
    (8, '{"transaction_id": "'),                                  # truncated
    (9, "plain text"),
    (10, "[1, 2]"),
    (11, "null"),
    (12, ""),
    (13, "   "),
    (14, None),
    (15, '  {"merchant": "Caf\\u00e9 \\t"}  '),
    (16, '{"a": 1} trailing'),
]


def _wire(spark):
    rows = [(rid, "transactions", 0, rid, "k", v, AT) for rid, v in LINES]
    rows.append(rows[0])  # an exact copy of a message
    return spark.createDataFrame(rows, "record_id long, topic string, partition int, offset long, msg_key string, "
                                       "value string, broker_ts timestamp")


def test_filters_on_fields_do_not_read_messages_again(spark):
    parsed = parse_wire(_wire(spark), dedupe=False)
    plans = [df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
             for df in (parsed, parsed.where("account_id <> '' and transaction_id <> '' and amount > 0"))]
    assert plans[0] == plans[1] > 0


def test_lenient_fields(spark):
    got = {r.record_id: r for r in parse_wire(_wire(spark)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 15}
    assert got[1].amount == 12.5 and got[1].is_online is True and got[1].ts == 1772409600000
    assert got[1].arrival_ms == 1772409600000
    assert all(getattr(got[2], c) is None for c in ("transaction_id", "amount", "ts", "is_online"))
    assert got[3].amount == 12.5
    assert got[4].amount is None and got[5].amount is None and got[6].amount is None
    assert got[6].ts == 1772409600000
    assert got[7].ts is None and got[7].is_online is None and got[7].merchant == "42"
    assert got[15].merchant == "Café \t"


def test_every_message_is_parsed_or_dead(spark):
    wire = _wire(spark)
    parsed = {r.record_id for r in parse_wire(wire).collect()}
    dead = dead_letters(wire).collect()
    assert {r.record_id for r in dead} == {8, 9, 10, 11, 12, 13, 14, 16}
    assert not parsed & {r.record_id for r in dead}
    assert next(r for r in dead if r.record_id == 14).value is None


def test_table_split(spark, sf001):
    wire = spark.read.parquet(os.path.join(sf001, "tx_wire.parquet"))
    ids = wire.select("record_id").distinct().count()
    assert parse_wire(wire).count() + dead_letters(wire).count() == ids


def test_only_one_whole_object_is_a_message(spark):
    good = ['{"a":"x"}', ' {"a":1}\n', "{}", '{"transaction_id":{"z":1}}']
    bad = ["{'a':'x'}", '{"a":"x"}{"a":"y"}', '{"a":"x"} junk }', '{"a":"x\ny"}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}],[{"a":1}',
           '{"a":NaN}', '{"a":1}],"message":[{"b":2}', "null", "", " ", "[1]", '{"a":', "text", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string").select("value", is_json_object("value").alias("ok")).collect()
    assert [r.value for r in rows if r.ok] == good


def test_numbers_in_text_fields_keep_how_they_were_written(spark):
    value = '{"merchant": 1.10, "currency":1e3, "card_type": "1.10", "device_id": "x: 2.50", "account_id": -0, "amount": 1.10}'
    row = parse_wire(spark.createDataFrame([(1, value, AT)], "record_id long, value string, broker_ts timestamp")).first()
    assert (row.merchant, row.currency, row.card_type, row.device_id, row.account_id, row.amount) == ("1.10", "1e3", "1.10", "x: 2.50", "-0", 1.1)


def test_times_are_written_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(0,), (-1,), (1772953200000,), (None,)], "ms long").select(stamp("ms").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # The third is 02:00 on the day on which clocks in that zone skip the hour from 2 to 3.
    assert [r.t for r in rows] == ["1970-01-01 00:00:00.000", "1969-12-31 23:59:59.999", "2026-03-08 07:00:00.000", None]


def test_schema_violations(spark):
    # Made-up messages with one departure each, beside fields that are right.
    right = dict.fromkeys(STRING_FIELDS, "x") | {"amount": 1, "ts": 5, "is_online": True}
    texts = [json.dumps(right), json.dumps(right | {"amount": "1", "Ts": None}), json.dumps(right | {"ts": 5.0}), json.dumps(right | {"ts": 1 << 63}),
             json.dumps(right | {"currency": None}), json.dumps({k: v for k, v in right.items() if k != "merchant"}),
             json.dumps(right)[:-1] + ', "more": {"a": 1, "a": 2}}', json.dumps(right | {"card_type": 0}).replace("0", '{"a": 1, "a": 2}'), "{", None]
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts + texts)], "n long, s long, value string").selectExpr(
        f"n % {len(texts)} AS record_id", f"timestamp_millis(n % {len(texts)}) AS broker_ts", "value")
    assert {tuple(r) for r in schema_violations(rows).collect()} == {
        ("amount", "wrong_type", 1, 1, 1), ("Ts", "unknown", 1, 1, 1), ("ts", "wrong_type", 2, 2, 3), ("currency", "null", 1, 4, 4),
        ("merchant", "missing", 1, 5, 5), ("more", "unknown", 1, 6, 6), ("card_type", "wrong_type", 1, 7, 7)}
    assert schema_violations(rows.limit(0)).count() == 0
