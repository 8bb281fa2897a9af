"""Streaming state against batch results, over small streams of one file per micro-batch. All rows here are made up."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from compare import multiset_diff
from txscreen.operators import metrics as M
from txscreen.operators import reports as R
from txscreen.operators import screening as S
from txscreen.schemas import COUNTER_SAMPLES, FRAUD_RECORDS, WIRE
from txscreen.sources.tables import fresh_dir
from txscreen.sources.wire import parse_wire
from txscreen.streaming import live as L
from txscreen.streaming.counters import counter_rates
from txscreen.streaming.logs import batch_writer, latest_per_key, run_available
from txscreen.streaming.screen import ScreenSinks, run_screen
from txscreen.streaming.velocity import SHARES, few_state_partitions, final_counts, velocity_updates
from txscreen.streaming.watchlist import watchlist_writer

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _same(a, b):
    cols = sorted(a.columns)
    x, y = multiset_diff(a.select(*cols).toPandas(), b.select(*cols).toPandas())
    assert not x and not y, (x[:3], y[:3])


def _add_file(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def _message(number, account, ms):
    value = {"transaction_id": f"t{number}", "account_id": account, "amount": 12.5, "currency": "EUR", "merchant": "Bakery"}
    return number, "transactions", 0, number, account, json.dumps(value), START + timedelta(milliseconds=ms)


def test_very_late_rows_are_counted_in_the_end(spark):
    minute = 60_000
    # Made-up arrivals; the last file's first row is 40 minutes behind the newest one.
    files = [[0, 10_000, 20_000, 30_000, 40_000, 61_000], [40 * minute], [41 * minute], [15_000, 42 * minute]]
    root, rows = fresh_dir(spark, "test-late"), []
    for i, arrivals in enumerate(files):
        part = [(100 * i + j, "transactions", 0, 100 * i + j, "ACC_000001", json.dumps(
            {"transaction_id": f"t{i}-{j}", "account_id": "ACC_000001", "amount": 12.5, "currency": "EUR",
             "merchant": "Bakery", "ts": 1_772_409_600_000 + ms}), datetime.fromtimestamp(1_772_409_600 + ms / 1000, timezone.utc))
            for j, ms in enumerate(arrivals)]
        rows += part
        _add_file(spark, f"{root}/in", part, WIRE)
    sinks = ScreenSinks(f"{root}/out")
    stream = _stream(spark, f"{root}/in", WIRE)
    run_screen(stream, sinks, f"{root}/checkpoint").awaitTermination()
    log = spark.read.parquet(sinks.counts)
    assert log.groupBy("record_id").agg(F.max("tx_count_window").alias("n")).where("n is null").count() == 1
    wire = spark.createDataFrame(rows, WIRE)
    want = S.velocity_counts_of(parse_wire(wire))
    _same(final_counts(log).select(*want.columns), want)
    assert sinks.alert_table(spark).where("fraud_type = 'VELOCITY_FRAUD'").count() == want.where("tx_count_window > 5").count() > 0


def test_counts_alone_hand_on_rows_too_late_for_the_state(spark):
    minute, root = 60_000, fresh_dir(spark, "test-uncounted")
    # Made-up arrivals; message 4 is 50 minutes behind the newest one, and message 6 has state to meet.
    rows = [_message(i, "A", ms) for i, ms in enumerate([0, 10_000, 50 * minute, 51 * minute, 20_000, 52 * minute, 51 * minute + 1])]
    for part in (rows[:2], rows[2:3], rows[3:4], rows[4:]):
        _add_file(spark, f"{root}/in", part, WIRE)
    flagged = S.add_flags(S.normalize(parse_wire(_stream(spark, f"{root}/in", WIRE), dedupe=False)))
    run_available(velocity_updates(flagged, payload=[]), batch_writer(f"{root}/out"), f"{root}/checkpoint", "append")
    log = spark.read.parquet(f"{root}/out")
    assert [r.record_id for r in log.where("tx_count_window is null").collect()] == [4]
    want = S.velocity_counts_of(parse_wire(spark.createDataFrame(rows, WIRE)))
    _same(final_counts(log).select(*want.columns), want)


def test_busy_account_is_counted_over_time_slices(spark):
    draw, root = random.Random(3), fresh_dir(spark, "test-busy")
    # Every second row is of one account, and rows come up to 10 minutes late, also over the end of a slice.
    arrivals = sorted((ms - draw.choice((0, 0, 0, 600_000)), ms) for ms in draw.sample(range(700_000, 3_600_000), 900))
    arrivals.sort(key=lambda x: x[1])
    rows = [_message(i, "busy" if i % 2 else f"other {i % 9}", at) for i, (at, _) in enumerate(arrivals)]
    for i in range(0, 900, 300):
        _add_file(spark, f"{root}/in", rows[i:i + 300] + rows[i:i + 5], WIRE)
    flagged = S.add_flags(S.normalize(parse_wire(_stream(spark, f"{root}/in", WIRE), dedupe=False)))
    run_available(velocity_updates(flagged), batch_writer(f"{root}/out"), f"{root}/checkpoint", "append")
    want = S.velocity_counts_of(parse_wire(spark.createDataFrame(rows, WIRE)))
    got = spark.read.parquet(f"{root}/out").groupBy("record_id").agg(F.max("tx_count_window").alias("tx_count_window"))
    _same(got, want.select("record_id", "tx_count_window"))
    assert want.agg(F.max("tx_count_window")).first()[0] > 5


def test_many_accounts_share_few_states(spark):
    root = fresh_dir(spark, "test-shares")
    # Made-up messages of 400 accounts within one time slice.
    rows = [_message(i, f"account {i * 7 % 400}", 300 * i) for i in range(1200)]
    for i in range(0, 1200, 600):
        _add_file(spark, f"{root}/in", rows[i:i + 600], WIRE)
    sinks, before = ScreenSinks(f"{root}/out"), spark.conf.get("spark.sql.shuffle.partitions")
    query = run_screen(_stream(spark, f"{root}/in", WIRE), sinks, f"{root}/checkpoint")
    query.awaitTermination()
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= SHARES
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    want = S.velocity_counts_of(parse_wire(spark.createDataFrame(rows, WIRE)))
    _same(final_counts(spark.read.parquet(sinks.counts)).select(*want.columns), want)


def test_stream_starts_with_few_state_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    session.conf.set(name, "5000")
    with few_state_partitions(session):
        assert int(session.conf.get(name)) == max(SHARES, 2 * spark.sparkContext.defaultParallelism)
    assert session.conf.get(name) == "5000"


def test_hourly_report_cuts_the_first_minute_at_the_instant(spark):
    root = fresh_dir(spark, "test-hourly")

    def alert(number, account, at, risk, amount):
        known = {"fraud_id": f"f{number}", "account_id": account, "amount": amount, "fraud_type": "X", "risk_score": risk, "created_at": at and START + at}
        return tuple(known.get(f.name) for f in FRAUD_RECORDS)

    day, second = timedelta(days=1), timedelta(seconds=1)
    rows = [alert(1, "a", day + 30 * second, 50, -2.0), alert(2, "a", day + 40 * second, None, 3.0), alert(3, None, None, 1, 1.0),
            # These come last, on both sides of the instant 24 hours before the newest alert.
            alert(4, "", 40 * second, 70, None), alert(5, "b", 41 * second, None, None), alert(6, "c", 39 * second, 90, 9.0)]
    for i in range(0, 6, 3):
        _add_file(spark, f"{root}/in", rows[i:i + 3], FRAUD_RECORDS)
    run_available(L.account_moments(_stream(spark, f"{root}/in", FRAUD_RECORDS)), batch_writer(f"{root}/out"), f"{root}/checkpoint")
    got = L.hourly_report(latest_per_key(spark, f"{root}/out", ["created_at", "account_id"]))
    _same(got, R.hourly_fraud_stats(spark.createDataFrame(rows, FRAUD_RECORDS)))
    assert [r.fraud_count for r in got.collect()] == [2, 2]


def test_counter_rates_go_on_after_a_restart(spark):
    root, draw = fresh_dir(spark, "test-counters"), random.Random(5)
    series = ["tx_total", 'seconds_bucket{le="1.0"}', "queue_size"]
    files = [[], [], []]
    for number, name in enumerate(series):
        value = 0.0
        for i in range(60):
            value = 1.0 if i in (20, 41) else value + draw.randint(0, 9)  # starts anew at the end of a file, and within one
            files[i // 20].append(("p1", name, i * 5_000 + draw.randint(0, 200) + number * 7_200_000, value))
    files[1] += files[0][15:20] + files[1][:3]
    for part in files:
        _add_file(spark, f"{root}/in", part, COUNTER_SAMPLES)
        run_available(counter_rates(_stream(spark, f"{root}/in", COUNTER_SAMPLES)), batch_writer(f"{root}/out"), f"{root}/checkpoint", "append")
    _same(spark.read.parquet(f"{root}/out").drop("batch_id"), M.counter_rate(spark.createDataFrame([r for part in files for r in part], COUNTER_SAMPLES)))


def test_accounts_listed_between_two_batches_are_found_from_then_on(spark):
    root, listed = fresh_dir(spark, "test-watchlist"), "account_id string, list_name string, added_at timestamp"
    _add_file(spark, f"{root}/list", [("A", "x", START), ("A", "late", START + timedelta(hours=1)), (None, "x", START)], listed)
    write = watchlist_writer(lambda now: now.read.schema(listed).parquet(f"{root}/list"), f"{root}/out")
    batches = [[_message(1, "A", 1000), _message(2, "B", 1000), _message(3, "ACC_BLACKLIST_7", 1000), _message(4, None, 1000)],
               [_message(5, "B", 3000), _message(5, "B", 3000), _message(6, "a", 3000), _message(1, "A", 1000), _message(7, "B", 1999)]]
    for part in batches:
        _add_file(spark, f"{root}/in", part, WIRE)
        run_available(_stream(spark, f"{root}/in", WIRE), write, f"{root}/checkpoint", "append")
        _add_file(spark, f"{root}/list", [("B", "y", START + timedelta(seconds=2)), ("B", "y", START + timedelta(seconds=2))], listed)
    got = latest_per_key(spark, f"{root}/out", ["record_id"]).collect()
    assert {r.record_id: (r.account_id, r.list_names) for r in got} == {1: ("A", ["x"]), 3: ("ACC_BLACKLIST_7", []), 5: ("B", ["y"])}
