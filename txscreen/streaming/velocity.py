"""Per-account velocity counts as streaming state.

Accounts are dealt over a fixed number of shares, and state is kept per share
and time slice. One call counts all accounts of a share with array operations,
so its fixed cost is paid per share, not per account, and a busy account is
still spread over tasks by time. Rows in the last window of a slice are copied
to the next one, which counts them but gives out no count for them. A slice
keeps the eligible rows that can still matter: those newer than the watermark
minus the window.  A micro-batch merges its new rows into that state, counts
them with two binary searches over the sorted arrivals, and emits the new rows
and every older row whose count changed because a late row fell into its
window.  Counts only grow, so an emitted alert is never withdrawn; a sink keyed
by alert id keeps the latest text.  Rows already in state (copies, or a replay
after restart) are ignored.  Rows that come too late for the state are given out
without a count, so this one pass over the messages hands on every eligible row.
"""

from __future__ import annotations

import sys
from contextlib import contextmanager
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txscreen.config import ScreenConfig
from txscreen.operators.screening import count_velocity

try:
    # Ship this module's state function to the Python workers by value, so a
    # cluster runs it even where the package is not installed on executors.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

PAYLOAD = ["transaction_id", "amount", "currency", "merchant", "ts"]
# The rows of a share and slice, as an Arrow stream.
STATE_SCHEMA = "rows binary"
STATE_ROWS = pa.schema([("record_id", pa.int64()), ("account_id", pa.string()), ("arrival_ms", pa.int64()),
                        ("transaction_id", pa.string()), ("amount", pa.float64()), ("currency", pa.string()),
                        ("merchant", pa.string()), ("ts", pa.int64()), ("home", pa.bool_()),
                        ("tx_count_window", pa.int64())])
# Shares that accounts are dealt over; a running stream's checkpoint depends on it.
SHARES = 16


def pack_rows(rows: pd.DataFrame) -> bytes:
    out, schema = pa.BufferOutputStream(), pa.schema([f for f in STATE_ROWS if f.name in rows.columns])
    with pa.ipc.new_stream(out, schema) as writer:
        writer.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    return out.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_all().to_pandas()


def merge_counts(old: pd.DataFrame | None, new: pd.DataFrame, window_ms: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Old and new rows with their counts, and which rows are new or were given another count.

    A row's count is the number of its account's rows in ``[t - window, t]``.
    An old row keeps its count and adds the new rows in its window, as rows
    that it counted before may have left the state.
    """
    new = new.assign(tx_count_window=np.int64(0))
    new = new[[c for c in STATE_ROWS.names if c in new.columns]]
    rows = new if old is None else pd.concat([old, new], ignore_index=True)
    fresh = np.arange(len(rows)) >= len(rows) - len(new)
    first = ~rows.duplicated(["record_id", "account_id"]).to_numpy()
    rows, fresh = rows[first], fresh[first]
    account = pd.factorize(rows["account_id"])[0].astype("int64")
    arrival = rows["arrival_ms"].to_numpy(dtype="int64")
    # One sorted array holds all accounts, more than a window apart from each other.
    place = account * (arrival.max() - arrival.min() + window_ms + 1) + (arrival - arrival.min())
    order = np.argsort(place, kind="stable")
    rows, fresh, place = rows.iloc[order], fresh[order], place[order]
    lo, hi = np.searchsorted(place, place - window_ms, side="left"), np.searchsorted(place, place, side="right")
    fresh_before = np.concatenate([[0], np.cumsum(fresh)])
    added = fresh_before[hi] - fresh_before[lo]
    counts = np.where(fresh, hi - lo, rows["tx_count_window"].to_numpy(dtype="int64") + added)
    return rows.assign(tx_count_window=counts), added > 0


def make_state_fn(cfg: ScreenConfig, out_columns: list[str]):
    w = cfg.window_ms

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        old = unpack_rows(state.get[0]) if state.exists else None
        new, wm = pd.concat(list(batches), ignore_index=True), state.getCurrentWatermarkMs()
        late = new["arrival_ms"] <= wm
        if late.any():
            uncounted = new[late & new["home"]]
            if len(uncounted):
                yield uncounted.assign(tx_count_window=pd.array([None] * len(uncounted), "Int64"))[out_columns]
            new = new[~late]
            if old is None and new.empty:
                return
        rows, changed = merge_counts(old, new, w)
        keep = rows[rows["arrival_ms"] >= wm - w] if wm > 0 else rows
        if len(keep):
            if changed.any() or len(keep) < len(rows):
                state.update((pack_rows(keep),))
            # The timeout must be set on every call.
            state.setTimeoutTimestamp(max(int(keep["arrival_ms"].max()) + w + 1, wm + 1))
        elif state.exists:
            state.remove()
        out = rows[changed & rows["home"].to_numpy(dtype=bool)]
        if len(out):
            yield out.astype({"tx_count_window": "Int64"})[out_columns]

    return update


def velocity_updates(flagged: DataFrame, cfg: ScreenConfig = ScreenConfig(), lateness: str = "15 minutes",
                     payload: list[str] = PAYLOAD) -> DataFrame:
    """Streaming velocity counts of eligible rows, re-emitted when a late row changes them.

    ``lateness`` bounds how far behind the newest arrival a row may arrive
    and still be counted; state older than it plus the window is dropped.
    A row that comes later still has a null count, which ``final_counts``
    fills in.  ``payload`` names the further columns to carry through the state.
    """
    elig = flagged.where(~F.col("flag_missing_fields") & ~F.col("flag_negative_amount"))
    # Each call of the state function has a fixed cost, so a slice is longer than in a batch.
    span = 2 * cfg.bucket_ms
    slice_ = F.floor(F.col("arrival_ms") / span)
    near_end = F.col("arrival_ms") >= (slice_ + 1) * span - cfg.window_ms
    # Spark drops late rows before they reach the state function. Only a copy of each row that ends
    # at the watermark has an event time, so the rows themselves all arrive.
    copies = F.when(near_end, F.array(F.lit("clock"), F.lit("home"), F.lit("next"))).otherwise(F.array(F.lit("clock"), F.lit("home")))
    rows = elig.select("record_id", "account_id", "arrival_ms", *payload, F.explode(copies).alias("copy"))
    rows = rows.withColumn("_clock", F.when(F.col("copy") == "clock", F.timestamp_millis("arrival_ms")))
    rows = rows.withWatermark("_clock", lateness).where(F.col("_clock").isNull())
    home = F.col("copy") == "home"
    rows = rows.select("record_id", "account_id", "arrival_ms", *payload, "_clock", home.alias("home"),
                       F.when(home, slice_).otherwise(slice_ + 1).alias("slice"),
                       F.pmod(F.hash("account_id"), F.lit(SHARES)).alias("share"))
    kinds = {f.name: f.dataType for f in flagged.schema} | {"tx_count_window": T.LongType()}
    out = T.StructType([T.StructField(c, kinds[c]) for c in ("record_id", "account_id", "arrival_ms", *payload, "tx_count_window")])
    return rows.groupBy("share", "slice").applyInPandasWithState(
        make_state_fn(cfg, out.names), out, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


@contextmanager
def few_state_partitions(spark: SparkSession):
    """A stream that is first started inside has two state partitions per core, or the session's number if that is smaller.

    Each one starts a Python task and writes state files in every micro-batch,
    however few rows it has. A restarted stream keeps its checkpoint's number.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(SHARES, 2 * spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def final_counts(log: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Velocity count of every eligible row of a stream, however late it came.

    ``log`` holds what ``velocity_updates`` gave out; counts only grow, so the
    largest is the newest.  A row without any came too late for the state.
    Only the time slices of its account that it can reach are counted again,
    as a batch.
    """
    values = [c for c in log.columns if c in ("account_id", "arrival_ms", *PAYLOAD)]

    def slice_of(ms):
        return F.floor(ms / F.lit(cfg.bucket_ms))

    key, arrival = ["account_id", "_slice"], F.col("arrival_ms")
    # Entries of a record are alike but for the count. One shuffle serves the grouping and the joins below.
    seen = log.withColumn("_slice", slice_of(arrival)).repartition(*key).groupBy("record_id", "_slice", *values).agg(
        F.max("tx_count_window").alias("tx_count_window"))
    late = log.where(F.col("tx_count_window").isNull())
    if late.isEmpty():
        return seen.drop("_slice")
    reached = late.select("account_id", F.explode(
        F.array(slice_of(arrival), slice_of(arrival + cfg.window_ms))).alias("_slice")).distinct()
    # The windows of a slice's first rows begin in the slice before it.
    needed = reached.unionByName(reached.select("account_id", (F.col("_slice") - 1).alias("_slice"))).distinct()
    rows = seen.join(needed, key, "left_semi").drop("tx_count_window", "_slice").withColumns(
        {"flag_missing_fields": F.lit(False), "flag_negative_amount": F.lit(False)})
    again = count_velocity(rows, cfg, keep=values, dedupe=False).withColumn("_slice", slice_of(arrival))
    return seen.join(reached, key, "left_anti").unionByName(again.join(reached, key, "left_semi")).drop("_slice")
