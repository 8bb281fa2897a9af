"""Rates of scraped counters, kept current on a stream.

Each series keeps the samples of its last range as state and nothing else. No
watermark is set, as one series may be hours ahead of another.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txscreen.operators.metrics import counters

# The state function goes to the workers by value, so they need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def counter_rates(samples: DataFrame, range_ms: int = 30_000) -> DataFrame:
    """Per-second increase of each counter over the range that ends with each sample.

    Samples of a series must come in order of time; one at or before the
    newest sample seen is a copy and is ignored. A value below the one before it is a restart from 0.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times, values = (np.array(x) for x in state.get) if state.exists else (np.empty(0, np.int64), np.empty(0))
        seen = len(times)
        new = pd.concat(list(batches)).drop_duplicates("sample_ms").sort_values("sample_ms")
        if seen:
            new = new[new["sample_ms"] > times[-1]]
        if new.empty:
            return
        times, values = np.concatenate((times, new["sample_ms"])), np.concatenate((values, new["value"]))
        steps = np.diff(values, prepend=values[0])
        total = np.where(steps < 0, values, steps).cumsum()
        first = np.searchsorted(times, times - range_ms, side="right")
        rates = (total - total[first]) / (range_ms / 1000)
        kept = times > times[-1] - range_ms
        state.update((times[kept].tolist(), values[kept].tolist()))
        yield pd.DataFrame({"instance": key[0], "series": key[1], "sample_ms": times[seen:], "rate": rates[seen:]})

    return counters(samples).groupBy("instance", "series").applyInPandasWithState(
        update, "instance string, series string, sample_ms long, rate double", "times array<long>, values array<double>",
        "append", GroupStateTimeout.NoTimeout)
