"""Transactions of blocked accounts, reported as they stream in while the watchlist grows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.config import ScreenConfig
from txscreen.sources.sinks import write_batch
from txscreen.sources.wire import parse_wire


def listed_transactions(transactions: DataFrame, entries: DataFrame, cfg: ScreenConfig = ScreenConfig()) -> DataFrame:
    """Transactions whose account was on a list when they arrived, or has a blocked prefix, with the names of those lists.

    Accounts must be equal to the letter. An account that only has the prefix gets an empty array.
    """
    lists = entries.groupBy("account_id").agg(F.collect_set(F.struct("list_name", "added_at")).alias("entries"))
    arrived = F.timestamp_millis("arrival_ms")
    names = F.transform(F.filter("entries", lambda e: e["added_at"] <= arrived), lambda e: e["list_name"])
    rows = transactions.dropDuplicates(["record_id"]).where(F.col("account_id").isNotNull()).join(lists, "account_id", "left")
    rows = rows.select("record_id", "account_id", "arrival_ms", F.coalesce(F.array_sort(F.array_distinct(names)), F.array().cast("array<string>")).alias("list_names"))
    return rows.where((F.size("list_names") > 0) | F.startswith("account_id", F.lit(cfg.blacklist_prefix)))


def watchlist_writer(read_entries: Callable[[SparkSession], DataFrame], path: str, cfg: ScreenConfig = ScreenConfig()):
    """``foreachBatch`` function for a stream of messages. The list is read anew for each micro-batch.

    A message that is read again in a later micro-batch is written again; of
    its rows, the one of the newest batch counts (``logs.latest_per_key``).
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        found = listed_transactions(parse_wire(messages), read_entries(messages.sparkSession), cfg)
        write_batch(found, path, batch_id)

    return write
