"""Account watchlist screening: the blacklist rule with the list held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.config import BLACKLIST_PREFIX


def listed_accounts(watchlist: DataFrame) -> DataFrame:
    """One row per listed account id (exact text) with its sorted, distinct list names."""
    return watchlist.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.sort_array(F.collect_set("list_name")).alias("list_names"))


def watchlist_screen(transactions: DataFrame, watchlist: DataFrame,
                     prefix: str = BLACKLIST_PREFIX) -> DataFrame:
    """Per transaction: whether its account is listed (table or prefix) and on which lists.

    Adaptive execution picks the join by the measured size of the list.
    """
    tx = transactions.select("record_id", "account_id").dropDuplicates(["record_id"])
    joined = tx.join(listed_accounts(watchlist), "account_id", "left")
    names = F.coalesce(F.col("list_names"), F.array().cast("array<string>"))
    return joined.select(
        "record_id", "account_id",
        ((F.size(names) > 0) | F.coalesce(F.col("account_id").startswith(prefix), F.lit(False))).alias("listed"),
        names.alias("list_names"),
    )
