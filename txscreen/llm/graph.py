"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.llm.storage import materialise


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Links every ``v`` next to ``u``, and ``u`` itself, to the smallest node among them."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return pairs.join(smallest, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .where("u <> v").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    stars = _to_smallest(down)
    return (stars.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(stars.select("u", F.col("low").alias("v"))).where("u <> v").distinct())


def components(links: DataFrame) -> DataFrame:
    """Maps each linked node to the smallest node that it can reach.

    ``links`` has two integer columns, in any order and with repeats; links
    to itself or to null are ignored. Returns ``node`` and ``component``, a
    row for each node of a link except the smallest of each component. The
    number of passes grows with the logarithm of the longest path.
    """
    first, second = links.columns
    links = links.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u <> v")
    before = None
    while True:
        links = materialise(_small_star(_large_star(links)))
        after = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = after
