"""Mixing sources to target weights by the word.

Documents get hash-random keys, and each source is cut where the running sum
of its documents' sizes, in key order, reaches the source's budget. The sums
are taken over ranges of keys first, and then within the one range that holds
the cut, so no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.llm.storage import materialise

RANGES = 4096  # of keys, for each source
MAX_BROADCAST = 100_000  # sources; their cuts then take a few MB


def word_count(text: Column | str) -> Column:
    """Runs of anything but the space and the controls from tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Of (source, source_size), a row each: the words that each source is to give.

    Sources take their weights in code-point order, null last, and the
    sequence of weights repeats. They share ``share`` times all words. What
    would take a source beyond ``most`` times its size goes to the others by
    weight. In order of the share at which a source is full, the full ones
    come first, so one running sum settles all of them.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = (sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
            .withColumn("fill", F.col("most") / F.col("weight"))
            .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(after)))
    first_free = F.min(F.when(F.col("level") < F.col("fill"), F.struct("fill", "level"))).over(everything)
    return rows.withColumn("target", F.least("most", F.coalesce(first_free["level"] * F.col("weight"), "most"))).select(
        "source", "source_size", "target")


def mix(docs: DataFrame, seed: int = 17, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Adds to each document how many of its words the mix takes.

    The new columns are ``mix`` with ``size``, ``source_size``, ``target`` (of
    the document's source, see ``source_targets``) and ``taken``. A source
    whose target is beyond its size gives all documents once for each whole
    epoch, and then documents in random order up to its exact budget; the
    document at the cut gives a part. Rows with the same key share that part
    in proportion to their sizes. The order depends on the id, the size and
    the seed alone, so reruns agree. Null is a source of its own; null, empty
    and blank texts have size 0 and give nothing. A ``mix`` column in the
    input is replaced.
    """
    docs = docs.drop("mix")
    keyed = docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"), F.col(id_col).alias("id"))
    keyed = materialise(keyed.select("source", "size", F.xxhash64("id", "size", F.lit(seed)).alias("key")))
    key_range = F.floor((F.col("key") / 2.0**64 + 0.5) * RANGES)
    ranges = materialise(keyed.groupBy("source", key_range.alias("range")).agg(F.sum("size").alias("size")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    size = F.greatest("source_size", F.lit(1))
    budgets = materialise(targets.withColumn("epochs", F.floor(F.col("target") / size)).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * size).cast("long")))

    def at_cut(sums: DataFrame, order: str) -> DataFrame:
        """The row of each source in which the running sum passes the budget."""
        before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).where(
            (F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    cut_ranges = at_cut(ranges.join(budgets, same(ranges, budgets)).select(ranges["*"], "rest"), "range").select(
        F.col("source").alias("cut_source"), F.col("range").alias("cut_range"), (F.col("rest") - F.col("before")).alias("rest"))
    inside = (keyed.withColumn("range", key_range)
              .join(F.broadcast(cut_ranges) if budgets.count() <= MAX_BROADCAST else cut_ranges,
                    F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("range") == F.col("cut_range")))
              .groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("rest").alias("rest")))
    cuts = at_cut(inside, "key").select(
        F.col("source").alias("cut_source"), "key", ((F.col("rest") - F.col("before")) / F.col("size")).alias("part"))
    cuts = materialise(budgets.join(cuts, budgets["source"].eqNullSafe(cuts["cut_source"]), "left").select(
        F.struct("source", "source_size", "target", "epochs", "key", "part").alias("cut")))
    if cuts.count() <= MAX_BROADCAST:
        cuts = F.broadcast(cuts)

    key = F.xxhash64(id_col, "mix.size", F.lit(seed))
    extra = F.when(key < F.col("cut.key"), F.col("mix.size")).when(
        key == F.col("cut.key"), F.round(F.col("mix.size") * F.col("cut.part")).cast("long")).otherwise(0)
    return (docs.withColumn("mix", F.struct(word_count(text_col).alias("size")))
            .join(cuts, F.col(source_col).eqNullSafe(F.col("cut.source")))
            .withColumn("mix", F.struct(F.col("mix.size").alias("size"), F.col("cut.source_size").alias("source_size"),
                                        F.col("cut.target").alias("target"),
                                        (F.col("mix.size") * F.col("cut.epochs") + extra).alias("taken")))
            .drop("cut"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as the mix takes it. The one at a source's cut counts by its nearer whole."""
    times = F.round(F.col("mix.taken") / F.greatest("mix.size", F.lit(1))).cast("int")
    return mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(0), times))).drop("mix")
