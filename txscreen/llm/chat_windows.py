"""Formatting conversations for training, in windows with a token budget.

Running sums of the turns' tokens decide where windows begin, so a conversation
of any length is cut without reading it in one piece. Turns are never split. Each
window starts with the conversation's system turn and with a few turns of
history, and only what an assistant says for the first time is a target.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.llm.storage import materialise
from txscreen.llm.token_counts import with_token_count

START, STOP = "<|im_start|>", "<|im_end|>\n"
TURNS_A_PART = 1024  # numbers of turns whose tokens are added up in one task
FIRST = -2**62  # place of turns without a number


def _escaped(text: Column) -> Column:
    """Puts a backslash between ``<`` and ``|``, behind any that are there, so that a text can't hold a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role_line(role: Column) -> Column:
    return _escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescaped(line))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of formatted turns, as they were."""
    for turn in text.split(STOP)[:-1]:
        line, said = turn.removeprefix(START).split("\n", 1)
        yield _role(line), _unescaped(said)


def read_targets(text: str, loss: list[dict[str, int]]) -> Iterator[str]:
    """The texts under a window's loss mask, as they were."""
    return (_unescaped(text[span["start"]:span["stop"]]) for span in loss)


def _with_sums(turns: DataFrame) -> DataFrame:
    """Numbers the turns of each conversation and adds up the tokens before each, in parts and then over parts.

    ``head`` is the system turn's length in tokens, if the conversation begins
    with one; it doesn't count in the sums.
    """
    part = ["conv", "part"]
    order = Window.partitionBy(*part).orderBy("place", "role", "text")
    turns = turns.withColumn("part", F.floor(F.col("place") / TURNS_A_PART)).withColumns({
        "number": F.row_number().over(order), "next": F.lead("tokens").over(order)})
    begins = (F.col("number") == 1) & (F.col("role") == "system")
    turns = materialise(turns.withColumn("begins", begins))
    parts = turns.groupBy(*part).agg(F.count("*").alias("turns"), F.sum("tokens").alias("sum"),
                                     F.max(F.when(F.col("begins"), F.col("tokens"))).alias("head"))
    over = Window.partitionBy("conv").orderBy("part")
    head = F.coalesce(F.first("head").over(over.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    before = over.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*part, head.alias("head"), F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns"),
                         F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum"))
    turns = turns.join(parts, part).withColumn("number", F.col("number") + F.col("turns"))
    turns = turns.withColumn("begins", F.col("begins") & (F.col("number") == 1))
    inside = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return turns.withColumn("before", F.greatest(F.col("sum") + inside - F.col("head"), F.lit(0))).drop("part", "turns", "sum", "place")


def chat_windows(turns: DataFrame, ranks_file: str, budget: int = 2048, history: int = 512, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Formats conversations as windows of at most ``budget`` tokens, with up to ``history`` of them repeated from before.

    A turn is written as ``<|im_start|>role``, a line end, its text and
    ``<|im_end|>``. Marks inside texts are escaped; ``read_turns`` and
    ``read_targets`` give back what was said. A system turn at the beginning is repeated in every window. A turn
    that is too long for the budget is kept whole and gets a window of its own.

    Returns for each window ``conv_id``, ``first_turn`` (the number of its first
    new turn, from 1), ``text``, ``tokens``, ``fresh`` (where in the text new turns begin) and ``loss``, the (start, stop)
    of each assistant text that is new, in characters from 0. Null roles and texts
    count as empty. Turns with the same number are ordered by role and text, and repeated rows are turns of their own. Turns without a
    number come first, and those without an id form one conversation.
    """
    said = turns.select(F.struct(F.col(id_col).alias("id")).alias("conv"), F.coalesce(F.col(turn_col).cast("long"), F.lit(FIRST)).alias("place"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    said = said.withColumn("text", _escaped(F.col("text")))
    said = said.withColumn("turn", F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n"), "text", F.lit(STOP)))
    summed = _with_sums(with_token_count(said, ranks_file, "turn").drop("version"))

    # New turns that begin in the same half of the free budget share a window; longer ones than that stand alone.
    half = F.greatest(budget - F.col("head"), F.lit(budget // 2)) / 2
    alone = F.when(F.col("begins"), F.col("next") > half).otherwise(F.col("tokens") > half)
    summed = summed.withColumn("half", half).withColumn("cell", F.floor(F.col("before") / F.col("half")))
    new = materialise(summed.withColumn("window", 2 * F.col("cell") + F.coalesce(alone, F.lit(False)).cast("int")).withColumn("new", F.lit(True)))
    counted = F.when(~F.col("begins"), F.col("tokens"))
    windows = materialise(new.groupBy("conv", "cell", "window").agg(
        F.min(F.when(~F.col("begins"), F.col("before"))).alias("from"), F.max("begins").alias("first"),
        F.least(F.lit(history), F.max("half"), budget - F.max("head") - F.sum(counted)).alias("room")))

    columns = ["conv", "window", "number", "role", "text", "turn", "tokens", "new"]
    earlier = new.where("not begins").drop("window").withColumn("cell", F.explode(F.array("cell", F.col("cell") + 1)))
    repeated = earlier.join(windows, ["conv", "cell"]).where("before < from and before >= from - room")
    heads = new.where("begins").drop("window").join(windows.where("not first").select("conv", "window"), "conv")
    rows = new.select(*columns)
    for again in (repeated, heads):
        rows = rows.union(again.withColumn("new", F.lit(False)).select(*columns))

    order = Window.partitionBy("conv", "window").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stop = F.col("end") - len(STOP)
    target = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct((stop - F.length("text")).cast("int").alias("start"), stop.cast("int").alias("stop")))
    rows = rows.withColumn("end", F.sum(F.length("turn")).over(order))
    formed = rows.groupBy("conv", "window").agg(
        F.min(F.when(F.col("new"), F.col("number"))).alias("first_turn"),
        F.array_sort(F.collect_list(F.struct("number", "turn"))).alias("turns"), F.sum("tokens").alias("tokens"),
        F.min(F.when(F.col("new"), F.col("end") - F.length("turn"))).cast("int").alias("fresh"), F.sort_array(F.collect_list(target)).alias("loss"))
    return formed.select(F.col("conv.id").alias(id_col), "first_turn", F.array_join("turns.turn", "").alias("text"), "tokens", "fresh", "loss")
