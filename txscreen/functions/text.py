"""Formatting helpers shared by the screen and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp(arrival_ms) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, whatever the session's time zone."""
    ms = col(arrival_ms)
    seconds = F.floor(ms / 1000).cast("decimal(18,6)")
    whole = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0"))


def double_text(c) -> Column:
    """Shortest text that reads back as the same double (``9500.5``, ``1.0E7``)."""
    return col(c).cast("string")


def band(c, thresholds) -> Column:
    """Number of ``thresholds`` that ``c`` reaches (``>=``); null stays null."""
    c = col(c)
    total = F.lit(0)
    for t in thresholds:
        total = total + F.when(c >= F.lit(t), 1).otherwise(0)
    return F.when(c.isNotNull(), total.cast("int"))


def round_half_up(c, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Rounding goes through an exact decimal so that a mean like 1.005 is
    rounded on its decimal value, as SQL databases do for ``numeric``.
    """
    return F.round(col(c).cast("decimal(38,10)"), digits).cast("double")


def minute(c) -> Column:
    return F.date_trunc("minute", col(c))
