"""txscreen: payment-transaction screening on Spark.

The package screens JSON or typed transactions with per-row rules and a
per-account velocity rule, routes alerts and clean rows to keyed sinks,
answers the summary, time-series and top-k reports over the result tables,
computes producer traffic metrics and seeds labelled anomalies into real
traffic.  Everything is expressed with the DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans it and the work scales with the
cluster.
"""

from txscreen.config import ScreenConfig

__all__ = ["ScreenConfig"]
