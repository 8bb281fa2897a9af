"""Producer traffic metrics from a produce log or scraped counter samples.

The producer's counters, gauges and latency histogram are rebuilt from a
table of send attempts (``produce_log``) or from the scraped series
(``counter_samples``).  Sliding ranges are evaluated on per-step
aggregates: rows are first counted per step (map-side combined), and only
those small aggregates are spread over the evaluation times, so a range
never re-reads raw rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.functions.text import band

STEP_MS = 5000
LATENCY_BOUNDS = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0)
COUNTER_SUFFIXES = ("_total", "_count", "_sum", "_bucket")


def step_of(ms: Column, step_ms: int = STEP_MS) -> Column:
    """Index k of the step ``[k*step, (k+1)*step)`` holding ``ms``."""
    return ((ms - F.pmod(ms, F.lit(step_ms))) / F.lit(step_ms)).cast("bigint")


def step_ending_at(ms: Column, step_ms: int = STEP_MS) -> Column:
    """Index k of the step ``(k*step - step, k*step]`` holding ``ms`` (the evaluation time that first sees it)."""
    return step_of(ms + F.lit(step_ms - 1), step_ms)


def produce_counter_samples(log: DataFrame, step_ms: int = STEP_MS) -> DataFrame:
    """Running send count per instance and type, sampled at the end of each step with sends."""
    per_step = log.groupBy("instance", "tx_type", step_of(F.col("arrival_ms"), step_ms).alias("k")).agg(
        F.count(F.lit(1)).alias("n"))
    run = Window.partitionBy("instance", "tx_type").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return per_step.select(
        "instance", "tx_type",
        ((F.col("k") + 1) * F.lit(step_ms)).alias("sample_ms"),
        F.sum("n").over(run).cast("bigint").alias("value"),
    )


def series_name(series: Column) -> Column:
    return F.split(series, r"\{", 2).getItem(0)


def label(series: Column, name: str) -> Column:
    return F.regexp_extract(series, r"[{,]\s*" + name + r'="([^"]*)"', 1)


def counters(samples: DataFrame) -> DataFrame:
    """Samples of counter series; gauges are left out."""
    name = series_name(F.col("series"))
    return samples.where(functools.reduce(Column.__or__, [name.endswith(suffix) for suffix in COUNTER_SUFFIXES]))


def counter_rate(samples: DataFrame, range_ms: int = 30_000) -> DataFrame:
    """Per-second increase of each counter series over the trailing range.

    Consecutive samples give a delta (after a drop, the delta is the new
    value: a counter reset).  The increase at ``t`` sums the deltas of the
    pairs lying inside ``(t - range, t]``: the sum over the range minus the
    delta of its first sample, whose predecessor is outside.
    """
    rows = counters(samples).dropDuplicates(["instance", "series", "sample_ms"])
    series = Window.partitionBy("instance", "series").orderBy("sample_ms")
    prev = F.lag("value").over(series)
    delta = F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    with_delta = rows.withColumn("_delta", delta)
    frame = series.rangeBetween(-(range_ms - 1), 0)
    increase = F.sum("_delta").over(frame) - F.first("_delta").over(frame)
    return with_delta.select(
        "instance", "series", "sample_ms",
        (increase / F.lit(range_ms / 1000.0)).alias("rate"),
    )


def _spread(per_step: DataFrame, range_ms: int, step_ms: int) -> DataFrame:
    """Copies each step aggregate to every evaluation time whose range holds it."""
    reach = range_ms // step_ms
    return per_step.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(reach - 1)))).withColumn(
        "t_ms", (F.col("k") + F.col("_j")) * F.lit(step_ms))


def throughput_by_type(log: DataFrame, range_ms: int = 30_000, step_ms: int = STEP_MS) -> DataFrame:
    """Sends per second of normal, anomalous and all traffic over a sliding range."""
    is_normal = F.col("tx_type") == "normal"
    per_step = log.groupBy(step_ending_at(F.col("arrival_ms"), step_ms).alias("k")).agg(
        F.count_if(is_normal).alias("normal"), F.count_if(~is_normal).alias("other"))
    secs = range_ms / 1000.0
    out = _spread(per_step, range_ms, step_ms).groupBy("t_ms").agg(
        (F.sum("normal") / F.lit(secs)).alias("normal_tps"),
        (F.sum("other") / F.lit(secs)).alias("anomalous_tps"))
    out = out.withColumn("total_tps", F.col("normal_tps") + F.col("anomalous_tps"))
    return out.select(
        F.timestamp_millis("t_ms").alias("t"), "normal_tps", "anomalous_tps", "total_tps",
        band("total_tps", (500, 2000)).alias("band"),
    ).orderBy("t")


def anomaly_share(log: DataFrame, range_ms: int = 60_000, step_ms: int = STEP_MS) -> DataFrame:
    """Percent of sends not labelled normal over the trailing range (over the total)."""
    per_step = log.groupBy(step_ending_at(F.col("arrival_ms"), step_ms).alias("k")).agg(
        F.count_if(F.col("tx_type") != "normal").alias("other"), F.count(F.lit(1)).alias("all"))
    out = _spread(per_step, range_ms, step_ms).groupBy("t_ms").agg(
        (F.lit(100.0) * F.sum("other") / F.sum("all")).alias("share_pct"))
    return out.select(F.timestamp_millis("t_ms").alias("t"), "share_pct",
                      band("share_pct", (15, 30)).alias("band")).orderBy("t")


def bound_label(b: float) -> str:
    return repr(float(b))


def latency_histogram(log: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Cumulative latency buckets per instance, with the ``+Inf`` total."""
    lat = F.col("latency_s")
    aggs = []
    for i, b in enumerate(bounds):
        aggs += [F.count_if(lat <= F.lit(b)).alias(f"c{i}"),
                 F.coalesce(F.sum(F.when(lat <= F.lit(b), lat)), F.lit(0.0)).alias(f"s{i}")]
    aggs += [F.count(F.lit(1)).alias("cinf"), F.coalesce(F.sum(lat), F.lit(0.0)).alias("sinf")]
    per_instance = log.where(lat.isNotNull()).groupBy("instance").agg(*aggs)
    buckets = [F.struct(F.lit(bound_label(b)).alias("le"), F.col(f"c{i}").alias("count"),
                        F.col(f"s{i}").alias("sum")) for i, b in enumerate(bounds)]
    buckets.append(F.struct(F.lit("+Inf").alias("le"), F.col("cinf").alias("count"), F.col("sinf").alias("sum")))
    return per_instance.select("instance", F.inline(F.array(*buckets)))


def histogram_quantiles(bucket_rates: DataFrame, qs=(0.5, 0.99), **carried: Column) -> DataFrame:
    """Quantiles from cumulative bucket rates, one row per group and q.

    ``bucket_rates`` has ``instance``, ``sample_ms``, ``bound`` (double,
    infinity for ``+Inf``) and ``rate``.  Within the bucket holding the rank
    the value is interpolated linearly; a rank in the ``+Inf`` bucket gives
    the top finite bound.  A group holds one row per bucket bound, so the
    per-group arrays are small and fixed in size.  ``carried`` names further
    aggregates of a group to return with each of its rows.
    """
    grouped = bucket_rates.groupBy("instance", "sample_ms").agg(
        F.array_sort(F.collect_list(F.struct("bound", "rate"))).alias("b"),
        *[c.alias(name) for name, c in carried.items()])
    total = F.get(F.filter("b", lambda x: x["bound"] == F.lit(float("inf"))), F.lit(0))["rate"]
    top_finite = F.array_max(F.transform(F.filter("b", lambda x: x["bound"] != F.lit(float("inf"))),
                                         lambda x: x["bound"]))
    rows = grouped.select("instance", "sample_ms", "b", *carried, total.alias("total"), top_finite.alias("top"),
                          F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    rank = F.col("q") * F.col("total")
    idx = F.array_position(F.transform("b", lambda x: x["rate"] >= rank), True)
    hit = F.element_at("b", idx.cast("int"))
    prev = F.when(idx > 1, F.element_at("b", (idx - 1).cast("int")))
    lower = F.coalesce(prev["bound"], F.lit(0.0))
    c0 = F.coalesce(prev["rate"], F.lit(0.0))
    interp = lower + (hit["bound"] - lower) * (rank - c0) / (hit["rate"] - c0)
    value = (F.when((F.col("total").isNull()) | (F.col("total") == 0), F.lit(None).cast("double"))
             .when(idx == 0, F.lit(None).cast("double"))
             .when(hit["bound"] == F.lit(float("inf")), F.col("top"))
             .otherwise(interp))
    return rows.select("instance", "sample_ms", "q", value.alias("latency_s"), *carried)


def _bucket_bound(series: Column) -> Column:
    le = label(series, "le")
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))


def latency_quantiles_from_buckets(samples: DataFrame, range_ms: int = 60_000, qs=(0.5, 0.99)) -> DataFrame:
    buckets = samples.where(series_name(F.col("series")) == "produce_latency_seconds_bucket")
    rates = counter_rate(buckets, range_ms)
    return histogram_quantiles(rates.select("instance", "sample_ms", _bucket_bound(F.col("series")).alias("bound"), "rate"), qs)


def latency_quantiles_over_resets(samples: DataFrame, range_ms: int = 60_000, qs=(0.5, 0.99)) -> DataFrame:
    """Latency quantiles per scrape, with the number of counter resets in the range.

    Every bucket is read at every scrape time of its instance, also where its
    own sample was missed: its increase is that of the samples it has in
    ``(t - range, t]``, each bucket finding its own resets.
    """
    rows = samples.where(series_name(F.col("series")) == "produce_latency_seconds_bucket").select(
        "instance", "sample_ms", _bucket_bound(F.col("series")).alias("bound"), "value").where(
        F.col("bound").isNotNull()).dropDuplicates(["instance", "bound", "sample_ms"])
    series = Window.partitionBy("instance", "bound").orderBy("sample_ms")
    before = F.lag("value").over(series)
    reset = before.isNotNull() & (F.col("value") < before)
    steps = rows.select(
        "instance", "sample_ms", "bound",
        F.when(before.isNull() | reset, F.when(reset, F.col("value")).otherwise(0.0))
         .otherwise(F.col("value") - before).alias("step"),
        reset.cast("bigint").alias("reset"))
    # One row per scrape and bucket; the bounds are the few distinct ones of the histogram.
    bounds = rows.agg(F.collect_set("bound")).scalar()
    scrapes = rows.select("instance", "sample_ms").distinct().select("instance", "sample_ms", F.explode(bounds).alias("bound"))
    grid = scrapes.join(steps, ["instance", "sample_ms", "bound"], "left")
    # The first sample of a range has no pair inside it, so its own step is taken off the sum.
    reach = series.rangeBetween(-(range_ms - 1), 0)

    def inside(c: str) -> Column:
        return F.sum(c).over(reach) - F.first(c, ignorenulls=True).over(reach)

    increases = grid.select("instance", "sample_ms", "bound", inside("step").alias("rate"), inside("reset").alias("reset"))
    resets = F.coalesce(F.max(F.when(F.col("bound") == float("inf"), F.col("reset"))), F.lit(0).cast("bigint"))
    return histogram_quantiles(increases.where(F.col("rate").isNotNull()), qs, resets=resets)


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Exact median and p99 per minute (linear interpolation between order statistics).

    A histogram of each minute tells in which bins the wanted order statistics
    lie. Only the values of those bins, equal ones counted together, are put in order.
    """
    lat = F.col("latency_s")
    # Grows with the value: 32 bins each time a latency doubles, from a microsecond on.
    bin_ = F.when(F.isnan(lat), F.lit(1 << 20)).otherwise(F.floor(F.signum(lat) * F.log2(1 + F.abs(lat) * 1e6) * 32)).cast("int")
    rows = log.where(lat.isNotNull()).select(F.date_trunc("minute", F.timestamp_millis("arrival_ms")).alias("minute"), bin_.alias("bin"), lat.alias("x"))

    def ranked(counts: DataFrame, part: list[str], order: str) -> DataFrame:
        """Adds ``upto``, the running count in order of value."""
        return counts.withColumn("upto", F.sum("c").over(Window.partitionBy(*part).orderBy(order)))

    bins = ranked(rows.groupBy("minute", "bin").agg(F.count(F.lit(1)).alias("c")), ["minute"], "bin")
    bins = bins.withColumn("n", F.sum("c").over(Window.partitionBy("minute")))
    ranks = {}
    for name, q in (("p50", 0.5), ("p99", 0.99)):
        h = (F.col("n") - 1) * F.lit(q)
        ranks[name] = (F.floor(h), F.least(F.floor(h) + 1, F.col("n") - 1), h - F.floor(h))

    def holds(rank: Column) -> Column:
        return (rank < F.col("upto")) & (rank >= F.col("upto") - F.col("c"))

    wanted = bins.where(functools.reduce(Column.__or__, [holds(r) for low, high, _ in ranks.values() for r in (low, high)]))
    wanted = wanted.select("minute", "bin", "n", (F.col("upto") - F.col("c")).alias("before"))
    values = ranked(rows.join(wanted, ["minute", "bin"]).groupBy("minute", "bin", "before", "n", "x").agg(F.count(F.lit(1)).alias("c")),
                    ["minute", "bin"], "x").withColumn("upto", F.col("upto") + F.col("before"))
    found = [F.max(F.when(holds(r), F.col("x"))).alias(f"{name}_{end}")
             for name, (low, high, _) in ranks.items() for end, r in (("low", low), ("high", high))]
    between = lambda name: F.col(f"{name}_low") + ranks[name][2] * (F.col(f"{name}_high") - F.col(f"{name}_low"))
    return values.groupBy("minute", "n").agg(*found).select(
        "minute", between("p50").alias("p50"), between("p99").alias("p99"), "n").orderBy("minute")


def latency_percentiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and p99 per minute from a mergeable quantile sketch (rank error <= n / accuracy)."""
    lat = log.where(F.col("latency_s").isNotNull())
    return lat.groupBy(F.date_trunc("minute", F.timestamp_millis("arrival_ms")).alias("minute")).agg(
        F.percentile_approx("latency_s", [0.5, 0.99], accuracy).alias("_p"), F.count(F.lit(1)).alias("n"),
    ).select("minute", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p99"), "n").orderBy("minute")


def produce_error_total(log: DataFrame) -> DataFrame:
    return log.groupBy("instance").agg(
        F.count_if(F.col("is_error")).alias("errors"), F.count(F.lit(1)).alias("sends"))


def queue_depth_series(log: DataFrame, step_ms: int = STEP_MS) -> DataFrame:
    """Last queue-depth reading per instance and step (latest arrival, then largest depth)."""
    return log.where(F.col("queue_depth").isNotNull()).groupBy(
        "instance", step_of(F.col("arrival_ms"), step_ms).alias("k")
    ).agg(F.max(F.struct("arrival_ms", "queue_depth")).alias("_last")).select(
        "instance", ((F.col("k") + 1) * F.lit(step_ms)).alias("sample_ms"),
        F.col("_last.queue_depth").alias("queue_depth"))


def interval_tps(log: DataFrame, step_ms: int = STEP_MS) -> DataFrame:
    """Sends per second per instance and fixed interval, plus an all-instance row ('*')."""
    keyed = log.select("instance", step_of(F.col("arrival_ms"), step_ms).alias("k"))
    out = keyed.rollup("k", "instance").agg(
        F.count(F.lit(1)).alias("sends"), F.grouping("instance").alias("_all"), F.grouping("k").alias("_gk"))
    out = out.where(F.col("_gk") == 0)
    return out.select(
        F.when(F.col("_all") == 1, F.lit("*")).otherwise(F.col("instance")).alias("instance"),
        F.timestamp_millis(F.col("k") * F.lit(step_ms)).alias("interval_start"),
        "sends",
        (F.col("sends") / F.lit(step_ms / 1000.0)).alias("tps"),
    )


def _typed_counter_rates(samples: DataFrame, range_ms: int) -> DataFrame:
    produced = samples.where(series_name(F.col("series")) == "tx_produced_total")
    rates = counter_rate(produced, range_ms)
    return rates.withColumn("tx_type", label(F.col("series"), "tx_type"))


def throughput_from_counters(samples: DataFrame, range_ms: int = 30_000) -> DataFrame:
    rates = _typed_counter_rates(samples, range_ms)
    normal = F.col("tx_type") == "normal"
    out = rates.groupBy("instance", "sample_ms").agg(
        F.coalesce(F.sum(F.when(normal, F.col("rate"))), F.lit(0.0)).alias("normal_tps"),
        F.coalesce(F.sum(F.when(~normal, F.col("rate"))), F.lit(0.0)).alias("anomalous_tps"))
    out = out.withColumn("total_tps", F.col("normal_tps") + F.col("anomalous_tps"))
    return out.withColumn("band", band("total_tps", (500, 2000)))


def anomaly_share_from_counters(samples: DataFrame, range_ms: int = 60_000) -> DataFrame:
    rates = _typed_counter_rates(samples, range_ms)
    out = rates.groupBy("instance", "sample_ms").agg(
        F.sum(F.when(F.col("tx_type") != "normal", F.col("rate")).otherwise(0.0)).alias("_other"),
        F.sum("rate").alias("_all"))
    share = F.when(F.col("_all") != 0, F.lit(100.0) * F.col("_other") / F.col("_all"))
    return out.select("instance", "sample_ms", share.alias("share_pct")).withColumn(
        "band", band("share_pct", (15, 30)))


# -- SQL statements of the results ------------------------------------------------------------
# The metrics stated in plain SQL over ``produce_log`` and ``counter_samples``
# (DuckDB dialect), used by the tests as an independent statement of each.

PRODUCE_COUNTER_SAMPLES_SQL = """
WITH s AS (SELECT instance, tx_type, floor(arrival_ms / 5000)::BIGINT AS k, count(*) AS n
           FROM produce_log GROUP BY ALL)
SELECT instance, tx_type, (k + 1) * 5000 AS sample_ms,
       (sum(n) OVER (PARTITION BY instance, tx_type ORDER BY k ROWS UNBOUNDED PRECEDING))::BIGINT AS value
FROM s
"""

THROUGHPUT_BY_TYPE_SQL = """
WITH e AS (SELECT (ceil(arrival_ms / 5000)::BIGINT + r.j) * 5000 AS t_ms, tx_type
           FROM produce_log, range(0, 6) AS r(j)),
g AS (SELECT t_ms, count(*) FILTER (WHERE tx_type = 'normal') / 30.0 AS normal_tps,
             count(*) FILTER (WHERE tx_type <> 'normal') / 30.0 AS anomalous_tps FROM e GROUP BY t_ms)
SELECT make_timestamp(t_ms * 1000) AS t, normal_tps, anomalous_tps, normal_tps + anomalous_tps AS total_tps,
       (normal_tps + anomalous_tps >= 500)::INT + (normal_tps + anomalous_tps >= 2000)::INT AS band
FROM g ORDER BY t
"""

ANOMALY_SHARE_SQL = """
WITH e AS (SELECT (ceil(arrival_ms / 5000)::BIGINT + r.j) * 5000 AS t_ms, tx_type
           FROM produce_log, range(0, 12) AS r(j)),
g AS (SELECT t_ms, 100.0 * count(*) FILTER (WHERE tx_type <> 'normal') / count(*) AS share_pct
      FROM e GROUP BY t_ms)
SELECT make_timestamp(t_ms * 1000) AS t, share_pct, (share_pct >= 15)::INT + (share_pct >= 30)::INT AS band
FROM g ORDER BY t
"""

LATENCY_HISTOGRAM_SQL = """
WITH b(le, bound) AS (VALUES ('0.001', 0.001), ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025),
                             ('0.05', 0.05), ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('1.0', 1.0),
                             ('+Inf', 'inf'::DOUBLE))
SELECT p.instance, b.le, count(*) FILTER (WHERE p.latency_s <= b.bound)::BIGINT AS count,
       coalesce(sum(p.latency_s) FILTER (WHERE p.latency_s <= b.bound), 0.0) AS sum
FROM produce_log p, b WHERE p.latency_s IS NOT NULL GROUP BY p.instance, b.le
"""

LATENCY_PERCENTILES_SQL = """
SELECT date_trunc('minute', make_timestamp(arrival_ms * 1000)) AS minute,
       quantile_cont(latency_s, 0.5) AS p50, quantile_cont(latency_s, 0.99) AS p99, count(*)::BIGINT AS n
FROM produce_log WHERE latency_s IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PRODUCE_ERROR_TOTAL_SQL = """
SELECT instance, count(*) FILTER (WHERE is_error)::BIGINT AS errors, count(*)::BIGINT AS sends
FROM produce_log GROUP BY instance
"""

QUEUE_DEPTH_SERIES_SQL = """
SELECT instance, (floor(arrival_ms / 5000)::BIGINT + 1) * 5000 AS sample_ms,
       arg_max(queue_depth, [arrival_ms, queue_depth]) AS queue_depth
FROM produce_log WHERE queue_depth IS NOT NULL GROUP BY 1, 2
"""

INTERVAL_TPS_SQL = """
WITH k AS (SELECT instance, floor(arrival_ms / 5000)::BIGINT AS k FROM produce_log)
SELECT instance, make_timestamp(k * 5000 * 1000) AS interval_start, count(*)::BIGINT AS sends, count(*) / 5.0 AS tps
FROM k GROUP BY instance, k
UNION ALL
SELECT '*', make_timestamp(k * 5000 * 1000), count(*)::BIGINT, count(*) / 5.0 FROM k GROUP BY k
"""

COUNTER_RATE_SQL = """
WITH c AS (
  SELECT DISTINCT instance, series, sample_ms, value FROM counter_samples
  WHERE regexp_matches(split_part(series, '{', 1), '(_total|_count|_sum|_bucket)$')),
d AS (
  SELECT *, coalesce(CASE WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END
                     * (lag(value) OVER w IS NOT NULL)::INT, 0.0) AS delta
  FROM c WINDOW w AS (PARTITION BY instance, series ORDER BY sample_ms))
SELECT instance, series, sample_ms,
       (sum(delta) OVER r - first_value(delta) OVER r) / 30.0 AS rate
FROM d WINDOW r AS (PARTITION BY instance, series ORDER BY sample_ms RANGE BETWEEN 29999 PRECEDING AND CURRENT ROW)
"""

LATENCY_QUANTILES_OVER_RESETS_SQL = """
WITH s AS (
  SELECT DISTINCT instance, sample_ms, value,
         replace(regexp_extract(series, 'le="([^"]*)"', 1), '+Inf', 'inf')::DOUBLE AS bound
  FROM counter_samples WHERE starts_with(series, 'produce_latency_seconds_bucket{')),
p AS (
  SELECT t.instance, t.sample_ms, s.bound, s.value, lag(s.value) OVER (
           PARTITION BY t.instance, t.sample_ms, s.bound ORDER BY s.sample_ms) AS prev
  FROM (SELECT DISTINCT instance, sample_ms FROM s) t
  JOIN s ON s.instance = t.instance AND s.sample_ms > t.sample_ms - 60000 AND s.sample_ms <= t.sample_ms),
i AS (
  SELECT instance, sample_ms, bound, count(*) FILTER (WHERE value < prev) AS resets,
         coalesce(sum(CASE WHEN value < prev THEN value ELSE value - prev END), 0) AS inc
  FROM p GROUP BY ALL),
b AS (
  SELECT *, lag(bound, 1, 0.0) OVER w AS lower, lag(inc, 1, 0.0) OVER w AS c0
  FROM i WINDOW w AS (PARTITION BY instance, sample_ms ORDER BY bound)),
t AS (
  SELECT instance, sample_ms, q.q, max(inc) FILTER (WHERE isinf(bound)) * q.q AS rank,
         coalesce(max(resets) FILTER (WHERE isinf(bound)), 0)::BIGINT AS resets
  FROM i, (VALUES (0.5::DOUBLE), (0.99::DOUBLE)) q(q) GROUP BY instance, sample_ms, q.q)
SELECT t.instance, t.sample_ms, t.q,
       CASE WHEN rank > 0 THEN arg_min(CASE WHEN isinf(bound) THEN 1.0
         ELSE lower + (bound - lower) * (rank - c0) / (inc - c0) END, bound) FILTER (WHERE inc >= rank) END AS latency_s,
       t.resets
FROM t JOIN b USING (instance, sample_ms) GROUP BY t.instance, t.sample_ms, t.q, rank, t.resets
"""

_TYPED_RATES_SQL = """
WITH c AS (
  SELECT DISTINCT instance, series, sample_ms, value FROM counter_samples
  WHERE split_part(series, '{{', 1) = 'tx_produced_total'),
d AS (
  SELECT *, coalesce(CASE WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END
                     * (lag(value) OVER w IS NOT NULL)::INT, 0.0) AS delta
  FROM c WINDOW w AS (PARTITION BY instance, series ORDER BY sample_ms)),
r AS (
  SELECT instance, series, sample_ms, regexp_extract(series, 'tx_type="([^"]*)"', 1) AS tx_type,
         (sum(delta) OVER q - first_value(delta) OVER q) / {secs} AS rate
  FROM d WINDOW q AS (PARTITION BY instance, series ORDER BY sample_ms
                      RANGE BETWEEN {reach} PRECEDING AND CURRENT ROW))
"""

THROUGHPUT_FROM_COUNTERS_SQL = _TYPED_RATES_SQL.format(secs="30.0", reach=29999) + """
, g AS (SELECT instance, sample_ms,
               coalesce(sum(rate) FILTER (WHERE tx_type = 'normal'), 0.0) AS normal_tps,
               coalesce(sum(rate) FILTER (WHERE tx_type <> 'normal'), 0.0) AS anomalous_tps
        FROM r GROUP BY instance, sample_ms)
SELECT instance, sample_ms, normal_tps, anomalous_tps, normal_tps + anomalous_tps AS total_tps,
       (normal_tps + anomalous_tps >= 500)::INT + (normal_tps + anomalous_tps >= 2000)::INT AS band
FROM g
"""

ANOMALY_SHARE_FROM_COUNTERS_SQL = _TYPED_RATES_SQL.format(secs="60.0", reach=59999) + """
, g AS (SELECT instance, sample_ms, sum(CASE WHEN tx_type <> 'normal' THEN rate ELSE 0.0 END) AS o,
               sum(rate) AS a FROM r GROUP BY instance, sample_ms),
s AS (SELECT instance, sample_ms, CASE WHEN a <> 0 THEN 100.0 * o / a END AS share_pct FROM g)
SELECT instance, sample_ms, share_pct,
       CASE WHEN share_pct IS NOT NULL THEN (share_pct >= 15)::INT + (share_pct >= 30)::INT END AS band
FROM s
"""
