"""Analytics over the app event stream as landed: pivots, address and port filters, daily
series with rolling and running statistics, contributions, heat maps, the booking funnel,
time grains, resampling, overlays, calendar heat maps, paired tests, distinct-customer
estimates, nested properties, alert rules and the screen transition graph.

Daily series are aggregated first (one row per series and day) and every window runs
over those aggregates. Each ``*_SQL`` constant states the query's result in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.addresses import most_specific_network
from farelens.functions.temporal import time_bucket
from farelens.functions.text import ipv4_text
from farelens.operators import aggregates as agg
from farelens.operators import filters as flt
from farelens.operators import graph
from farelens.operators import windows as win
from farelens.sources import tables

UTC = dt.timezone.utc
PLATFORMS = ["android", "ios", "web"]


def daily(df: DataFrame, keys: list[str], time: str = "event_ts", extra: dict | None = None) -> DataFrame:
    """One row per series key and UTC day with the row count (and any extra aggregates)."""
    aggs = [F.count(F.lit(1)).alias("events")] + [c.alias(n) for n, c in (extra or {}).items()]
    return df.groupBy(*keys, F.date_trunc("day", time).alias("day")).agg(*aggs)


def _events(spark, folder) -> DataFrame:
    return tables.app_events(spark, folder)


# --------------------------------------------------------------------------- pivots

def pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event counts with one column per platform."""
    e = _events(spark, folder).withColumn("day", F.date_trunc("day", "event_ts"))
    return agg.pivot(e, ["day"], "platform", PLATFORMS, {"events": F.count(F.lit(1))}, fill_value=0)


PIVOT_WIDE_SQL = """
SELECT date_trunc('day', event_ts) AS day, count(*) FILTER (WHERE platform = 'android') AS android,
       count(*) FILTER (WHERE platform = 'ios') AS ios, count(*) FILTER (WHERE platform = 'web') AS web
FROM app_events GROUP BY 1
"""


def pivot_report_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Event amounts by region and platform with subtotals on both axes."""
    e = _events(spark, folder)
    out = agg.pivot_report(e, ["region"], ["platform"], {
        "events": F.count(F.lit(1)), "amount_sum": F.sum("amount_vnd"), "amount_avg": F.avg("amount_vnd")})
    return out.select("region", "platform", (F.col("__g_region") == 1).alias("region_total"),
                      (F.col("__g_platform") == 1).alias("platform_total"), "events", "amount_sum", "amount_avg")


PIVOT_REPORT_SUBTOTALS_SQL = """
SELECT region, platform, grouping(region) = 1 AS region_total, grouping(platform) = 1 AS platform_total,
       count(*) AS events, sum(amount_vnd) AS amount_sum, avg(amount_vnd) AS amount_avg
FROM app_events GROUP BY CUBE (region, platform)
"""


def pivot_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Cell counts by platform and event type as fractions of total, row and column."""
    return agg.pivot_fractions(_events(spark, folder), "platform", "event_type", F.count(F.lit(1)), "events")


PIVOT_FRACTIONS_SQL = """
WITH c AS (SELECT platform, event_type, count(*) AS events FROM app_events GROUP BY ALL)
SELECT platform, event_type, events, events / sum(events) OVER () AS frac_total,
       events / sum(events) OVER (PARTITION BY platform) AS frac_row,
       events / sum(events) OVER (PARTITION BY event_type) AS frac_col FROM c
"""


# ---------------------------------------------------------------- address filters

# Networks of the address filter example: a private /8, a documentation /24 and one host.
EXAMPLE_NETWORKS = ["10.0.0.0/8", "192.0.2.0/24", "203.0.113.7"]


def cidr_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose client address lies in the example networks, with the dotted address."""
    e = _events(spark, folder)
    return e.filter(flt.in_networks("client_ip", EXAMPLE_NETWORKS)).select(
        "event_id", "received_at", "client_ip", ipv4_text("client_ip").alias("ip_text"))


CIDR_FILTER_SQL = """
SELECT event_id, received_at, client_ip,
       CAST(client_ip // 16777216 % 256 AS VARCHAR) || '.' || CAST(client_ip // 65536 % 256 AS VARCHAR) || '.' ||
       CAST(client_ip // 256 % 256 AS VARCHAR) || '.' || CAST(client_ip % 256 AS VARCHAR) AS ip_text
FROM app_events
WHERE client_ip BETWEEN 167772160 AND 184549375 OR client_ip BETWEEN 3221225984 AND 3221226239 OR client_ip = 3405803783
"""


def port_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Events by client port for an IN list mixing a service name and a number, and for a
    lower bound given as a service name."""
    e = _events(spark, folder)
    a = e.filter(flt.port_predicate("client_port", "IN", ["https", 8080])) \
        .groupBy("client_port").agg(F.count(F.lit(1)).alias("events")).select(F.lit("in_list").alias("rule"), "*")
    b = e.filter(flt.port_predicate("client_port", ">=", "https")) \
        .groupBy("client_port").agg(F.count(F.lit(1)).alias("events")).select(F.lit("at_least_https").alias("rule"), "*")
    return a.unionByName(b)


PORT_FILTER_SQL = """
SELECT 'in_list' AS rule, client_port, count(*) AS events FROM app_events WHERE client_port IN (443, 8080) GROUP BY ALL
UNION ALL
SELECT 'at_least_https', client_port, count(*) FROM app_events WHERE client_port >= 443 GROUP BY ALL
"""


# ------------------------------------------------------------------- daily series

def rolling_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row rolling sum, mean and sample deviation of daily events per platform."""
    d = daily(_events(spark, folder), ["platform"])
    order = ["day"]
    out = win.rolling(d, {"events": "roll_sum"}, "sum", 7, ["platform"], order, trim=False)
    out = win.rolling(out, {"events": "roll_mean"}, "mean", 7, ["platform"], order, trim=False)
    return win.rolling(out, {"events": "roll_std"}, "std", 7, ["platform"], order)


ROLLING_WINDOW_STATS_SQL = """
WITH d AS (SELECT platform, date_trunc('day', event_ts) AS day, count(*) AS events FROM app_events GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY day) AS rn,
             sum(events) OVER (PARTITION BY platform ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_sum,
             avg(events) OVER (PARTITION BY platform ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_mean,
             stddev_samp(events) OVER (PARTITION BY platform ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_std
      FROM d)
SELECT platform, day, events, CAST(roll_sum AS DOUBLE) AS roll_sum, roll_mean, roll_std FROM w WHERE rn >= 7
"""


def cumulative_series(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals and running maximum of daily events and amounts per platform."""
    d = daily(_events(spark, folder), ["platform"], extra={"amount": F.sum("amount_vnd")})
    out = win.cumulative(d, {"events": "cum_events", "amount": "cum_amount"}, "sum", ["platform"], ["day"])
    out = win.cumulative(out, {"events": "max_events"}, "max", ["platform"], ["day"])
    return out.select("platform", "day", "events", "amount", "cum_events",
                      F.col("cum_amount").cast("double").alias("cum_amount"), "max_events")


CUMULATIVE_SERIES_SQL = """
WITH d AS (SELECT platform, date_trunc('day', event_ts) AS day, count(*) AS events, sum(amount_vnd) AS amount
           FROM app_events GROUP BY ALL)
SELECT platform, day, events, amount,
       sum(events) OVER (PARTITION BY platform ORDER BY day ROWS UNBOUNDED PRECEDING) AS cum_events,
       sum(coalesce(amount, 0)) OVER (PARTITION BY platform ORDER BY day ROWS UNBOUNDED PRECEDING) AS cum_amount,
       max(events) OVER (PARTITION BY platform ORDER BY day ROWS UNBOUNDED PRECEDING) AS max_events
FROM d
"""


def series_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Differences of daily events per platform from the previous and the next row."""
    d = daily(_events(spark, folder), ["platform"])
    out = win.diff(d, {"events": "diff_prev"}, 1, ["platform"], ["day"])
    return win.diff(out, {"events": "diff_next"}, -1, ["platform"], ["day"])


SERIES_DIFF_SQL = """
WITH d AS (SELECT platform, date_trunc('day', event_ts) AS day, count(*) AS events FROM app_events GROUP BY ALL)
SELECT platform, day, events, events - lag(events) OVER (PARTITION BY platform ORDER BY day) AS diff_prev,
       events - lead(events) OVER (PARTITION BY platform ORDER BY day) AS diff_next FROM d
"""


def contribution_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each platform's share of the day, and each day's share of the platform's total."""
    d = daily(_events(spark, folder), ["platform"])
    out = win.contribution(d, {"events": "share_of_day"}, ["day"])
    out = win.contribution(out, {"events": "share_of_platform"}, ["platform"])
    return out.select("day", "platform", "events", "share_of_day", "share_of_platform")


CONTRIBUTION_SHARE_SQL = """
WITH d AS (SELECT platform, date_trunc('day', event_ts) AS day, count(*) AS events FROM app_events GROUP BY ALL)
SELECT day, platform, events, events / sum(events) OVER (PARTITION BY day) AS share_of_day,
       events / sum(events) OVER (PARTITION BY platform) AS share_of_platform FROM d
"""


def heatmap_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Region by event-type counts, min-max scaled and percentile ranked over all cells."""
    cells = _events(spark, folder).groupBy("region", "event_type").agg(F.count(F.lit(1)).alias("events"))
    return win.heatmap(cells, "events").select("region", "event_type", "events", "scaled", "rank_pct")


HEATMAP_NORMALIZED_SQL = """
WITH c AS (SELECT region, event_type, count(*) AS events FROM app_events GROUP BY ALL)
SELECT region, event_type, events,
       CASE WHEN max(events) OVER () = min(events) OVER () THEN 0.0
            ELSE (events - min(events) OVER ()) / (max(events) OVER () - min(events) OVER ()) END AS scaled,
       (rank() OVER (ORDER BY events) + (count(*) OVER (PARTITION BY events) - 1) / 2.0) / count(*) OVER () AS rank_pct
FROM c
"""

# Stages of the booking funnel, in order.
FUNNEL_STAGES = ["open_app", "search", "quote", "book", "pay", "driver_assigned", "pickup", "dropoff", "rate"]


def booking_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions reaching each funnel stage, as shares of the first, previous and total."""
    e = _events(spark, folder).filter(F.col("event_type").isin(FUNNEL_STAGES))
    reached = e.groupBy(F.col("event_type").alias("stage")).agg(F.count_distinct("session_id").alias("value"))
    stages = spark.range(1).select(F.posexplode(F.array(*[F.lit(s) for s in FUNNEL_STAGES])).alias("pos", "stage"))
    rows = stages.join(reached, "stage", "left").select(
        "stage", (F.col("pos") + 1).cast("int").alias("stage_order"),
        F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value"))
    return win.funnel(rows, "stage_order", "value")


BOOKING_FUNNEL_SQL = """
WITH s AS (SELECT * FROM (VALUES ('open_app', 1), ('search', 2), ('quote', 3), ('book', 4), ('pay', 5),
                                  ('driver_assigned', 6), ('pickup', 7), ('dropoff', 8), ('rate', 9)) t(stage, stage_order)),
r AS (SELECT event_type AS stage, count(DISTINCT session_id) AS value FROM app_events GROUP BY 1),
v AS (SELECT s.stage, CAST(s.stage_order AS INTEGER) AS stage_order, coalesce(r.value, 0) AS value FROM s LEFT JOIN r USING (stage))
SELECT stage, stage_order, value,
       CASE WHEN first(value) OVER (ORDER BY stage_order ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) = 0 THEN NULL
            ELSE value / first(value) OVER (ORDER BY stage_order ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END AS pct_of_first,
       CASE WHEN stage_order = 1 THEN 1.0 WHEN lag(value) OVER (ORDER BY stage_order) = 0 THEN NULL
            ELSE value / lag(value) OVER (ORDER BY stage_order) END AS pct_of_prev,
       CASE WHEN sum(value) OVER () = 0 THEN NULL ELSE value / sum(value) OVER () END AS pct_of_total
FROM v
"""


def union_results(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bookings and daily app events stacked by column name for a mixed chart."""
    b = tables.bookings(spark, folder).groupBy(F.date_trunc("day", "booked_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("bookings")).select(F.lit("bookings").alias("source"), "day", "bookings")
    e = _events(spark, folder).groupBy(F.date_trunc("day", "event_ts").alias("day")) \
        .agg(F.count(F.lit(1)).alias("events")).select(F.lit("app_events").alias("source"), "day", "events")
    return b.unionByName(e, allowMissingColumns=True).select("source", "day", "bookings", "events")


UNION_RESULTS_SQL = """
SELECT 'bookings' AS source, date_trunc('day', booked_at) AS day, count(*) AS bookings, NULL::BIGINT AS events FROM bookings GROUP BY 2
UNION ALL
SELECT 'app_events', date_trunc('day', event_ts), NULL::BIGINT, count(*) FROM app_events GROUP BY 2
"""

# Grains of the multi-grain event count: quarter hour, Monday weeks, Sunday weeks, quarters.
BUCKET_GRAINS = ["PT15M", "P1W", "week_starting_sunday", "P3M"]


def time_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Event counts at several grains in one pass: each event is expanded into one
    (grain, bucket) pair per grain and counted once."""
    e = _events(spark, folder)
    pairs = F.array(*[F.struct(F.lit(g).alias("grain"), time_bucket("event_ts", g).alias("bucket_start"))
                      for g in BUCKET_GRAINS])
    return e.select(F.explode(pairs).alias("b")).groupBy("b.grain", "b.bucket_start") \
        .agg(F.count(F.lit(1)).alias("events"))


TIME_BUCKET_COUNTS_SQL = """
SELECT 'PT15M' AS grain, to_timestamp(floor(epoch(event_ts) / 900) * 900) AS bucket_start, count(*) AS events FROM app_events GROUP BY 2
UNION ALL SELECT 'P1W', date_trunc('week', event_ts), count(*) FROM app_events GROUP BY 2
UNION ALL SELECT 'week_starting_sunday', date_trunc('week', event_ts + INTERVAL 1 DAY) - INTERVAL 1 DAY, count(*) FROM app_events GROUP BY 2
UNION ALL SELECT 'P3M', date_trunc('quarter', event_ts), count(*) FROM app_events GROUP BY 2
"""


def resample_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Event amounts downsampled to weeks ending Sunday, empty weeks included."""
    from farelens.operators.timeseries import resample_reduce as reduce
    e = _events(spark, folder).filter(F.col("amount_vnd").isNotNull())
    out = reduce(e, "event_ts", "amount_vnd", "week_ending_sunday", step_days=7)
    return out.select(F.col("bucket").alias("week_end"), F.col("sum").alias("amount_sum"),
                      F.col("mean").alias("amount_mean"), F.col("count").alias("observations"))


RESAMPLE_REDUCE_SQL = """
WITH o AS (SELECT date_trunc('week', event_ts) + INTERVAL 6 DAY AS w, amount_vnd FROM app_events WHERE amount_vnd IS NOT NULL),
g AS (SELECT unnest(generate_series((SELECT min(w) FROM o), (SELECT max(w) FROM o), INTERVAL 7 DAY)) AS week_end),
a AS (SELECT w, sum(amount_vnd) AS s, avg(amount_vnd) AS m, count(*) AS n FROM o GROUP BY w)
SELECT g.week_end, coalesce(a.s, 0.0) AS amount_sum, a.m AS amount_mean, coalesce(a.n, 0) AS observations
FROM g LEFT JOIN a ON g.week_end = a.w
"""


def timeseries_report(spark: SparkSession, folder: str) -> DataFrame:
    """Complete platform-by-day grid, seven-day rolling mean, then the share of the day."""
    from farelens.operators.timeseries import complete_grid
    d = daily(_events(spark, folder), ["platform"])
    grid = complete_grid(d, "day", "platform", {"events": 0})
    rolled = win.rolling(grid, {"events": "roll_mean"}, "mean", 7, ["platform"], ["day"])
    total = F.sum("roll_mean").over(Window.partitionBy("day"))
    return rolled.select("day", "platform", "events", "roll_mean",
                         F.when(total != 0, F.col("roll_mean") / total).alias("share"))


TIMESERIES_REPORT_SQL = """
WITH d AS (SELECT platform, date_trunc('day', event_ts) AS day, count(*) AS events FROM app_events GROUP BY ALL),
g AS (SELECT dd.day, pp.platform, coalesce(d.events, 0) AS events
      FROM (SELECT DISTINCT day FROM d) dd CROSS JOIN (SELECT DISTINCT platform FROM d) pp
      LEFT JOIN d ON d.day = dd.day AND d.platform = pp.platform),
r AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY day) AS rn,
             avg(events) OVER (PARTITION BY platform ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_mean FROM g)
SELECT day, platform, events, roll_mean,
       CASE WHEN sum(roll_mean) OVER (PARTITION BY day) = 0 THEN NULL ELSE roll_mean / sum(roll_mean) OVER (PARTITION BY day) END AS share
FROM r WHERE rn >= 7
"""


def period_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily events of each month overlaid on the latest month."""
    from farelens.operators.timeseries import period_overlay as overlay
    return overlay(daily(_events(spark, folder), []), "day", "events", "month")


PERIOD_OVERLAY_SQL = """
WITH d AS (SELECT date_trunc('day', event_ts) AS day, count(*) AS events FROM app_events GROUP BY 1),
k AS (SELECT *, datediff('month', date_trunc('month', day), (SELECT max(date_trunc('month', day)) FROM d)) AS back FROM d)
SELECT CASE WHEN back = 0 THEN 'current' ELSE '-' || CAST(back AS VARCHAR) END AS period_label,
       CAST(dayofmonth(day) AS INTEGER) AS day_of_period, events FROM k
"""


def rebase_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily events per platform as change from the series' first point."""
    from farelens.operators.timeseries import rebase
    d = daily(_events(spark, folder), ["platform"])
    return rebase(d, "events", ["platform"], "day", "rebased")


REBASE_SERIES_SQL = """
WITH d AS (SELECT platform, date_trunc('day', event_ts) AS day, count(*) AS events FROM app_events GROUP BY ALL)
SELECT platform, day, events, events / first(events) OVER (PARTITION BY platform ORDER BY day) - 1 AS rebased FROM d
"""


def calendar_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Events and amounts per hour within Monday weeks over March 2024."""
    from farelens.operators.timeseries import calendar_heatmap as heat
    e = _events(spark, folder)
    return heat(e, "event_ts", {"events": F.count(F.lit(1)), "amount": F.sum("amount_vnd")},
                dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 4, 1, tzinfo=UTC), "P1W", "PT1H")


CALENDAR_HEATMAP_SQL = """
SELECT date_trunc('week', event_ts) AS domain_start, date_trunc('hour', event_ts) AS sub_start, count(*) AS events,
       sum(amount_vnd) AS amount FROM app_events
WHERE event_ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY ALL
"""


def paired_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Paired t-test of each platform's daily events against android."""
    from farelens.operators.stats import paired_ttest as ttest
    d = daily(_events(spark, folder), ["platform"])
    return ttest(d, "day", "platform", "events", "android")


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per region and day (a sketch with an error below 1%, exact for small groups)."""
    e = _events(spark, folder)
    return e.groupBy("region", F.date_trunc("day", "event_ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_ref", F.lit(14))).alias("approx_customers"),
        F.count(F.lit(1)).alias("events"))


def expand_nested_props(spark: SparkSession, folder: str) -> DataFrame:
    """The screen, ab and net fields of the JSON properties as columns."""
    from farelens.operators.nested import json_fields
    e = _events(spark, folder)
    return json_fields(e, "props", ["screen", "ab", "net"], prefix="props_").select(
        "event_id", "received_at", "props_screen", "props_ab", "props_net")


EXPAND_NESTED_PROPS_SQL = """
SELECT event_id, received_at,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.screen') END AS props_screen,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.ab') END AS props_ab,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.net') END AS props_net
FROM app_events
"""


def compare_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Android against iOS daily events: difference, percentage change and ratio."""
    from farelens.operators.timeseries import compare
    e = _events(spark, folder).withColumn("day", F.date_trunc("day", "event_ts"))
    wide = e.groupBy("day").agg(F.count_if(F.col("platform") == "android").alias("a"),
                                F.count_if(F.col("platform") == "ios").alias("b"))
    out = compare(wide, "a", "b", "difference")
    out = compare(out, "a", "b", "percentage")
    return compare(out, "a", "b", "ratio")


COMPARE_COLUMNS_SQL = """
WITH w AS (SELECT date_trunc('day', event_ts) AS day, count(*) FILTER (WHERE platform = 'android') AS a,
                  count(*) FILTER (WHERE platform = 'ios') AS b FROM app_events GROUP BY 1)
SELECT day, a, b, a - b AS difference__a__b,
       CASE WHEN b = 0 THEN NULL ELSE round_even((a - b) / b, 4) END AS percentage__a__b,
       CASE WHEN b = 0 THEN NULL ELSE round_even(a / b, 4) END AS ratio__a__b FROM w
"""


def evaluate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Three alert rules over events and bookings, each a value and whether it fires."""
    from farelens.streaming.alerts import AlertRule, evaluate_alerts as evaluate
    e = _events(spark, folder)
    b = tables.bookings(spark, folder)
    rules = [
        AlertRule("errors_ge_100", e.agg(F.count_if(F.col("event_type") == "error").cast("double")), ">=", 100),
        AlertRule("cancel_share_gt_5pct",
                  b.agg((F.count_if(F.col("status") == "Cancelled") / F.count(F.lit(1))).cast("double")), ">", 0.05),
        AlertRule("max_refund_not_null",
                  e.filter(F.col("event_type") == "refund").agg(F.max("amount_vnd").cast("double")), "not null"),
    ]
    return evaluate(rules)


EVALUATE_ALERTS_SQL = """
WITH v AS (
  SELECT 'errors_ge_100' AS rule, CAST(count(*) FILTER (WHERE event_type = 'error') AS DOUBLE) AS value FROM app_events
  UNION ALL SELECT 'cancel_share_gt_5pct', count(*) FILTER (WHERE status = 'Cancelled') / count(*) FROM bookings
  UNION ALL SELECT 'max_refund_not_null', max(amount_vnd) FROM app_events WHERE event_type = 'refund')
SELECT rule, value, CASE rule WHEN 'errors_ge_100' THEN coalesce(value, 0) >= 100
                              WHEN 'cancel_share_gt_5pct' THEN coalesce(value, 0) > 0.05
                              ELSE value IS NOT NULL AND value <> 0 END AS triggered FROM v
"""


# ------------------------------------------------------------- transition graph

def _transitions(spark, folder) -> DataFrame:
    return graph.session_transitions(_events(spark, folder))


TRANSITIONS_SQL = """
WITH e AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY session_id, event_id ORDER BY received_at) = 1),
p AS (SELECT event_type AS source, lead(event_type) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS target,
             lead(event_id) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS nxt FROM e)
SELECT source, target, count(*) AS weight FROM p WHERE nxt IS NOT NULL GROUP BY ALL
"""


def find_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """The part of the screen transition graph on or between directed cycles."""
    return graph.find_cycles(_transitions(spark, folder))


def chord_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Transition counts between all event types, zero where absent."""
    return graph.chord_matrix(_transitions(spark, folder))


CHORD_MATRIX_SQL = f"""
WITH t AS ({TRANSITIONS_SQL}), n AS (SELECT source AS n FROM t UNION SELECT target FROM t)
SELECT a.n AS source, b.n AS target, coalesce(t.weight, 0) AS weight
FROM n a CROSS JOIN n b LEFT JOIN t ON t.source = a.n AND t.target = b.n
"""


def node_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming plus outgoing transition weight per event type."""
    return graph.node_weights(_transitions(spark, folder))


NODE_WEIGHTS_SQL = f"""
WITH t AS ({TRANSITIONS_SQL}),
x AS (SELECT source AS node, 0 AS i, weight AS o FROM t UNION ALL SELECT target, weight, 0 FROM t)
SELECT node, sum(i) AS in_weight, sum(o) AS out_weight, sum(i) + sum(o) AS weight FROM x GROUP BY node
"""


def event_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions sharing each prefix of their first four events."""
    return graph.event_paths(_events(spark, folder), max_depth=4)


EVENT_PATHS_SQL = """
WITH e AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY session_id, event_id ORDER BY received_at) = 1),
o AS (SELECT session_id, event_type, row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS step FROM e),
f AS (SELECT * FROM o WHERE step <= 4),
p AS (SELECT k.session_id, k.step AS depth, list(f.event_type ORDER BY f.step) AS path
      FROM f k JOIN f ON f.session_id = k.session_id AND f.step <= k.step GROUP BY k.session_id, k.step)
SELECT path, CAST(depth AS INTEGER) AS depth, count(*) AS sessions FROM p GROUP BY path, depth
"""


def json_records_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every event as one JSON record (nulls kept, timestamps ISO-8601 UTC), also written
    as newline-delimited JSON files under the shared scratch folder."""
    from farelens.session import scratch_path
    from farelens.sources.exports import json_records, write_json_lines
    records = json_records(_events(spark, folder))
    write_json_lines(records, scratch_path(spark, "app_events_json"))
    return records


def app_booking_match(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and event type ('book' or 'pay', exact), events carrying a booking
    reference, how many name a booking present in the booking extract, and that share.
    Redelivered copies count once. The reference check joins the distinct booking ids, so
    repeated bookings do not multiply events."""
    e = _events(spark, folder).filter(F.col("event_type").isin("book", "pay") & F.col("booking_ref").isNotNull())
    unique = e.groupBy("event_id").agg(F.min_by(F.struct("event_ts", "event_type", "booking_ref"), "received_at").alias("x")) \
        .select("x.*")
    ids = tables.bookings(spark, folder).select(F.col("booking_id").alias("__hit")).filter(
        F.col("__hit").isNotNull()).distinct()
    tagged = unique.join(ids, unique["booking_ref"] == ids["__hit"], "left")
    out = tagged.groupBy(F.date_trunc("day", "event_ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count("__hit").alias("matched"))
    return out.withColumn("match_share", F.col("matched") / F.col("events"))


APP_BOOKING_MATCH_SQL = """
WITH u AS (SELECT * FROM app_events WHERE event_type IN ('book', 'pay') AND booking_ref IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
k AS (SELECT DISTINCT booking_id FROM bookings WHERE booking_id IS NOT NULL)
SELECT date_trunc('day', event_ts) AS day, event_type, count(*) AS events,
       count(*) FILTER (WHERE booking_ref IN (SELECT booking_id FROM k)) AS matched,
       count(*) FILTER (WHERE booking_ref IN (SELECT booking_id FROM k)) / count(*) AS match_share
FROM u GROUP BY ALL
"""


def traffic_per_network(events: DataFrame, address: str, networks: DataFrame) -> DataFrame:
    """Events, sessions and errors per known network, and ``other`` for the rest. ``address`` names a column of
    IPv4 or IPv6 text in ``events``; an event counts for its most specific network only, and once however
    often it was delivered. ``networks`` has one text column ``network``."""
    placed = most_specific_network(events.select("event_id", "session_id", "event_type", address), address, networks, "network")
    is_error = F.lower("event_type") == "error"
    counted = placed.groupBy(F.coalesce("network", F.lit("other")).alias("network")).agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(is_error, F.col("event_id"))).alias("errors"))
    named = networks.select("network").unionByName(networks.sparkSession.createDataFrame([("other",)], "network string"))
    return named.join(counted, "network", "left").fillna(0)
