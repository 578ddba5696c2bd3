"""Metric queries over the booking extract: saved metrics, HAVING, totals, filter domains,
filtered metrics, relative periods, row policies, drill-downs, top series, offsets,
annotations, co-occurrence, area lookup, ranks, top rows and series order.

Each query takes ``(spark, folder)``; each ``*_SQL`` constant states the same result in
SQL over views named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.temporal import parse_utc_time
from farelens.operators import aggregates as agg
from farelens.operators import filters as flt
from farelens.operators.components import components
from farelens.operators.timeseries import weekly_trend
from farelens.plans.warehouse import PICKUP_UTC_SQL
from farelens.session import written
from farelens.sources import tables

UTC = dt.timezone.utc


def _ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def ratio_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Completion rate and profit margin per supplier, as saved SQL metrics."""
    b = tables.bookings(spark, folder)
    return agg.sql_metrics(b, ["supplier_name"], {
        "bookings": "count(1)",
        "completion_rate": "count_if(status = 'Completed') / count(1)",
        "profit_margin": "CAST(try_divide(CAST(sum(profit_vnd) AS DOUBLE), CAST(sum(total_vnd) AS DOUBLE)) AS DOUBLE)",
    })


RATIO_METRICS_SQL = """
SELECT supplier_name, count(*) AS bookings,
       count(*) FILTER (WHERE status = 'Completed') / count(*) AS completion_rate,
       CASE WHEN sum(total_vnd) = 0 THEN NULL ELSE CAST(sum(profit_vnd) AS DOUBLE) / CAST(sum(total_vnd) AS DOUBLE) END AS profit_margin
FROM bookings GROUP BY supplier_name
"""


def having_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Region groups whose mean distance exceeds 17 km; the mean is not returned."""
    b = tables.bookings(spark, folder)
    return agg.having(b, ["region"],
                      {"bookings": F.count(F.lit(1)), "sum_total_vnd": F.sum("total_vnd")},
                      F.avg("distance_km") > 17)


HAVING_FILTER_SQL = """
SELECT region, count(*) AS bookings, sum(total_vnd) AS sum_total_vnd FROM bookings
GROUP BY region HAVING avg(distance_km) > 17
"""


def query_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per car class, a grand-total row from the base rows, and the group count."""
    b = tables.bookings(spark, folder)
    return agg.with_totals(b, ["car_class"], {"bookings": F.count(F.lit(1)),
                                              "sum_total_vnd": F.sum("total_vnd")})


QUERY_TOTALS_SQL = """
WITH g AS (SELECT car_class, false AS is_total, count(*) AS bookings, sum(total_vnd) AS sum_total_vnd
           FROM bookings GROUP BY car_class),
t AS (SELECT NULL AS car_class, true AS is_total, count(*) AS bookings, sum(total_vnd) AS sum_total_vnd FROM bookings)
SELECT *, (SELECT count(*) FROM g) AS result_rows FROM (SELECT * FROM g UNION ALL SELECT * FROM t)
"""


def filter_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Regions matching 'an' (any case), top 10 by revenue, with the distance range."""
    b = tables.bookings(spark, folder)
    values = agg.column_values(b, "region", search="an", sort_metric=F.sum("total_vnd"), limit=10)
    lo, hi = agg.numeric_range(b, "distance_km")
    return values.select("value", "sort_metric", "rank", lo.alias("min_distance_km"),
                         hi.alias("max_distance_km"))


FILTER_VALUE_DOMAINS_SQL = """
WITH v AS (SELECT region AS value, sum(total_vnd) AS sort_metric FROM bookings
           WHERE region IS NOT NULL AND region ILIKE '%an%' GROUP BY region),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY sort_metric DESC NULLS LAST, value) AS INTEGER) AS rank FROM v)
SELECT value, sort_metric, rank, (SELECT min(distance_km) FROM bookings) AS min_distance_km,
       (SELECT max(distance_km) FROM bookings) AS max_distance_km FROM r WHERE rank <= 10
"""


def aggregate_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Array-library aggregates of trip distance per car class."""
    b = tables.bookings(spark, folder).withColumn("x", F.col("distance_km").cast("double"))
    return agg.aggregate(b.filter(F.col("car_class").isNotNull()), ["car_class"], {
        "count": ("count", "x"), "sum": ("sum", "x"), "mean": ("mean", "x"),
        "median": ("median", "x"), "p75": ("percentile", "x", 75), "std": ("std", "x"),
        "count_nonzero": ("count_nonzero", "x"),
    })


AGGREGATE_FUNCTIONS_SQL = """
SELECT car_class, count(*) AS count, coalesce(sum(x), 0) AS sum, avg(x) AS mean,
       CASE WHEN count(*) FILTER (WHERE x IS NULL) > 0 THEN NULL ELSE quantile_cont(x, 0.5) END AS median,
       quantile_cont(x, 0.75) AS p75,
       CASE WHEN count(*) FILTER (WHERE x IS NULL) > 0 THEN NULL ELSE stddev_pop(x) END AS std,
       count(*) FILTER (WHERE x IS NOT NULL AND x <> 0) AS count_nonzero
FROM (SELECT car_class, CAST(distance_km AS DOUBLE) AS x FROM bookings WHERE car_class IS NOT NULL)
GROUP BY car_class
"""


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Treemap totals at each level of region, supplier type and car class."""
    b = tables.bookings(spark, folder)
    return agg.hierarchy_rollup(b, ["region", "supplier_type", "car_class"],
                                F.sum("total_vnd"), F.sum("profit_vnd"))


HIERARCHY_ROLLUP_SQL = """
WITH r AS (SELECT grouping(region) AS g1, grouping(supplier_type) AS g2, grouping(car_class) AS g3,
                  region, supplier_type, car_class, sum(total_vnd) AS p, sum(profit_vnd) AS s
           FROM bookings GROUP BY ROLLUP (region, supplier_type, car_class))
SELECT CAST(3 - g1 - g2 - g3 AS INTEGER) AS depth,
       CASE 3 - g1 - g2 - g3 WHEN 0 THEN []::VARCHAR[] WHEN 1 THEN [region] WHEN 2 THEN [region, supplier_type]
            ELSE [region, supplier_type, car_class] END AS path,
       p AS "primary", s AS secondary,
       CASE WHEN p = 0 THEN NULL ELSE CAST(s AS DOUBLE) / CAST(p AS DOUBLE) END AS ratio
FROM r
"""


def hierarchy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings in the first against the last month, at each level of region and car class."""
    b = tables.bookings(spark, folder)
    return agg.hierarchy_change(b, ["region", "car_class"], F.date_trunc("month", "booked_at"))


HIERARCHY_CHANGE_SQL = """
WITH b AS (SELECT region, car_class, date_trunc('month', booked_at) AS m FROM bookings),
lim AS (SELECT min(m) AS lo, max(m) AS hi FROM b),
r AS (SELECT grouping(region) AS g1, grouping(car_class) AS g2, region, car_class,
             count(*) FILTER (WHERE m = (SELECT lo FROM lim)) AS f, count(*) FILTER (WHERE m = (SELECT hi FROM lim)) AS l
      FROM b GROUP BY ROLLUP (region, car_class))
SELECT CAST(2 - g1 - g2 AS INTEGER) AS depth,
       CASE 2 - g1 - g2 WHEN 0 THEN []::VARCHAR[] WHEN 1 THEN [region] ELSE [region, car_class] END AS path,
       f AS first_value, l AS last_value, l - f AS change
FROM r
"""


def filtered_region_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, customers and money per region and month under combined filters."""
    b = tables.bookings(spark, folder)
    pred = (flt.compare("distance_km", ">", 5)
            & flt.is_in("status", ["Completed", None])
            & flt.like("supplier_name", "%line%", ignore_case=True)
            & flt.time_range("booked_at", _ts(2024, 2, 1), _ts(2024, 5, 1)))
    return agg.metric_query(b.filter(pred), ["region"], {
        "bookings": F.count(F.lit(1)),
        "customers": F.count_distinct("customer_id"),
        "sum_total_vnd": F.sum("total_vnd"),
        "avg_distance_km": F.avg("distance_km").cast("double"),
        "max_total_vnd": F.max("total_vnd"),
    }, time_col="booked_at", grain="P1M", time_label="month")


FILTERED_REGION_METRICS_SQL = """
SELECT region, date_trunc('month', booked_at) AS month, count(*) AS bookings,
       count(DISTINCT customer_id) AS customers, sum(total_vnd) AS sum_total_vnd,
       avg(CAST(distance_km AS DOUBLE)) AS avg_distance_km, max(total_vnd) AS max_total_vnd
FROM bookings
WHERE distance_km > 5 AND (status = 'Completed' OR status IS NULL) AND supplier_name ILIKE '%line%'
  AND booked_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
GROUP BY ALL
"""


def relative_period_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and revenue per region over the last three months and the previous
    calendar month before 2024-06-30."""
    b = tables.bookings(spark, folder)
    as_of = _ts(2024, 6, 30)
    parts = []
    for label, (lo, hi) in [("last_3_months", flt.relative_period(as_of, 3, "month")),
                            ("previous_month", flt.relative_period(as_of, 1, "month", calendar=True))]:
        parts.append(b.filter(flt.time_range("booked_at", lo, hi)).groupBy("region").agg(
            F.count(F.lit(1)).alias("bookings"), F.sum("total_vnd").alias("total_vnd"))
            .select(F.lit(label).alias("period"), "region", "bookings", "total_vnd"))
    return parts[0].unionByName(parts[1])


RELATIVE_PERIOD_FILTER_SQL = """
SELECT 'last_3_months' AS period, region, count(*) AS bookings, sum(total_vnd) AS total_vnd FROM bookings
WHERE booked_at >= TIMESTAMPTZ '2024-03-30 00:00:00+00' AND booked_at < TIMESTAMPTZ '2024-06-30 00:00:00+00' GROUP BY region
UNION ALL
SELECT 'previous_month', region, count(*), sum(total_vnd) FROM bookings
WHERE booked_at >= TIMESTAMPTZ '2024-05-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY region
"""

# Row-level security rules of the south_ops example: two regions ORed by their group key,
# one ungrouped exclusion, and a base rule that applies to everyone but admins.
SOUTH_OPS_POLICIES = [
    flt.RowPolicy("region = 'Ho Chi Minh City'", ["south_ops"], "region"),
    flt.RowPolicy("region = 'Can Tho'", ["south_ops"], "region"),
    flt.RowPolicy("car_class <> 'Minibus 29 Seats'", ["south_ops"]),
    flt.RowPolicy("status <> 'Pending'", ["admin"], kind="base"),
]


def row_policy_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings visible to a user holding the south_ops role."""
    b = tables.bookings(spark, folder)
    return flt.apply_row_policies(b, SOUTH_OPS_POLICIES, ["south_ops"]).select(
        "booking_id", "customer_id", "region", "car_class", "status", "total_vnd")


ROW_POLICY_FILTER_SQL = """
SELECT booking_id, customer_id, region, car_class, status, total_vnd FROM bookings
WHERE coalesce(region = 'Ho Chi Minh City' OR region = 'Can Tho', false)
  AND coalesce(car_class <> 'Minibus 29 Seats', false) AND coalesce(status <> 'Pending', false)
"""


def shared_dashboard_filters(spark: SparkSession, folder: str) -> DataFrame:
    """One filter set over bookings and app events; filters on missing columns are skipped."""
    filters = [flt.SharedFilter("status", "==", "Completed"),
               flt.SharedFilter("platform", "IN", ["ios", "android"])]
    parts = []
    for name, df in [("bookings", tables.bookings(spark, folder)),
                     ("app_events", tables.app_events(spark, folder))]:
        pred, skipped = flt.shared_filter_predicate(df, filters)
        parts.append(df.agg(F.count_if(pred).alias("rows_kept"), F.count(F.lit(1)).alias("rows_total"))
                     .select(F.lit(name).alias("dataset"), "rows_kept", "rows_total",
                             F.array(*[F.lit(s) for s in skipped]).cast("array<string>").alias("skipped_filters")))
    return parts[0].unionByName(parts[1])


SHARED_DASHBOARD_FILTERS_SQL = """
SELECT 'bookings' AS dataset, count(*) FILTER (WHERE status = 'Completed') AS rows_kept, count(*) AS rows_total,
       ['platform'] AS skipped_filters FROM bookings
UNION ALL
SELECT 'app_events', count(*) FILTER (WHERE platform IN ('ios', 'android')), count(*), ['status'] FROM app_events
"""


def drill_detail_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page 2 (50 rows a page) of completed Da Nang bookings, newest first."""
    b = tables.bookings(spark, folder)
    pred = flt.compare("region", "==", "Da Nang") & flt.compare("status", "==", "Completed")
    page = flt.drill_detail(b, pred, [F.col("booked_at").desc(), F.col("booking_id").asc_nulls_last()], 2, 50)
    return page.select("booking_id", "customer_id", "booked_at", "total_vnd", "total_count")


DRILL_DETAIL_PAGE_SQL = """
WITH m AS (SELECT * FROM bookings WHERE region = 'Da Nang' AND status = 'Completed')
SELECT booking_id, customer_id, booked_at, total_vnd, (SELECT count(*) FROM m) AS total_count
FROM m ORDER BY booked_at DESC, booking_id ASC NULLS LAST LIMIT 50 OFFSET 50
"""


def drill_by(spark: SparkSession, folder: str) -> DataFrame:
    """The Ha Noi / March 2024 cell regrouped by supplier."""
    b = tables.bookings(spark, folder)
    cell = flt.compare("region", "==", "Ha Noi") & flt.time_range("booked_at", _ts(2024, 3, 1), _ts(2024, 4, 1))
    return agg.drill_by(b, cell, ["supplier_name"], {"bookings": F.count(F.lit(1)),
                                                     "sum_total_vnd": F.sum("total_vnd")})


DRILL_BY_SQL = """
SELECT supplier_name, count(*) AS bookings, sum(total_vnd) AS sum_total_vnd FROM bookings
WHERE region = 'Ha Noi' AND booked_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY supplier_name
"""


def top_series_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bookings of the five regions with the most revenue."""
    b = tables.bookings(spark, folder)
    kept = agg.limit_series(b, ["region"], F.sum("total_vnd"), 5)
    return kept.groupBy("region", F.date_trunc("month", "booked_at").alias("month")) \
        .agg(F.count(F.lit(1)).alias("bookings"))


TOP_SERIES_LIMIT_SQL = """
WITH top AS (SELECT region FROM bookings GROUP BY region ORDER BY sum(total_vnd) DESC NULLS LAST, region NULLS LAST LIMIT 5)
SELECT region, date_trunc('month', booked_at) AS month, count(*) AS bookings FROM bookings
WHERE region IN (SELECT region FROM top WHERE region IS NOT NULL) GROUP BY ALL
"""


def time_offset_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bookings per region beside the figures one month and one year earlier."""
    b = tables.bookings(spark, folder)
    return agg.join_time_offsets(b, "booked_at", ["region"], {"bookings": F.count(F.lit(1))},
                                 _ts(2024, 4, 1), _ts(2024, 7, 1), "P1M",
                                 {"1_month_ago": 1, "1_year_ago": 12}, time_label="month")


TIME_OFFSET_COMPARISON_SQL = """
WITH main AS (SELECT region, date_trunc('month', booked_at) AS month, count(*) AS bookings FROM bookings
              WHERE booked_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY ALL),
m1 AS (SELECT region, date_trunc('month', booked_at) + INTERVAL 1 MONTH AS month, count(*) AS bookings FROM bookings
       WHERE booked_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY ALL),
y1 AS (SELECT region, date_trunc('month', booked_at) + INTERVAL 12 MONTH AS month, count(*) AS bookings FROM bookings
       WHERE booked_at >= TIMESTAMPTZ '2023-04-01 00:00:00+00' AND booked_at < TIMESTAMPTZ '2023-07-01 00:00:00+00' GROUP BY ALL)
SELECT main.region, main.month, main.bookings, m1.bookings AS bookings__1_month_ago, y1.bookings AS bookings__1_year_ago
FROM main LEFT JOIN m1 ON main.region IS NOT DISTINCT FROM m1.region AND main.month = m1.month
LEFT JOIN y1 ON main.region IS NOT DISTINCT FROM y1.region AND main.month = y1.month
"""


def annotation_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and revenue inside each annotated interval."""
    b = tables.bookings(spark, folder)
    a = tables.annotations(spark, folder)
    return agg.interval_totals(b, "booked_at", a, "annotation_id", "start_dttm", "end_dttm",
                               {"bookings": F.count("booked_at"), "total_vnd": F.sum("total_vnd")},
                               carry=["layer", "short_descr"], zero_fill=["bookings"])


ANNOTATION_TAGGING_SQL = """
SELECT a.annotation_id, a.layer, a.short_descr, count(b.booked_at) AS bookings, sum(b.total_vnd) AS total_vnd
FROM annotations a LEFT JOIN bookings b
  ON b.booked_at >= a.start_dttm AND (a.end_dttm IS NULL OR b.booked_at <= a.end_dttm)
GROUP BY a.annotation_id, a.layer, a.short_descr
"""


def customer_region_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of regions used by the same customer, weighted by booking counts."""
    b = tables.bookings(spark, folder).filter(F.col("customer_id").isNotNull() & F.col("region").isNotNull())
    return agg.co_occurrence(b, "customer_id", "region").select(
        F.col("item_a").alias("region_a"), F.col("item_b").alias("region_b"), "weight")


CUSTOMER_REGION_COOCCURRENCE_SQL = """
WITH c AS (SELECT customer_id, region, count(*) AS n FROM bookings
           WHERE customer_id IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
SELECT x.region AS region_a, y.region AS region_b, sum(x.n * y.n) AS weight
FROM c x JOIN c y ON x.customer_id = y.customer_id AND x.region <> y.region GROUP BY ALL
"""


def area_metrics_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per region with area id, country code and centre from the area table."""
    b = tables.bookings(spark, folder)
    areas = tables.service_areas(spark, folder).filter(F.col("area_level") == "region")
    return agg.lookup_metrics(b, "region", {"bookings": F.count(F.lit(1))}, areas, "area_name",
                              ["area_id", "country_code", "center_lat", "center_lng"], unknown_code="XXX") \
        .select("region", "bookings", "area_id", "country_code", "center_lat", "center_lng")


AREA_METRICS_LOOKUP_SQL = """
WITH g AS (SELECT region, count(*) AS bookings FROM bookings GROUP BY region),
a AS (SELECT * FROM service_areas WHERE area_level = 'region')
SELECT g.region, g.bookings, a.area_id, coalesce(a.country_code, 'XXX') AS country_code, a.center_lat, a.center_lng
FROM g LEFT JOIN a ON lower(g.region) = lower(a.area_name)
"""


def rank_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile rank of each customer's revenue within their region, ties averaged."""
    b = tables.bookings(spark, folder).filter(F.col("region").isNotNull() & F.col("customer_id").isNotNull())
    rev = b.groupBy("region", "customer_id").agg(F.sum("total_vnd").alias("revenue"))
    from farelens.operators.windows import rank_pct as pct
    return pct(rev, "revenue", ["region"])


RANK_PCT_SQL = """
WITH r AS (SELECT region, customer_id, sum(total_vnd) AS revenue FROM bookings
           WHERE region IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
SELECT region, customer_id, revenue,
       CASE WHEN revenue IS NULL THEN NULL ELSE
       (rank() OVER (PARTITION BY region ORDER BY revenue)
        + (count(*) OVER (PARTITION BY region, revenue) - 1) / 2.0)
       / count(revenue) OVER (PARTITION BY region) END AS rank_pct
FROM r
"""


def top_rows_paged(spark: SparkSession, folder: str) -> DataFrame:
    """Positions 21 to 120 of bookings ranked by amount."""
    b = tables.bookings(spark, folder)
    from farelens.operators.ordering import top_rows
    return top_rows(b, [F.col("total_vnd").desc_nulls_last(), F.col("booking_id").asc_nulls_last()],
                    limit=100, offset=20).select("position", "booking_id", "region", "total_vnd")


TOP_ROWS_PAGED_SQL = """
SELECT CAST(20 + row_number() OVER (ORDER BY total_vnd DESC NULLS LAST, booking_id ASC NULLS LAST) AS INTEGER) AS position,
       booking_id, region, total_vnd
FROM (SELECT * FROM bookings ORDER BY total_vnd DESC NULLS LAST, booking_id ASC NULLS LAST LIMIT 100 OFFSET 20)
"""


def order_series(spark: SparkSession, folder: str) -> DataFrame:
    """Region series ordered by revenue and by case-insensitive name."""
    b = tables.bookings(spark, folder).filter(F.col("region").isNotNull())
    from farelens.operators.ordering import order_series as order
    return order(b, "region", F.sum("total_vnd"), "total")


ORDER_SERIES_SQL = """
WITH t AS (SELECT region, sum(total_vnd) AS total FROM bookings WHERE region IS NOT NULL GROUP BY region)
SELECT region, total, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, region) AS INTEGER) AS rank_by_total,
       CAST(row_number() OVER (ORDER BY lower(region), region) AS INTEGER) AS rank_by_name FROM t
"""


def route_flow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Sankey edges from region to supplier."""
    b = tables.bookings(spark, folder)
    from farelens.operators.graph import flow_edges
    return flow_edges(b, "region", "supplier_name", {"bookings": F.count(F.lit(1)), "value": F.sum("total_vnd")})


ROUTE_FLOW_EDGES_SQL = """
SELECT region AS source, supplier_name AS target, count(*) AS bookings, sum(total_vnd) AS value FROM bookings
WHERE region IS NOT NULL AND supplier_name IS NOT NULL GROUP BY ALL
"""


def metric_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Regions classed into five equal-width revenue buckets."""
    b = tables.bookings(spark, folder).filter(F.col("region").isNotNull())
    values = b.groupBy("region").agg(F.sum("total_vnd").alias("value")).filter(F.col("value").isNotNull())
    return agg.equal_width_buckets(values, "value", 5)


METRIC_BUCKETS_SQL = """
WITH v AS (SELECT region, sum(total_vnd) AS value FROM bookings WHERE region IS NOT NULL GROUP BY region HAVING sum(total_vnd) IS NOT NULL),
l AS (SELECT CAST(min(value) AS DOUBLE) AS lo, CAST(max(value) AS DOUBLE) AS hi FROM v)
SELECT region, value,
       CAST(CASE WHEN l.hi = l.lo THEN 0 ELSE least(floor((CAST(value AS DOUBLE) - l.lo) / ((l.hi - l.lo) / 5)), 4) END AS INTEGER) AS bucket,
       l.lo + CASE WHEN l.hi = l.lo THEN 0 ELSE least(floor((CAST(value AS DOUBLE) - l.lo) / ((l.hi - l.lo) / 5)), 4) END * ((l.hi - l.lo) / 5) AS bucket_start
FROM v, l
"""


def supplier_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-booking revenue per supplier and UTC month, with the supplier's share of
    the month's completed revenue and its rank in the month (ties by name)."""
    from pyspark.sql import Window
    b = tables.bookings(spark, folder).filter((F.col("status") == "Completed") & F.col("supplier_name").isNotNull())
    m = b.groupBy(F.date_trunc("month", "booked_at").alias("month"), "supplier_name") \
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("total_vnd").alias("revenue_vnd"))
    month = Window.partitionBy("month")
    ranked = Window.partitionBy("month").orderBy(F.col("revenue_vnd").desc_nulls_last(), F.col("supplier_name"))
    return m.select("month", "supplier_name", "bookings", "revenue_vnd",
                    F.try_divide(F.col("revenue_vnd").cast("double"), F.sum("revenue_vnd").over(month).cast("double"))
                    .alias("share"), F.row_number().over(ranked).cast("int").alias("rank"))


SUPPLIER_MONTHLY_SHARE_SQL = """
WITH m AS (SELECT date_trunc('month', booked_at) AS month, supplier_name, count(*) AS bookings, sum(total_vnd) AS revenue_vnd
           FROM bookings WHERE status = 'Completed' AND supplier_name IS NOT NULL GROUP BY ALL)
SELECT month, supplier_name, bookings, revenue_vnd,
       CASE WHEN sum(revenue_vnd) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(revenue_vnd AS DOUBLE) / CAST(sum(revenue_vnd) OVER (PARTITION BY month) AS DOUBLE) END AS share,
       CAST(row_number() OVER (PARTITION BY month ORDER BY revenue_vnd DESC NULLS LAST, supplier_name) AS INTEGER) AS rank
FROM m
"""


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per region (exact text, null a group) and UTC month: bookings, cancelled and no-show
    bookings (status compared trimmed and in any case) and their share of the month's
    bookings in the region."""
    b = tables.bookings(spark, folder)
    status = F.lower(F.trim(F.col("status")))
    out = b.groupBy("region", F.date_trunc("month", "booked_at").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(status == "cancelled").alias("cancelled"),
        F.count_if(status == "no show").alias("no_show"))
    return out.withColumn("lost_share", (F.col("cancelled") + F.col("no_show")) / F.col("bookings"))


CANCELLATION_RATES_SQL = """
SELECT region, date_trunc('month', booked_at) AS month, count(*) AS bookings,
       count(*) FILTER (WHERE lower(trim(status, ' ')) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE lower(trim(status, ' ')) = 'no show') AS no_show,
       (count(*) FILTER (WHERE lower(trim(status, ' ')) = 'cancelled')
        + count(*) FILTER (WHERE lower(trim(status, ' ')) = 'no show')) / count(*) AS lost_share
FROM bookings GROUP BY ALL
"""


def refund_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier (exact text, null a group): bookings with negative profit (refunds),
    their total refunded profit in VND and USD, and the most negative single profit."""
    b = tables.bookings(spark, folder).filter(F.col("profit_vnd") < 0)
    return b.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("profit_vnd").alias("refund_vnd"),
        F.sum("profit_usd").alias("refund_usd"), F.min("profit_vnd").alias("largest_refund_vnd"))


REFUND_REPORT_SQL = """
SELECT supplier_name, count(*) AS refunds, sum(profit_vnd) AS refund_vnd, sum(profit_usd) AS refund_usd,
       min(profit_vnd) AS largest_refund_vnd
FROM bookings WHERE profit_vnd < 0 GROUP BY supplier_name
"""


def customer_identity_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that belong to one person, as they share an e-mail address or phone number with each other
    or through others, with the smallest of them and the number of each id's bookings."""
    b = tables.bookings(spark, folder)
    digits = F.regexp_replace(F.regexp_replace("phone", "[^0-9]", ""), "^84", "0")
    contacts = F.array(F.concat(F.lit("email "), F.nullif(F.lower(F.trim("email")), F.lit(""))),
                       F.concat(F.lit("phone "), F.nullif(digits, F.lit(""))))
    # A contact is a node of its own, so a shared one needs one link for each customer, not for each pair.
    # The names sort customers first, which makes the smallest customer id name the group.
    customer = F.concat(F.lit("customer "), "customer_id")
    links = b.select(customer.alias("a"), F.explode(contacts).alias("b")).filter("b is not null").distinct()
    groups = components(links).filter(F.col("node").startswith("customer ")).select(
        F.expr("substr(node, 10)").alias("customer_id"), F.expr("substr(component, 10)").alias("person_id"))
    customers = b.groupBy("customer_id").agg(F.count(F.lit(1)).alias("bookings"))
    people = written(customers.join(groups, "customer_id", "left").withColumn("person_id", F.coalesce("person_id", "customer_id")), "people")
    sizes = written(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_ids")), "people_sizes")
    return people.join(sizes, "person_id").select("customer_id", "person_id", "person_ids", "bookings")


CUSTOMER_IDENTITY_MERGE_SQL = """
WITH RECURSIVE contact AS (
  SELECT DISTINCT customer_id, c FROM (
    SELECT customer_id, 'e' || nullif(lower(trim(email, ' ')), '') AS c FROM bookings UNION ALL
    SELECT customer_id, 'p' || nullif(regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^84', '0'), '') FROM bookings) WHERE c IS NOT NULL),
link AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contact a JOIN contact b USING (c) WHERE a.customer_id <> b.customer_id),
reach(a, b) AS (SELECT DISTINCT customer_id, customer_id FROM bookings UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
person AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS person_ids FROM reach GROUP BY a)
SELECT customer_id, person_id, person_ids, count(*) AS bookings FROM bookings JOIN person USING (customer_id) GROUP BY ALL
"""


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers whose first booking fell in a month, how many book in each month after it."""
    month = F.trunc("booked_at", "month").alias("month")
    active = tables.bookings(spark, folder).select("customer_id", month).distinct()
    months = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    later = F.months_between("month", "cohort_month").cast("int")
    counted = written(months.select("cohort_month", F.explode("months").alias("month"))
                      .groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active")), "cohort_months")
    last = counted.agg(F.max(F.add_months("cohort_month", F.col("months_later")))).scalar()
    cohorts = counted.filter("months_later = 0").select("cohort_month", F.col("active").alias("cohort_size")).withColumn(
        "months_later", F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))))
    return cohorts.join(counted, ["cohort_month", "months_later"], "left").fillna(0, "active").select(
        "cohort_month", "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', booked_at) AS DATE) AS month FROM bookings),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
c AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT c.*, unnest(range(0, datediff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS months_later FROM c)
SELECT g.cohort_month, CAST(months_later AS INTEGER) AS months_later, cohort_size, count(f.customer_id) AS active, count(f.customer_id) / cohort_size AS retention
FROM g LEFT JOIN f ON f.cohort_month = g.cohort_month AND datediff('month', f.cohort_month, f.month) = months_later GROUP BY 1, 2, 3
"""


def supplier_trend_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: bookings of the latest week against four weeks earlier, their shares of each week's total, and
    the median price of every week."""
    return weekly_trend(tables.bookings(spark, folder), "supplier_name", "booked_at", "total_usd", 4).withColumnRenamed("medians", "median_usd")


SUPPLIER_TREND_TABLE_SQL = """
WITH b AS (SELECT supplier_name, total_usd, CAST(date_trunc('week', booked_at) AS DATE) AS w FROM bookings),
t AS (SELECT min(w) AS first, max(w) AS last, count(*) FILTER (w = (SELECT max(w) FROM b)) AS latest,
             count(*) FILTER (w = (SELECT max(w) FROM b) - 28) AS earlier FROM b),
s AS (SELECT supplier_name, count(*) FILTER (w = t.last) AS latest, count(*) FILTER (w = t.last - 28) AS earlier FROM b, t GROUP BY 1),
m AS (SELECT supplier_name, w, median(total_usd::DOUBLE) AS med FROM b GROUP BY ALL),
g AS (SELECT s.supplier_name, x.w, m.med FROM s CROSS JOIN (SELECT CAST(unnest(generate_series(first, last, INTERVAL 7 DAY)) AS DATE) AS w FROM t) x
      LEFT JOIN m ON m.supplier_name IS NOT DISTINCT FROM s.supplier_name AND m.w = x.w),
a AS (SELECT supplier_name, list(med ORDER BY w) AS median_usd FROM g GROUP BY 1)
SELECT s.supplier_name, s.latest, s.earlier, s.latest - s.earlier AS diff, s.latest / t.latest AS share_latest,
       s.earlier / nullif(t.earlier, 0) AS share_earlier, s.latest / t.latest - s.earlier / nullif(t.earlier, 0) AS share_change, median_usd
FROM s JOIN a ON a.supplier_name IS NOT DISTINCT FROM s.supplier_name, t
"""


AS_OF = _ts(2024, 5, 15)
OUTLOOK = {
    "next_7_days": flt.relative_period(AS_OF, -7, "day"),
    "next_7_days_shifted": flt.relative_period(AS_OF, -7, "day", shift=dt.timedelta(days=28)),
    "previous_quarter": flt.relative_period(AS_OF, 1, "quarter", calendar=True),
    "quarter_to_date": (flt.unit_start(AS_OF, "quarter"), AS_OF),
}


def pickup_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups due in the next seven days per car class, beside the same days four weeks earlier, the previous
    quarter and the quarter so far."""
    pickups = tables.driver_reports(spark, folder).select("booking_id", parse_utc_time("pickup_time_utc").alias("pickup"))
    periods = F.array(*[F.when(flt.time_range("pickup", *bounds), F.struct(
        F.lit(name).alias("period"), F.lit((bounds[1] - bounds[0]).days).alias("days"))) for name, bounds in OUTLOOK.items()])
    due = pickups.filter("pickup is not null").select("booking_id", F.inline(F.array_compact(periods))).distinct()
    classes = tables.bookings(spark, folder).select("booking_id", F.lower(F.trim("car_class")).alias("car_class")).distinct()
    return due.join(classes, "booking_id").groupBy("period", "days", "car_class").agg(F.count(F.lit(1)).alias("pickups")) \
        .select("period", "car_class", "pickups", (F.col("pickups") / F.col("days")).alias("per_day"))


PICKUP_OUTLOOK_SQL = f"""
WITH p AS (SELECT booking_id, {PICKUP_UTC_SQL.format(c="pickup_time_utc")} AS t FROM driver_reports),
o(period, lo, hi, days) AS (VALUES
  ('next_7_days', TIMESTAMPTZ '2024-05-15 00:00:00+00', TIMESTAMPTZ '2024-05-22 00:00:00+00', 7),
  ('next_7_days_shifted', TIMESTAMPTZ '2024-04-17 00:00:00+00', TIMESTAMPTZ '2024-04-24 00:00:00+00', 7),
  ('previous_quarter', TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', 91),
  ('quarter_to_date', TIMESTAMPTZ '2024-04-01 00:00:00+00', TIMESTAMPTZ '2024-05-15 00:00:00+00', 44))
SELECT period, lower(trim(car_class, ' ')) AS car_class, count(DISTINCT p.booking_id) AS pickups, count(DISTINCT p.booking_id) / any_value(days) AS per_day
FROM o JOIN p ON t >= lo AND t < hi JOIN bookings b ON b.booking_id = p.booking_id GROUP BY 1, 2
"""
