"""Jobs of the operations team: reconciling prices, following a booking through all systems, sizing the fleet,
erasing customers on request and profiling the raw extracts.

Each query takes ``(spark, folder)``; each ``*_SQL`` constant states the same result in SQL over
views named after the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.overlap import daily_peaks
from farelens.operators.profile import profile_columns
from farelens.operators.ranking import numbered
from farelens.session import scratch_path, written
from farelens.sources import tables


def _seconds_later(time: str, seconds: str) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + F.col(seconds) * 1_000_000)


def price_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What each booking was billed beside the price its last driver report names, and how they compare. Rows
    without a booking id are written to quarantine under the shared scratch folder.

    Both tables are stacked and grouped once, which reduces repeated ids before anything is shuffled."""
    billed, reported = tables.bookings(spark, folder), tables.driver_reports(spark, folder)
    base = scratch_path(spark, "price_reconciliation")
    for name, rows in (("bookings", billed), ("driver_reports", reported)):
        rows.filter("booking_id is null").write.parquet(f"{base}/quarantine/{name}")
    sides = billed.select("booking_id", F.lit(True).alias("booked"), "total_usd").unionByName(
        reported.select("booking_id", F.lit(True).alias("reported"), F.when(F.col("price").isNotNull(), F.struct("reported_at", "price")).alias("last")),
        allowMissingColumns=True)
    both = sides.filter("booking_id is not null").groupBy("booking_id").agg(
        F.max("booked").alias("booked"), F.max("reported").alias("reported"), F.max("total_usd").alias("billed_usd"),
        F.max("last")["price"].alias("reported_usd"))
    difference = F.col("difference_usd")
    return both.withColumn("difference_usd", (F.col("reported_usd") - F.col("billed_usd")).cast("decimal(20,2)")).select(
        "booking_id", "billed_usd", "reported_usd", "difference_usd",
        F.when(F.col("booked").isNull(), "no_booking").when(F.col("reported").isNull(), "no_report").when(difference.isNull(), "no_amount")
        .when(difference > 1, "higher").when(difference < -1, "lower").otherwise("matched").alias("outcome"))


PRICE_RECONCILIATION_SQL = """
WITH b AS (SELECT booking_id, max(total_usd) AS billed_usd FROM bookings WHERE booking_id IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT booking_id FROM driver_reports WHERE booking_id IS NOT NULL),
p AS (SELECT booking_id, price AS reported_usd FROM driver_reports WHERE price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY reported_at DESC, price DESC) = 1)
SELECT booking_id, billed_usd, reported_usd, reported_usd - billed_usd AS difference_usd,
       CASE WHEN b.booking_id IS NULL THEN 'no_booking' WHEN r.booking_id IS NULL THEN 'no_report'
            WHEN reported_usd - billed_usd IS NULL THEN 'no_amount' WHEN reported_usd - billed_usd > 1 THEN 'higher'
            WHEN reported_usd - billed_usd < -1 THEN 'lower' ELSE 'matched' END AS outcome
FROM b FULL JOIN r USING (booking_id) LEFT JOIN p USING (booking_id)
"""


def booking_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that happened to a booking, in order: its order, app events, recorded trips and driver reports,
    with the seconds since the step before. Repeated rows and redelivered events count once."""
    first = F.min_by(F.struct("booking_ref", "event_ts", "event_type"), "received_at")
    events = tables.app_events(spark, folder).groupBy("event_id").agg(first.alias("e")).select("e.*")
    trips = tables.trip_tracks(spark, folder)

    def steps(rows: DataFrame, booking: str, at: str | Column, source: str, what: Column) -> DataFrame:
        return rows.select(F.col(booking).alias("booking_id"), (F.col(at) if isinstance(at, str) else at).alias("happened_at"),
                           F.lit(source).alias("source"), what.alias("what")).filter("booking_id is not null")

    log = reduce(DataFrame.unionByName, [
        steps(tables.bookings(spark, folder), "booking_id", "booked_at", "booking", F.lit("booked")),
        steps(events, "booking_ref", "event_ts", "app", F.lower("event_type")),
        steps(trips, "booking_id", "started_at", "trip", F.lit("started")),
        steps(trips, "booking_id", _seconds_later("started_at", "duration_s"), "trip", F.lit("ended")),
        steps(tables.driver_reports(spark, folder), "booking_id", "reported_at", "driver", F.lower(F.trim("driver_event_status")))])
    gap = (F.unix_micros("happened_at") - F.unix_micros("previous")) / 1e6
    return numbered(log.distinct(), "booking_id", ["happened_at", "source", "what"]).select(
        "booking_id", F.col("step").cast("int").alias("step"), "happened_at", "source", "what", gap.alias("gap_s"))


BOOKING_TIMELINE_SQL = """
WITH e AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
s AS (SELECT booking_id, booked_at AS happened_at, 'booking' AS source, 'booked' AS what FROM bookings
      UNION SELECT booking_ref, event_ts, 'app', lower(event_type) FROM e
      UNION SELECT booking_id, started_at, 'trip', 'started' FROM trip_tracks
      UNION SELECT booking_id, started_at + to_seconds(duration_s), 'trip', 'ended' FROM trip_tracks
      UNION SELECT booking_id, reported_at, 'driver', lower(trim(driver_event_status, ' ')) FROM driver_reports)
SELECT booking_id, row_number() OVER w AS step, happened_at, source, what,
       (epoch_us(happened_at) - epoch_us(lag(happened_at) OVER w)) / 1e6 AS gap_s
FROM s WHERE booking_id IS NOT NULL WINDOW w AS (PARTITION BY booking_id ORDER BY happened_at, source, what)
"""


def peak_fleet_load(spark: SparkSession, folder: str) -> DataFrame:
    """How many cars each region needs at once: per day, the trips under way and the most of them at one moment."""
    regions = tables.bookings(spark, folder).groupBy("booking_id").agg(F.min(F.lower(F.trim("region"))).alias("region"))
    trips = tables.trip_tracks(spark, folder).select("booking_id", "started_at", _seconds_later("started_at", "duration_s").alias("ended_at"))
    return daily_peaks(trips.join(regions, "booking_id", "left"), "region", "started_at", "ended_at") \
        .withColumnsRenamed({"total": "trips", "peak": "peak_trips"})


PEAK_FLEET_LOAD_SQL = """
WITH r AS (SELECT booking_id, min(lower(trim(region, ' '))) AS region FROM bookings GROUP BY 1),
t AS (SELECT track_id, region, started_at AS a, started_at + to_seconds(duration_s) AS b FROM trip_tracks LEFT JOIN r USING (booking_id) WHERE duration_s > 0),
d AS (SELECT track_id, region, a, b, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM t),
m AS (SELECT region, day, greatest(a, day) AS moment, b FROM d),
n AS (SELECT x.region, x.day, x.moment, (SELECT count(*) FROM m y WHERE y.region IS NOT DISTINCT FROM x.region AND y.day = x.day AND y.moment <= x.moment AND y.b > x.moment) AS n FROM m x)
SELECT region, CAST(day AS DATE) AS day, count(*) AS trips, max(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at FROM n GROUP BY region, n.day
"""


def erase_customers(spark: SparkSession, folder: str, requests: DataFrame, target: str) -> DataFrame:
    """Write bookings, driver reports, routes and app events to the new folder ``target`` without everything that
    belongs to the customers in ``requests`` (a ``customer_id`` column), and count the rows of each table before
    and after.

    A booking's reports, routes and events go with it. Null ids match nothing. ``target`` has the layout of
    ``folder``, so all queries run over it."""
    customers = written(requests.select("customer_id").filter("customer_id is not null").distinct(), "erased_customers")
    erased = written(tables.bookings(spark, folder).join(customers, "customer_id", "left_semi").select("booking_id")
                     .filter("booking_id is not null").distinct(), "erased_bookings")
    keys = {"bookings": {"customer_id": customers}, "driver_reports": {"booking_id": erased}, "trip_tracks": {"booking_id": erased},
            "app_events": {"customer_ref": customers, "booking_ref": erased}}
    report = []
    for name, matches in keys.items():
        before = kept = tables.read_table(spark, folder, name)
        for column, ids in matches.items():
            kept = kept.join(ids.toDF("__id"), F.col(column) == F.col("__id"), "left_anti")
        kept.write.parquet(tables.table_path(target, name))
        left = tables.read_table(spark, target, name).agg(F.count(F.lit(1))).scalar()
        report.append(before.agg(F.count(F.lit(1)).alias("rows_before")).withColumn("rows_left", left)
                      .select(F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_removed"), "rows_left"))
    return reduce(DataFrame.unionByName, report)


EXTRACTS = ["bookings", "driver_reports", "shop_orders", "app_events", "trip_tracks"]


def extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, distinct values, most frequent value and longest text of every column of the raw extracts."""
    return reduce(DataFrame.unionByName, [
        profile_columns(tables.read_table(spark, folder, name)).select(F.lit(name).alias("table_name"), "*") for name in EXTRACTS])


EXTRACT_PROFILE_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS t, c, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {name}) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))"
    for name in EXTRACTS) + """),
n AS (SELECT t, c, v, count(*) AS n FROM v GROUP BY ALL),
x AS (SELECT table_name AS t, column_name AS c, data_type = 'VARCHAR' AS is_text FROM information_schema.columns)
SELECT t, c, sum(n)::BIGINT, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT, count(v), coalesce(max(n) FILTER (v IS NOT NULL), 0),
       CASE WHEN is_text THEN arg_min(v, (-n, v)) FILTER (v IS NOT NULL) END,
       CASE WHEN is_text THEN coalesce(sum(n) FILTER (trim(v, ' ') = ''), 0)::BIGINT END, CASE WHEN is_text THEN max(length(v)) END
FROM n JOIN x USING (t, c) GROUP BY t, c, is_text
"""
