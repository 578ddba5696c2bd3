"""Warehouse queries over the raw extracts: staging, dimensions, facts and the monthly
sales report. Each query takes ``(spark, folder)`` and returns a lazy DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over views named after the
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import warehouse as wh
from farelens.session import scratch_path, written
from farelens.sources import tables

# Loose UTC pickup text parsed the same way as the library: y-M-d H:m:s, optional T and Z.
PICKUP_UTC_SQL = (
    "timezone('UTC', CASE WHEN regexp_full_match({c}, '(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})[ T]"
    "(\\d{{1,2}}):(\\d{{1,2}}):(\\d{{1,2}})Z?') THEN try_strptime(replace(regexp_replace({c}, 'Z$', ''), "
    "'T', ' '), '%Y-%m-%d %H:%M:%S') END)"
)
PICKUP_LOCAL_SQL = (
    "CASE WHEN regexp_full_match({c}, '(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})[ T]"
    "(\\d{{1,2}}):(\\d{{1,2}}):(\\d{{1,2}})Z?') THEN try_strptime(replace(regexp_replace({c}, 'Z$', ''), "
    "'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)


def _pickup(c: str) -> str:
    return PICKUP_UTC_SQL.format(c=c)


def _pickup_local(c: str) -> str:
    return PICKUP_LOCAL_SQL.format(c=c)


# ----------------------------------------------------------------------------- staging

def booking_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Valid booking rows (one copy each); rows without an id are written to quarantine
    together with a one-row count report under the shared scratch folder."""
    staged = wh.stage_bookings(tables.bookings(spark, folder))
    base = scratch_path(spark, "booking_staging")
    staged.quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    staged.counts().write.mode("overwrite").parquet(f"{base}/report")
    return staged.rows


BOOKING_STAGING_SQL = "SELECT DISTINCT * FROM bookings WHERE booking_id IS NOT NULL"


def driver_report_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Typed driver reports; unusable rows go to quarantine with a reason."""
    staged = wh.stage_driver_reports(tables.driver_reports(spark, folder))
    base = scratch_path(spark, "driver_report_staging")
    staged.quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    return staged.rows


DRIVER_REPORT_STAGING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM driver_reports),
t AS (SELECT *, {_pickup('pickup_time_utc')} AS pickup_utc,
             {_pickup_local('pickup_time_local')} AS pickup_local,
             (pickup_lat = 0 AND pickup_lng = 0) AS p0, (dropoff_lat = 0 AND dropoff_lng = 0) AS d0
      FROM d)
SELECT booking_id, driver_id, pickup_location, dropoff_location,
       CASE WHEN p0 THEN NULL ELSE pickup_lat END AS pickup_lat,
       CASE WHEN p0 THEN NULL ELSE pickup_lng END AS pickup_lng,
       CASE WHEN d0 THEN NULL ELSE dropoff_lat END AS dropoff_lat,
       CASE WHEN d0 THEN NULL ELSE dropoff_lng END AS dropoff_lng,
       pickup_utc, pickup_local, price, driver_event_status,
       TRY_CAST(trim(ride_score, ' ') AS DOUBLE) AS ride_score, incident_type, reported_at
FROM t WHERE booking_id IS NOT NULL AND pickup_utc IS NOT NULL
"""


# -------------------------------------------------------------------------- dimensions

def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Region dimension with dense keys in binary order of the region text."""
    return wh.dim_location(tables.bookings(spark, folder))


DIM_LOCATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS RegionID, region AS Region
FROM (SELECT DISTINCT region FROM bookings WHERE region IS NOT NULL)
"""


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: distinct id, name, phone and e-mail combinations."""
    return wh.dim_customer(tables.bookings(spark, folder))


DIM_CUSTOMER_SQL = """
SELECT DISTINCT customer_id AS CustomerID, first_name AS CustomerName, phone AS Phone, email AS Email
FROM bookings
"""


def dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle dimension with dense keys in binary order of the car class."""
    return wh.dim_vehicle(tables.bookings(spark, folder))


DIM_VEHICLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY car_class) AS INTEGER) AS carID, car_class AS carType
FROM (SELECT DISTINCT car_class FROM bookings WHERE car_class IS NOT NULL)
"""


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar keys (year, month, day of week) of readable pickup times."""
    return wh.dim_time(tables.driver_reports(spark, folder))


DIM_TIME_SQL = f"""
WITH t AS (SELECT {_pickup('pickup_time_utc')} AS ts FROM driver_reports),
p AS (SELECT DISTINCT year(ts) AS y, month(ts) AS m, dayofweek(ts) + 1 AS d FROM t WHERE ts IS NOT NULL)
SELECT CAST(CAST(y AS VARCHAR) || CAST(m AS VARCHAR) || CAST(d AS VARCHAR) AS INTEGER) AS TimeID,
       CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(d AS INTEGER) AS dayOfWeek FROM p
"""


# Supplier types and names not yet in the registry get ids above its largest.
DIM_SUPPLIER_MERGE_SQL = """
WITH pairs AS (SELECT DISTINCT supplier_type AS supplierType, supplier_name AS supplierName FROM bookings
               WHERE supplier_type IS NOT NULL AND supplier_name IS NOT NULL),
new AS (SELECT * FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM supplier_registry r
        WHERE r.supplierType = p.supplierType AND r.supplierName = p.supplierName))
SELECT CAST(supplierID AS BIGINT) AS supplierID, supplierType, supplierName FROM supplier_registry
UNION ALL
SELECT CAST((SELECT coalesce(max(supplierID), 0) FROM supplier_registry)
            + row_number() OVER (ORDER BY supplierType, supplierName) AS BIGINT), supplierType, supplierName
FROM new
"""


def dim_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Booking dimension: every booking/report pair with typed pickup times."""
    return wh.dim_booking(tables.bookings(spark, folder), tables.driver_reports(spark, folder))


DIM_BOOKING_SQL = f"""
SELECT b.booking_id AS BookingID, {_pickup('r.pickup_time_utc')} AS pickupDateTimeUTC,
       {_pickup_local('r.pickup_time_local')} AS pickupDateTimeLocal,
       b.distance_km AS drivingDistanceInKm, r.pickup_location AS pickupLocation,
       r.dropoff_location AS dropOffLocation, b.flight_number AS flightNumber,
       b.status AS bookingStatus, r.price AS totalPrice
FROM bookings b JOIN driver_reports r ON b.booking_id = r.booking_id
"""


def driver_report(spark: SparkSession, folder: str) -> DataFrame:
    """Driver report table: every extract row with outcome, score and incident."""
    return wh.driver_report(tables.driver_reports(spark, folder))


DRIVER_REPORT_SQL = """
SELECT booking_id AS BookingID, driver_event_status AS driverEventStatus,
       ride_score AS riderScore, incident_type AS incidentType FROM driver_reports
"""


# ------------------------------------------------------------------------------- facts

def fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact through inner dimension lookups; a lookup report (rows dropped per
    lookup, repeated keys) is written beside it under the shared scratch folder."""
    bookings = tables.bookings(spark, folder)
    reports = tables.driver_reports(spark, folder)
    dims = wh.build_dimensions(bookings, reports, tables.supplier_registry(spark, folder))
    # Written first, dimensions are built once for the report and the fact, and the planner knows their sizes: it
    # broadcasts the small ones without first dealing the sales by their keys.
    location, supplier, customer, vehicle = (written(dims[name], name) for name in ("dim_location", "dim_supplier", "dim_customer", "dim_vehicle"))
    pairs = written(wh.counted_pairs(wh.booking_report_pairs(bookings, reports)), "booking_reports")
    measures = wh.sale_measures(pairs)
    d = wh.Dimensions(location, supplier, customer, wh.dim_booking_from_pairs(pairs), vehicle)
    wh.lookup_report(measures, d).write.mode("overwrite").parquet(scratch_path(spark, "fact_sale_lookups"))
    d.booking = None
    return wh.fact_sale(measures, d)


FACT_SALE_SQL = f"""
WITH pairs AS (SELECT b.*, r.pickup_time_utc FROM bookings b JOIN driver_reports r ON b.booking_id = r.booking_id),
loc AS ({DIM_LOCATION_SQL}), sup AS ({DIM_SUPPLIER_MERGE_SQL}), cus AS ({DIM_CUSTOMER_SQL}),
bk AS ({DIM_BOOKING_SQL}), veh AS ({DIM_VEHICLE_SQL}),
t AS (SELECT p.*, {_pickup('p.pickup_time_utc')} AS ts FROM pairs p)
SELECT t.total_vnd AS TotalVND, t.total_usd AS TotalUSD, t.payment_vnd AS PaymentVND,
       t.payment_usd AS PaymentUSD, t.profit_vnd AS ProfitVND, t.profit_usd AS ProfitUSD,
       t.total_vnd AS SaleVND, t.total_usd AS SaleUSD, loc.RegionID, sup.supplierID AS SupplierID,
       cus.CustomerID,
       CAST(CAST(year(t.ts) AS VARCHAR) || CAST(month(t.ts) AS VARCHAR) || CAST(dayofweek(t.ts) + 1 AS VARCHAR) AS INTEGER) AS TimeID,
       bk.BookingID, veh.carID AS VehicleID
FROM t JOIN loc ON t.region = loc.Region JOIN sup ON t.supplier_name = sup.supplierName
JOIN cus ON t.email = cus.Email JOIN bk ON t.booking_id = bk.BookingID JOIN veh ON t.car_class = veh.carType
"""


def monthly_sales_by_region_class(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and profit by region and vehicle class, read through the star schema:
    the fact joined to its location, vehicle and calendar dimensions."""
    bookings = tables.bookings(spark, folder)
    reports = tables.driver_reports(spark, folder)
    w = wh.build_warehouse(bookings, reports, tables.supplier_registry(spark, folder))
    return (w.fact_sale
            .join(w.dim_location, "RegionID")
            .join(w.dim_vehicle, w.fact_sale["VehicleID"] == w.dim_vehicle["carID"])
            .join(w.dim_time, "TimeID")
            .groupBy(F.col("year"), F.col("month"), F.col("Region").alias("region"),
                     F.col("carType").alias("car_class"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("SaleVND").alias("sale_vnd"),
                 F.sum("ProfitVND").alias("profit_vnd"),
                 F.sum("SaleUSD").alias("sale_usd")))


MONTHLY_SALES_BY_REGION_CLASS_SQL = f"""
WITH f AS ({FACT_SALE_SQL}), loc AS ({DIM_LOCATION_SQL}), veh AS ({DIM_VEHICLE_SQL}), tm AS ({DIM_TIME_SQL})
SELECT tm.year, tm.month, loc.Region AS region, veh.carType AS car_class, count(*) AS sales,
       sum(f.SaleVND) AS sale_vnd, sum(f.ProfitVND) AS profit_vnd, sum(f.SaleUSD) AS sale_usd
FROM f JOIN loc ON f.RegionID = loc.RegionID JOIN veh ON f.VehicleID = veh.carID JOIN tm ON f.TimeID = tm.TimeID
GROUP BY ALL
"""


def driver_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver, over the validated driver reports: reports, distinct bookings, completed
    reports (status compared trimmed and in any case), mean numeric ride score, reports
    with an incident, and reports that arrived more than a day after the pickup."""
    rows = wh.stage_driver_reports(tables.driver_reports(spark, folder)).rows
    completed = F.lower(F.trim(F.col("driver_event_status"))) == "completed"
    late = F.col("reported_at") > F.col("pickup_utc") + F.expr("INTERVAL 1 DAY")
    return rows.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("booking_id").alias("bookings"),
        F.count_if(completed).alias("completed"), F.avg("ride_score").alias("mean_score"),
        F.count_if(F.col("incident_type").isNotNull()).alias("incidents"), F.count_if(late).alias("late_reports"))


DRIVER_SCORECARD_SQL = f"""
WITH s AS ({DRIVER_REPORT_STAGING_SQL})
SELECT driver_id, count(*) AS reports, count(DISTINCT booking_id) AS bookings,
       count(*) FILTER (WHERE lower(trim(driver_event_status, ' ')) = 'completed') AS completed,
       avg(ride_score) AS mean_score, count(*) FILTER (WHERE incident_type IS NOT NULL) AS incidents,
       count(*) FILTER (WHERE reported_at > pickup_utc + INTERVAL 1 DAY) AS late_reports
FROM s GROUP BY driver_id
"""
