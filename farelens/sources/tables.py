"""Reading the raw extracts and reference tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet``. Reads are lazy: Catalyst prunes the
columns and pushes the filters of whatever query is built on top into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.session import pin_utc

BOOKING_COLUMNS = [
    "booking_id", "customer_id", "first_name", "phone", "email", "region", "car_class",
    "supplier_type", "supplier_name", "flight_number", "status", "distance_km",
    "total_vnd", "payment_vnd", "profit_vnd", "total_usd", "payment_usd", "profit_usd",
    "booked_at",
]

DRIVER_REPORT_COLUMNS = [
    "booking_id", "driver_id", "pickup_location", "dropoff_location", "pickup_lat",
    "pickup_lng", "dropoff_lat", "dropoff_lng", "pickup_time_utc", "pickup_time_local",
    "price", "driver_event_status", "ride_score", "incident_type", "reported_at",
]

APP_EVENT_COLUMNS = [
    "event_id", "event_ts", "received_at", "session_id", "customer_ref", "booking_ref",
    "event_type", "region", "platform", "app_version", "client_ip", "client_port", "lat",
    "lng", "amount_vnd", "props",
]

SHOP_ORDER_COLUMNS = [
    "order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one table; the session is pinned to UTC first."""
    pin_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bookings")


def driver_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "driver_reports")


def app_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_events")


def shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def supplier_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "supplier_registry")


def service_areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_areas")


def annotations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "annotations")


def trip_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_tracks")
