"""The daily warehouse jobs: the dimension load (raw snapshot plus every dimension), the fact
load (fact_sale and driver_report from the written dimensions), both in one, and the
constraint report.

Every load writes its tables beside the old ones, under a new version number. One small file,
written last, then publishes them all: readers see either all old tables or all new ones, and
what a crashed load left behind is never read. Old versions stay until someone removes them.
The supplier dimension is merged with its published contents, so existing ids survive reloads.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelens.operators import warehouse as wh
from farelens.plans import warehouse as q
from farelens.session import parquet_exists, scratch_path, written
from farelens.sources import exports, tables

DIMENSIONS = ["dim_location", "dim_customer", "dim_vehicle", "dim_time", "dim_supplier", "dim_booking"]
FACTS = ["fact_sale", "driver_report"]
#: Table definitions. A load whose columns don't fit them fails and publishes nothing.
DEFINITIONS = {
    "dim_location": "RegionID int, Region string",
    "dim_customer": "CustomerID string, CustomerName string, Phone string, Email string",
    "dim_vehicle": "carID int, carType string",
    "dim_time": "TimeID int, year int, month int, dayOfWeek int",
    "dim_supplier": "supplierID bigint, supplierType string, supplierName string",
    "dim_booking": "BookingID string, pickupDateTimeUTC timestamp, pickupDateTimeLocal timestamp_ntz, drivingDistanceInKm decimal(10,2), "
                   "pickupLocation string, dropOffLocation string, flightNumber string, bookingStatus string, totalPrice decimal(10,2)",
    "fact_sale": "TotalVND decimal(20,2), TotalUSD decimal(20,2), PaymentVND decimal(20,2), PaymentUSD decimal(20,2), ProfitVND decimal(20,2), "
                 "ProfitUSD decimal(20,2), SaleVND decimal(20,2), SaleUSD decimal(20,2), RegionID int, SupplierID bigint, CustomerID string, "
                 "TimeID int, BookingID string, VehicleID int",
    "driver_report": "BookingID string, driverEventStatus string, riderScore string, incidentType string",
}
PUBLISHED = "_tables"


def _published(spark: SparkSession, root: str) -> dict[str, int]:
    """The version of each table that readers use."""
    path = f"{root.rstrip('/')}/{PUBLISHED}"
    if not parquet_exists(spark, path):
        return {}
    return {r.table_name: r.version for r in spark.read.parquet(path).groupBy("table_name").agg(F.max("version").alias("version")).collect()}


def version_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/version={version}"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the published version of a warehouse table."""
    return version_path(root, name, _published(spark, root)[name])


def read_warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A warehouse table as last published."""
    return spark.read.schema(DEFINITIONS[name]).parquet(table_path(spark, root, name))


def write_version(df: DataFrame, root: str, name: str, version: int) -> DataFrame:
    """Write a table in its declared columns and types, not yet published, and read it back."""
    path = version_path(root, name, version)
    df.to(StructType.fromDDL(DEFINITIONS[name])).write.parquet(path)
    return df.sparkSession.read.schema(DEFINITIONS[name]).parquet(path)


def publish(spark: SparkSession, root: str, names: list[str], version: int) -> None:
    """Switch readers of all these tables at once: the rows that name them arrive as one file."""
    spark.createDataFrame([(name, version) for name in names], "table_name string, version long") \
        .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{PUBLISHED}")


def _counts(tbls: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, counted in one query and returned as fixed rows, so later loads can't
    change what the job reported."""
    out = None
    for name, df in tbls.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out.sparkSession.createDataFrame(out.collect(), "table_name string, row_count long")


def _suppliers(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    return read_warehouse_table(spark, root, "dim_supplier") if "dim_supplier" in _published(spark, root) else registry


def load_dimensions(bookings: DataFrame, reports: DataFrame, registry: DataFrame, root: str) -> DataFrame:
    """Write the raw booking snapshot (CSV with header) and every dimension, and publish them; return the
    row count of each written table."""
    spark, version = bookings.sparkSession, time.time_ns()
    exports.write_csv(bookings, f"{root.rstrip('/')}/raw_bookings")
    dims = wh.build_dimensions(bookings, reports, _suppliers(spark, root, registry))
    done = {name: write_version(dims[name], root, name, version) for name in DIMENSIONS}
    publish(spark, root, DIMENSIONS, version)
    return _counts({"raw_bookings": bookings, **done})


def load_facts(bookings: DataFrame, reports: DataFrame, root: str) -> DataFrame:
    """Write fact_sale and driver_report from the extracts and the dimensions published under ``root``, and
    publish them; return their row counts."""
    spark, version = bookings.sparkSession, time.time_ns()
    facts = wh.build_facts(bookings, reports, {name: read_warehouse_table(spark, root, name) for name in DIMENSIONS})
    done = {name: write_version(facts[name], root, name, version) for name in FACTS}
    publish(spark, root, FACTS, version)
    return _counts(done)


def load_warehouse(bookings: DataFrame, reports: DataFrame, registry: DataFrame, root: str) -> DataFrame:
    """Write all dimensions and facts and publish them together; return their row counts. The same tables
    as both loads in turn, but bookings and driver reports are joined only once."""
    spark, version = bookings.sparkSession, time.time_ns()
    pairs = written(wh.counted_pairs(wh.booking_report_pairs(bookings, reports)), "booking_reports")
    dims = wh.build_dimensions(bookings, reports, _suppliers(spark, root, registry)) | {"dim_booking": wh.dim_booking_from_pairs(pairs)}
    done = {name: write_version(dims[name], root, name, version) for name in DIMENSIONS}
    lookups = wh.Dimensions(done["dim_location"], done["dim_supplier"], done["dim_customer"], None, done["dim_vehicle"])
    facts = {"fact_sale": wh.fact_sale(wh.sale_measures(pairs), lookups), "driver_report": wh.driver_report(reports)}
    done |= {name: write_version(facts[name], root, name, version) for name in FACTS}
    publish(spark, root, DIMENSIONS + FACTS, version)
    return _counts(done)


def booking_dimension_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The daily dimension job over the extracts in ``folder``."""
    root = root or scratch_path(spark, "warehouse")
    return load_dimensions(tables.bookings(spark, folder), tables.driver_reports(spark, folder),
                           tables.supplier_registry(spark, folder), root)


def sales_fact_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The daily fact job; runs the dimension job first when ``root`` holds no dimensions."""
    root = root or scratch_path(spark, "warehouse")
    if "dim_location" not in _published(spark, root):
        booking_dimension_load(spark, folder, root)
    return load_facts(tables.bookings(spark, folder), tables.driver_reports(spark, folder), root)


def dim_supplier_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The supplier dimension under ``root`` after adding the bookings' new (type, name) pairs; the merged table
    replaces the old one. A warehouse without suppliers starts from the registry."""
    root = root or scratch_path(spark, "warehouse")
    version = time.time_ns()
    merged = wh.merge_suppliers(_suppliers(spark, root, tables.supplier_registry(spark, folder)), tables.bookings(spark, folder))
    write_version(merged, root, "dim_supplier", version)
    publish(spark, root, ["dim_supplier"], version)
    return read_warehouse_table(spark, root, "dim_supplier")


# --------------------------------------------------------------------- constraints

# Column length limits of the warehouse schema (characters).
LENGTH_LIMITS = {
    "dim_customer": {"CustomerID": 20, "CustomerName": 255, "Phone": 15, "Email": 255},
    "dim_location": {"Region": 255},
    "dim_booking": {"BookingID": 20, "pickupLocation": 255, "dropOffLocation": 255, "flightNumber": 20,
                    "bookingStatus": 20},
    "dim_vehicle": {"carType": 50},
    "dim_supplier": {"supplierType": 50, "supplierName": 50},
    "driver_report": {"driverEventStatus": 20, "riderScore": 10, "incidentType": 30},
}
KEYS = {
    "dim_location": ["RegionID"], "dim_customer": ["CustomerID"], "dim_booking": ["BookingID"],
    "dim_vehicle": ["carID"], "dim_time": ["TimeID"], "dim_supplier": ["supplierID"],
    "driver_report": ["BookingID"],
    "fact_sale": ["RegionID", "SupplierID", "CustomerID", "TimeID", "BookingID", "VehicleID"],
}
UNIQUE = {"dim_location": [["Region"]], "dim_customer": [["Email"]], "dim_vehicle": [["carType"]],
          "dim_supplier": [["supplierType", "supplierName"]]}
NOT_NULL = {"dim_customer": ["CustomerName"], "dim_booking": ["pickupDateTimeUTC", "pickupDateTimeLocal"],
            "dim_vehicle": ["carType"], "dim_time": ["year", "month", "dayOfWeek"],
            "dim_supplier": ["supplierType", "supplierName"]}
REFERENCES = [
    ("fact_sale", "RegionID", "dim_location", "RegionID"), ("fact_sale", "SupplierID", "dim_supplier", "supplierID"),
    ("fact_sale", "CustomerID", "dim_customer", "CustomerID"), ("fact_sale", "TimeID", "dim_time", "TimeID"),
    ("fact_sale", "BookingID", "dim_booking", "BookingID"), ("fact_sale", "VehicleID", "dim_vehicle", "carID"),
    ("driver_report", "BookingID", "fact_sale", "BookingID"),
]


def check_constraints(tbls: dict[str, DataFrame]) -> DataFrame:
    """Violations per rule: key (null rows plus repeated non-null values), unique (repeats
    among non-null values), not-null, length and reference (non-null values missing from
    the target). Each table is scanned once for all its single-table rules."""
    parts = []
    for name, df in tbls.items():
        exprs = []
        for cols in [KEYS.get(name)] if name in KEYS else []:
            exprs.append(F.struct(F.lit("key").alias("rule"), F.lit(",".join(cols)).alias("columns"),
                                  (F.count(F.lit(1)) - F.count_distinct(*[F.col(c) for c in cols])).alias("violations")))
        for cols in UNIQUE.get(name, []):
            all_set = F.lit(True)
            for c in cols:
                all_set = all_set & F.col(c).isNotNull()
            exprs.append(F.struct(F.lit("unique").alias("rule"), F.lit(",".join(cols)).alias("columns"),
                                  (F.count_if(all_set) - F.count_distinct(*[F.col(c) for c in cols])).alias("violations")))
        for c in NOT_NULL.get(name, []):
            exprs.append(F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("columns"),
                                  F.count_if(F.col(c).isNull()).alias("violations")))
        for c, n in LENGTH_LIMITS.get(name, {}).items():
            exprs.append(F.struct(F.lit("length").alias("rule"), F.lit(c).alias("columns"),
                                  F.count_if(F.length(F.col(c).cast("string")) > n).alias("violations")))
        if exprs:
            parts.append(df.agg(F.array(*exprs).alias("r")).select(F.explode("r").alias("r"))
                         .select(F.lit(name).alias("table_name"), "r.rule", "r.columns", "r.violations"))
    for src, col, dst, dcol in REFERENCES:
        missing = tbls[src].filter(F.col(col).isNotNull()).join(
            tbls[dst].select(F.col(dcol).alias(col)).distinct(), col, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(src).alias("table_name"), F.lit("reference").alias("rule"),
            F.lit(f"{col}->{dst}.{dcol}").alias("columns"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_constraint_check(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Report violations per rule for the warehouse the daily jobs build from ``folder``.

    Without ``root`` the warehouse is loaded first; with it the tables published there are checked."""
    if root is None:
        root = scratch_path(spark, "warehouse")
        load_warehouse(tables.bookings(spark, folder), tables.driver_reports(spark, folder), tables.supplier_registry(spark, folder), root)
    return check_constraints({n: read_warehouse_table(spark, root, n) for n in DIMENSIONS + FACTS})


def _count_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM ({q})" for n, q in parts.items())


def _statements():
    dims = {"dim_location": q.DIM_LOCATION_SQL, "dim_customer": q.DIM_CUSTOMER_SQL, "dim_vehicle": q.DIM_VEHICLE_SQL,
            "dim_time": q.DIM_TIME_SQL, "dim_supplier": DIM_SUPPLIER_MERGE_SQL, "dim_booking": q.DIM_BOOKING_SQL}
    facts = {"fact_sale": q.FACT_SALE_SQL, "driver_report": q.DRIVER_REPORT_SQL}
    return dims, facts


DIM_SUPPLIER_MERGE_SQL = q.DIM_SUPPLIER_MERGE_SQL
_DIMS_SQL, _FACTS_SQL = _statements()

# Row counts the daily jobs write, stated over the extracts.
BOOKING_DIMENSION_LOAD_SQL = _count_sql({"raw_bookings": "SELECT * FROM bookings", **_DIMS_SQL})
SALES_FACT_LOAD_SQL = _count_sql(_FACTS_SQL)
WAREHOUSE_ROW_COUNTS_SQL = _count_sql({**_DIMS_SQL, **_FACTS_SQL})
