"""Star-schema builders: staging checks, the six dimensions, the sales fact and the driver report.

Every builder is ``DataFrame -> DataFrame`` and lazy. Small dimensions (regions, car
classes, suppliers, calendar keys) are numbered after a ``distinct`` that aggregates
map-side, so the one-partition numbering window only ever sees the member set, never
the bookings. Lookups into them are left to the planner: AQE broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a sort-merge join (with skew splitting) otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.temporal import parse_utc_time, parse_wall_clock_ntz


def dense_keys(members: DataFrame, order_cols: list[str], key: str, start: int | F.Column = 1,
               key_type: str = "int") -> DataFrame:
    """Number a small member set 1, 2, 3, ... (plus ``start - 1``) in ascending binary order.

    Meant for dimension members (after ``distinct``); the numbering window has no
    partition key, so the member set must be small.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    offset = start if isinstance(start, F.Column) else F.lit(start)
    return members.withColumn(key, (F.row_number().over(w) + offset - 1).cast(key_type))


# --------------------------------------------------------------------------- staging

@dataclass
class Staged:
    """Rows that passed validation, the rejected rows with a reason, and the input."""
    rows: DataFrame
    quarantine: DataFrame
    source: DataFrame

    def counts(self) -> DataFrame:
        """One-row report: input rows, kept rows, quarantined rows and repeats removed."""
        out = self.source.agg(F.count(F.lit(1)).alias("input_rows")).select(
            "input_rows",
            self.rows.agg(F.count(F.lit(1))).scalar().alias("kept_rows"),
            self.quarantine.agg(F.count(F.lit(1))).scalar().alias("quarantined_rows"))
        return out.withColumn("repeats_removed",
                              F.col("input_rows") - F.col("kept_rows") - F.col("quarantined_rows"))


def stage_bookings(bookings: DataFrame) -> Staged:
    """Keep one copy of each complete booking row with an id; quarantine rows without one."""
    rows = bookings.filter(F.col("booking_id").isNotNull()).distinct()
    quarantine = bookings.filter(F.col("booking_id").isNull()) \
        .withColumn("reason", F.lit("null booking_id"))
    return Staged(rows, quarantine, bookings)


def stage_driver_reports(reports: DataFrame) -> Staged:
    """Parse pickup times, scores and coordinates of the driver extract.

    Rows need a booking id and a readable UTC pickup time; the rest go to quarantine
    with a reason. A coordinate pair at exactly (0, 0) is a placeholder and becomes null.
    """
    pickup_utc = parse_utc_time("pickup_time_utc")
    typed = reports.distinct().withColumns({
        "pickup_utc": pickup_utc,
        "pickup_local": parse_wall_clock_ntz("pickup_time_local"),
        "ride_score_num": F.trim(F.col("ride_score")).try_cast("double"),
    })

    def zero_pair_to_null(lat: str, lng: str) -> dict:
        placeholder = (F.col(lat) == 0) & (F.col(lng) == 0)
        return {lat: F.when(~placeholder | F.col(lat).isNull() | F.col(lng).isNull(), F.col(lat)),
                lng: F.when(~placeholder | F.col(lat).isNull() | F.col(lng).isNull(), F.col(lng))}

    cleaned = typed.withColumns({**zero_pair_to_null("pickup_lat", "pickup_lng"),
                                 **zero_pair_to_null("dropoff_lat", "dropoff_lng")})
    reason = F.when(F.col("booking_id").isNull(), F.lit("null booking_id")) \
        .when(F.col("pickup_utc").isNull(), F.lit("unparseable pickup_time_utc"))
    tagged = cleaned.withColumn("reason", reason)
    rows = tagged.filter(F.col("reason").isNull()).select(
        "booking_id", "driver_id", "pickup_location", "dropoff_location", "pickup_lat",
        "pickup_lng", "dropoff_lat", "dropoff_lng", "pickup_utc", "pickup_local", "price",
        "driver_event_status", F.col("ride_score_num").alias("ride_score"), "incident_type",
        "reported_at")
    quarantine = tagged.filter(F.col("reason").isNotNull()).drop("pickup_utc", "pickup_local",
                                                                 "ride_score_num")
    return Staged(rows, quarantine, reports)


# --------------------------------------------------------------------------- dimensions

def dim_location(bookings: DataFrame) -> DataFrame:
    """Distinct non-null regions, exactly as given, keyed 1.. in binary order."""
    members = bookings.select(F.col("region").alias("Region")).filter(F.col("Region").isNotNull()).distinct()
    return dense_keys(members, ["Region"], "RegionID").select("RegionID", "Region")


def dim_customer(bookings: DataFrame) -> DataFrame:
    """Distinct (customer id, name, phone, e-mail) combinations, nulls equal."""
    return bookings.select(
        F.col("customer_id").alias("CustomerID"), F.col("first_name").alias("CustomerName"),
        F.col("phone").alias("Phone"), F.col("email").alias("Email")).distinct()


def dim_vehicle(bookings: DataFrame) -> DataFrame:
    """Distinct non-null car classes, exactly as given, keyed 1.. in binary order."""
    members = bookings.select(F.col("car_class").alias("carType")).filter(F.col("carType").isNotNull()).distinct()
    return dense_keys(members, ["carType"], "carID").select("carID", "carType")


def time_id(ts: F.Column) -> F.Column:
    """Year, unpadded month and day of week (1 = Sunday) written one after the other."""
    return F.concat(F.year(ts), F.month(ts), F.dayofweek(ts)).cast("int")


def dim_time(reports: DataFrame) -> DataFrame:
    """Distinct (year, month, day of week) of readable UTC pickup times."""
    ts = parse_utc_time("pickup_time_utc")
    # Groups without a readable time go last: a filter on the rows would parse each text several times.
    parts = reports.select(ts.alias("t")).groupBy(
        F.year("t").alias("year"), F.month("t").alias("month"), F.dayofweek("t").alias("dayOfWeek")) \
        .agg(F.count("t").alias("readable")).filter("readable > 0")
    return parts.select(F.concat("year", "month", "dayOfWeek").cast("int").alias("TimeID"),
                        "year", "month", "dayOfWeek")


def merge_suppliers(existing: DataFrame, bookings: DataFrame) -> DataFrame:
    """Append supplier (type, name) pairs not yet present; existing ids are kept and new
    ones continue above the current maximum, in binary order of (type, name)."""
    pairs = bookings.select(F.col("supplier_type").alias("supplierType"),
                            F.col("supplier_name").alias("supplierName")) \
        .filter(F.col("supplierType").isNotNull() & F.col("supplierName").isNotNull()).distinct()
    new = pairs.join(existing.select("supplierType", "supplierName"),
                     ["supplierType", "supplierName"], "left_anti")
    top = existing.agg(F.coalesce(F.max("supplierID"), F.lit(0)).cast("long")).scalar()
    numbered = dense_keys(new, ["supplierType", "supplierName"], "rn", key_type="long")
    numbered = numbered.select((top + F.col("rn")).alias("supplierID"), "supplierType", "supplierName")
    return existing.select(F.col("supplierID").cast("long"), "supplierType", "supplierName") \
        .unionByName(numbered)


def booking_report_pairs(bookings: DataFrame, reports: DataFrame) -> DataFrame:
    """Every (booking row with an id, driver report) pair sharing the booking id."""
    b = bookings.filter(F.col("booking_id").isNotNull())
    r = reports.select(
        "booking_id", "pickup_location", "dropoff_location", "pickup_time_utc",
        "pickup_time_local", "price").filter(F.col("booking_id").isNotNull())
    return b.join(r, "booking_id", "inner")


def counted_pairs(pairs: DataFrame) -> DataFrame:
    """What the booking dimension and the sales fact need of the pairs, with ``pairs_of_booking``. Right after
    the join the pairs of a booking are still together, so counting them moves no rows."""
    return pairs.select(
        "booking_id", "region", "supplier_name", "email", "car_class", "total_vnd", "total_usd", "payment_vnd", "payment_usd",
        "profit_vnd", "profit_usd", "distance_km", "flight_number", "status", "pickup_location", "dropoff_location",
        "pickup_time_utc", "pickup_time_local", "price", F.count(F.lit(1)).over(Window.partitionBy("booking_id")).alias("pairs_of_booking"))


def dim_booking(bookings: DataFrame, reports: DataFrame) -> DataFrame:
    """Bookings joined to their driver reports, with typed pickup times."""
    return dim_booking_from_pairs(booking_report_pairs(bookings, reports))


def dim_booking_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("booking_id").alias("BookingID"),
        parse_utc_time("pickup_time_utc").alias("pickupDateTimeUTC"),
        parse_wall_clock_ntz("pickup_time_local").alias("pickupDateTimeLocal"),
        F.col("distance_km").alias("drivingDistanceInKm"),
        F.col("pickup_location").alias("pickupLocation"),
        F.col("dropoff_location").alias("dropOffLocation"),
        F.col("flight_number").alias("flightNumber"),
        F.col("status").alias("bookingStatus"),
        F.col("price").alias("totalPrice"))


# --------------------------------------------------------------------------- facts

FACT_COLUMNS = ["TotalVND", "TotalUSD", "PaymentVND", "PaymentUSD", "ProfitVND", "ProfitUSD",
                "SaleVND", "SaleUSD", "RegionID", "SupplierID", "CustomerID", "TimeID",
                "BookingID", "VehicleID"]


def sale_measures(pairs: DataFrame) -> DataFrame:
    """Money measures and the calendar key of each booking/report pair, and ``pairs_of_booking`` if they have it."""
    return pairs.select(
        "booking_id", "region", "supplier_name", "email", "car_class",
        F.col("total_vnd").alias("TotalVND"), F.col("total_usd").alias("TotalUSD"),
        F.col("payment_vnd").alias("PaymentVND"), F.col("payment_usd").alias("PaymentUSD"),
        F.col("profit_vnd").alias("ProfitVND"), F.col("profit_usd").alias("ProfitUSD"),
        F.col("total_vnd").alias("SaleVND"), F.col("total_usd").alias("SaleUSD"),
        time_id(parse_utc_time("pickup_time_utc")).alias("TimeID"), *[c for c in pairs.columns if c == "pairs_of_booking"])


@dataclass
class Dimensions:
    location: DataFrame
    supplier: DataFrame
    customer: DataFrame
    booking: DataFrame | None
    vehicle: DataFrame


LOOKUPS = [
    # (name, fact key, dimension attribute, dimension key column, fact key column name)
    ("dim_location", "region", "Region", "RegionID", "RegionID"),
    ("dim_supplier", "supplier_name", "supplierName", "supplierID", "SupplierID"),
    ("dim_customer", "email", "Email", "CustomerID", "CustomerID"),
    ("dim_booking", "booking_id", "BookingID", "BookingID", "BookingID"),
    ("dim_vehicle", "car_class", "carType", "carID", "VehicleID"),
]


def _lookup_tables(dims: Dimensions) -> dict[str, DataFrame]:
    return {"dim_location": dims.location, "dim_supplier": dims.supplier,
            "dim_customer": dims.customer, "dim_booking": dims.booking,
            "dim_vehicle": dims.vehicle}


def fact_sale(measures: DataFrame, dims: Dimensions) -> DataFrame:
    """Inner lookups of the five dimension keys; repeated lookup keys multiply rows and a
    null or unmatched key drops the row, as the warehouse load has always done.

    With ``dims.booking`` left as None the booking dimension is known to be built from the
    same booking/report pairs as ``measures``: its lookup then multiplies each pair by the
    number of pairs of its booking, which a window over the pairs (already partitioned by
    booking id by their join) gives without a second large join."""
    tables = _lookup_tables(dims)
    out = measures
    if dims.booking is None and "pairs_of_booking" not in measures.columns:
        # Pairs per booking, counted before other lookups drop or multiply rows.
        out = out.withColumn("pairs_of_booking", F.count(F.lit(1)).over(Window.partitionBy("booking_id")))
    for name, fact_key, attr, key, alias in LOOKUPS:
        if name == "dim_booking" and dims.booking is None:
            out = out.withColumn(alias, F.col(fact_key)) \
                .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("pairs_of_booking").cast("int")))) \
                .drop("__copy", "pairs_of_booking")
            continue
        lookup = tables[name].select(F.col(attr).alias("__k"), F.col(key).alias(alias))
        out = out.join(lookup, out[fact_key] == lookup["__k"], "inner").drop("__k")
    return out.select(*FACT_COLUMNS)


def lookup_report(measures: DataFrame, dims: Dimensions) -> DataFrame:
    """Per lookup: rows it drops (null or unmatched key), rows whose key matches more than
    one dimension row, and the number of such repeated dimension keys, measured on the
    measures before any lookup. The keys of all lookups are counted in one pass over the measures,
    so the check joins counts, not fact rows."""
    tables = {name: dim for name, dim in _lookup_tables(dims).items() if dim is not None}
    keys = F.array(*[F.struct(F.lit(name).alias("lookup"), F.lit(fact_key).alias("fact_column"), F.col(fact_key).cast("string").alias("key"))
                     for name, fact_key, *_ in LOOKUPS if name in tables])
    facts = measures.select(F.inline(keys)).groupBy("lookup", "fact_column", "key").agg(F.count(F.lit(1)).alias("rows"))
    known = None
    for name, _, attr, *_ in LOOKUPS:
        if name in tables:
            part = tables[name].filter(F.col(attr).isNotNull()).select(F.lit(name).alias("lookup"), F.col(attr).cast("string").alias("key"))
            known = part if known is None else known.unionByName(part)
    known = known.groupBy("lookup", "key").agg(F.count(F.lit(1)).alias("n"))
    repeated = known.groupBy("lookup").agg(F.count_if(F.col("n") > 1).alias("repeated_keys"))
    return facts.join(known, ["lookup", "key"], "left").groupBy("lookup", "fact_column").agg(
        F.coalesce(F.sum(F.when(F.col("n").isNull(), F.col("rows"))), F.lit(0)).alias("dropped_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("rows"))), F.lit(0)).alias("rows_with_repeated_key")) \
        .join(repeated, "lookup", "left").fillna(0, "repeated_keys")


def driver_report(reports: DataFrame) -> DataFrame:
    """Every driver extract row with its outcome, score and incident, unchanged."""
    return reports.select(
        F.col("booking_id").alias("BookingID"),
        F.col("driver_event_status").alias("driverEventStatus"),
        F.col("ride_score").alias("riderScore"),
        F.col("incident_type").alias("incidentType"))


@dataclass
class Warehouse:
    dim_location: DataFrame
    dim_customer: DataFrame
    dim_vehicle: DataFrame
    dim_time: DataFrame
    dim_supplier: DataFrame
    dim_booking: DataFrame
    fact_sale: DataFrame
    driver_report: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


def build_dimensions(bookings: DataFrame, reports: DataFrame, registry: DataFrame) -> dict[str, DataFrame]:
    """All dimensions from the extracts and the current supplier dimension."""
    return {
        "dim_location": dim_location(bookings),
        "dim_customer": dim_customer(bookings),
        "dim_vehicle": dim_vehicle(bookings),
        "dim_time": dim_time(reports),
        "dim_supplier": merge_suppliers(registry, bookings),
        "dim_booking": dim_booking(bookings, reports),
    }


def build_facts(bookings: DataFrame, reports: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """fact_sale and driver_report from the extracts and already-built dimensions."""
    measures = sale_measures(booking_report_pairs(bookings, reports))
    d = Dimensions(dims["dim_location"], dims["dim_supplier"], dims["dim_customer"],
                   dims["dim_booking"], dims["dim_vehicle"])
    return {"fact_sale": fact_sale(measures, d), "driver_report": driver_report(reports)}


def build_warehouse(bookings: DataFrame, reports: DataFrame, registry: DataFrame) -> Warehouse:
    """All tables as one lazy plan; the fact reuses the booking/report pairs for its
    booking lookup instead of joining the booking dimension again."""
    dims = build_dimensions(bookings, reports, registry)
    measures = sale_measures(booking_report_pairs(bookings, reports))
    d = Dimensions(dims["dim_location"], dims["dim_supplier"], dims["dim_customer"], None, dims["dim_vehicle"])
    return Warehouse(**dims, fact_sale=fact_sale(measures, d), driver_report=driver_report(reports))
