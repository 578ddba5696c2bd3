"""Ingest and export jobs: the sales CSV (typed rows, quarantine, average price report,
time normalisation, table loads), spreadsheet-safe contact export, the newest report
partition, per-region workbooks and parameterised saved queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.session import pin_utc, scratch_path
from farelens.sources import exports, tables
from farelens.sources.csv_layouts import CsvLayout, read_layouts
from farelens.sources.files import load_table, latest_partition
from farelens.sources.workbooks import export_workbooks, read_workbooks

# Header texts of the sales CSV, in column order; a data row equal to them is a repeated header.
SALES_HEADER = ["Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address"]
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
ORDER_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$"


def _is_header(cols: list[str]) -> F.Column:
    pred = F.lit(True)
    for c, h in zip(cols, SALES_HEADER):
        pred = pred & F.coalesce(F.col(c) == h, F.lit(False))
    return pred


def _all_null(cols: list[str]) -> F.Column:
    pred = F.lit(True)
    for c in cols:
        pred = pred & F.col(c).isNull()
    return pred


def average_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Average unit price per product (exact text) over prices that are plain decimal
    numbers as written; also written back as a header CSV."""
    s = tables.shop_orders(spark, folder)
    price = F.when(F.col("price_each").rlike(PLAIN_DECIMAL), F.col("price_each").try_cast("double"))
    out = s.groupBy("product").agg(F.avg(price).alias("avg_price"))
    exports.write_csv(out, scratch_path(spark, "average_price"))
    return out


AVERAGE_PRICE_REPORT_SQL = r"""
SELECT product, avg(CASE WHEN regexp_full_match(price_each, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(price_each AS DOUBLE) END) AS avg_price
FROM shop_orders GROUP BY product
"""


class SalesIngest:
    """Typed sales rows, rejected rows with a reason, and the count of dropped header and
    blank rows."""

    def __init__(self, raw: DataFrame):
        cols = raw.columns
        self.dropped = raw.filter(_is_header(cols) | _all_null(cols))
        body = raw.filter(~(_is_header(cols) | _all_null(cols)))
        price_text = F.trim(F.col("price_each"))
        ts = F.when(F.col("order_date").rlike(ORDER_DATE), F.try_to_timestamp(F.col("order_date"), F.lit("MM/dd/yy HH:mm")))
        order_id = F.col("order_id").try_cast("bigint")
        quantity = F.col("quantity_ordered").try_cast("int")
        price = F.round(price_text.try_cast("decimal(38,10)"), 2).try_cast("decimal(10,2)")
        reason = (F.when(~F.coalesce(F.col("order_id").rlike(WHOLE_NUMBER), F.lit(False)), F.lit("order_id is not a whole number"))
                  .when(~F.coalesce(F.col("quantity_ordered").rlike(WHOLE_NUMBER), F.lit(False)), F.lit("quantity is not a whole number"))
                  .when(~F.coalesce(price_text.rlike(PLAIN_DECIMAL), F.lit(False)), F.lit("price is not a plain decimal"))
                  .when(ts.isNull(), F.lit("order_date is not MM/dd/yy HH:mm"))
                  .when(order_id.isNull() | quantity.isNull() | price.isNull(), F.lit("number out of range")))
        typed = body.withColumns({"reason": reason, "__ts": ts, "__id": order_id, "__q": quantity, "__p": price})
        self.rows = typed.filter(F.col("reason").isNull()).select(
            F.col("__id").alias("order_id"), "product", F.col("__q").alias("quantity"),
            F.col("__p").alias("price_each"), F.col("__ts").alias("order_ts"), "purchase_address")
        self.quarantine = typed.filter(F.col("reason").isNotNull()).drop("__ts", "__id", "__q", "__p")


def sales_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows; rejected rows (with reason) and the dropped-row count are written
    beside them under the shared scratch folder."""
    ing = SalesIngest(tables.shop_orders(spark, folder))
    base = scratch_path(spark, "sales_ingest")
    ing.quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    ing.dropped.agg(F.count(F.lit(1)).alias("dropped_header_or_blank_rows")).write.mode("overwrite").parquet(f"{base}/report")
    return ing.rows


SALES_CSV_INGEST_SQL = r"""
WITH b AS (SELECT * FROM shop_orders
           WHERE NOT (coalesce(order_id = 'Order ID' AND product = 'Product' AND quantity_ordered = 'Quantity Ordered'
                      AND price_each = 'Price Each' AND order_date = 'Order Date' AND purchase_address = 'Purchase Address', false)
                 OR (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL
                     AND order_date IS NULL AND purchase_address IS NULL))),
t AS (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
                     THEN try_strptime(order_date, '%m/%d/%y %H:%M') END AS ts FROM b)
SELECT * FROM (
SELECT TRY_CAST(order_id AS BIGINT) AS order_id, product, TRY_CAST(quantity_ordered AS INTEGER) AS quantity,
       TRY_CAST(round(TRY_CAST(trim(price_each, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price_each,
       timezone('UTC', ts) AS order_ts, purchase_address
FROM t WHERE regexp_full_match(order_id, '[+-]?[0-9]+') AND regexp_full_match(quantity_ordered, '[+-]?[0-9]+')
  AND regexp_full_match(trim(price_each, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND ts IS NOT NULL)
WHERE order_id IS NOT NULL AND quantity IS NOT NULL AND price_each IS NOT NULL
"""


def normalize_time_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Order times written as MM/dd/yy HH:mm at UTC+7, as UTC instants; unreadable text
    stops the job."""
    from farelens.functions.temporal import normalize_time
    s = tables.shop_orders(spark, folder)
    body = s.filter(~_is_header(s.columns) & F.col("order_date").isNotNull())
    return body.select("order_id", normalize_time(F.col("order_date"), "MM/dd/yy HH:mm", offset_hours=7,
                                                  strict_pattern=ORDER_DATE).alias("order_ts"))


NORMALIZE_TIME_ENCODINGS_SQL = """
SELECT order_id, timezone('UTC', strptime(order_date, '%m/%d/%y %H:%M')) - INTERVAL 7 HOUR AS order_ts FROM shop_orders
WHERE order_date IS NOT NULL AND NOT coalesce(order_id = 'Order ID' AND product = 'Product' AND quantity_ordered = 'Quantity Ordered'
      AND price_each = 'Price Each' AND order_date = 'Order Date' AND purchase_address = 'Purchase Address', false)
"""


def upload_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed sales rows into a new named table: fail mode creates it, a second
    fail-mode load raises and changes nothing, then an append adds the rows again."""
    rows = SalesIngest(tables.shop_orders(spark, folder)).rows
    location = scratch_path(spark, "uploaded_sales")
    name = "uploaded_sales_" + location.rsplit("-", 1)[-1]
    load_table(rows, name, "fail", location)
    try:
        load_table(rows, name, "fail", location)
    except FileExistsError:
        pass
    else:
        raise RuntimeError("a fail-mode load into an existing table must raise")
    load_table(rows, name, "append", location)
    return spark.table(name)


UPLOAD_TABLE_LOAD_SQL = f"SELECT s.* FROM ({SALES_CSV_INGEST_SQL}) s, (VALUES (1), (2)) t(copy_no)"


def safe_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Customer contact columns escaped against spreadsheet formula injection, written as CSV."""
    b = tables.bookings(spark, folder)
    return exports.export_safe_csv(b, ["booking_id", "first_name", "phone", "email", "region"],
                                   scratch_path(spark, "contacts_csv"))


_SAFE = ("CASE WHEN {c} IS NULL THEN NULL WHEN regexp_matches({c}, '^(\"\"|\\s+)?[-@+|=%]') AND NOT regexp_full_match({c}, '-[0-9.]+') "
         "THEN '''' || replace({c}, '|', '\\|') ELSE {c} END AS {c}")
SAFE_CSV_EXPORT_SQL = "SELECT " + ", ".join(_SAFE.format(c=c) for c in ["booking_id", "first_name", "phone", "email", "region"]) + " FROM bookings"


def latest_report_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Driver reports of the newest daily partition (UTC date of arrival)."""
    r = tables.driver_reports(spark, folder).withColumn("report_date", F.to_date("reported_at"))
    return latest_partition(r, "report_date")


LATEST_REPORT_PARTITION_SQL = """
SELECT *, CAST(reported_at AS DATE) AS report_date FROM driver_reports
WHERE CAST(reported_at AS DATE) = (SELECT max(CAST(reported_at AS DATE)) FROM driver_reports)
"""


def workbook_export_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """One spreadsheet workbook per region (null region included), with a manifest."""
    b = tables.bookings(spark, folder)
    return export_workbooks(b, "region", scratch_path(spark, "region_workbooks"))


def saved_query_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """A saved, parameterised SELECT used as a dataset: completed or confirmed bookings over
    a distance bound, per region, bound through named parameters and an array list."""
    from farelens.sources.files import virtual_dataset
    sql = """
        SELECT region, count(*) AS bookings, sum(total_vnd) AS total_vnd
        FROM {bookings}
        WHERE distance_km >= :min_km AND array_contains(:statuses, status)
        GROUP BY region
    """
    return virtual_dataset(spark, sql, {"min_km": 5, "statuses": ["Completed", "Confirmed"]},
                           {"bookings": tables.bookings(spark, folder)}, name="completed_bookings_by_region")


SAVED_QUERY_DATASET_SQL = """
SELECT region, count(*) AS bookings, sum(total_vnd) AS total_vnd FROM bookings
WHERE distance_km >= 5 AND status IN ('Completed', 'Confirmed') GROUP BY region
"""


WORKBOOK_COLUMNS = {
    "Total0": "decimal(20,2)", "Total1": "decimal(20,2)", "Payment2": "decimal(20,2)", "Payment3": "decimal(20,2)", "booking_id": "string",
    "region": "string", "flight_number": "string", "status": "string", "booked_at": "timestamp", "note": "string"}


def booking_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Daily booking workbooks in one typed table, whatever the order of their columns. Each has a title and an
    empty line above its header; repeated labels (VND and USD) are told apart by their position."""
    pin_utc(spark)
    return read_workbooks(spark, path, header_row=2, columns=list(WORKBOOK_COLUMNS), types=WORKBOOK_COLUMNS).drop("source_file")


PARTNER_COLUMNS = {"booking_id": "string", "region": "string", "distance_km": "decimal(10,2)", "total_vnd": "decimal(20,2)", "booked_at": "timestamp"}
PARTNER_LAYOUTS = [CsvLayout(), CsvLayout(delimiter=";", decimal=",", times="dd/MM/yyyy HH:mm:ss", nulls=("n/a",))]


def partner_exports(spark: SparkSession, path: str) -> DataFrame:
    """Bookings from a folder of partners' CSV exports, which differ in column order, delimiter, decimal sign and
    form of dates, as one typed table."""
    pin_utc(spark)
    return read_layouts(spark, path, PARTNER_LAYOUTS, PARTNER_COLUMNS)
