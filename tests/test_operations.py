"""Operations jobs against answers worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelens.operators.overlap import daily_peaks
from farelens.operators.profile import profile_columns
from farelens.plans.operations import erase_customers
from farelens.sources.csv_layouts import CsvLayout, read_layouts

UTC = dt.timezone.utc


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def test_daily_peaks(spark):
    trips = spark.createDataFrame([
        ("hue", at(1, 9), at(1, 10)), ("hue", at(1, 10), at(1, 11)),                # the second starts as the first ends
        ("hue", at(1, 22), at(2, 1)), ("hue", at(1, 23), at(2, 0)), ("hue", at(2, 5), at(2, 6)),   # one goes on past midnight
        ("hue", at(3, 7), at(3, 7)), ("hue", at(3, 8), None),                       # never under way
        (None, at(1, 0), at(1, 1)), (None, at(1, 0, 30), at(1, 2)), (None, at(1, 0, 30), at(1, 3))], "g string, a timestamp, b timestamp")
    got = {(r.g, r.day.day): (r.total, r.peak, r.at) for r in daily_peaks(trips, "g", "a", "b").selectExpr("*", "date_format(peak_at, 'dd HH:mm') AS at").collect()}
    assert got == {("hue", 1): (4, 2, "01 23:00"), ("hue", 2): (2, 1, "02 00:00"), (None, 1): (3, 3, "01 00:30")}


def test_profile_of_columns(spark):
    df = spark.createDataFrame([("b", 0.0), ("a", -0.0), (" ", None), (None, 1.5), ("a", 1.5), ("b", None)], "name string, `a.b` double")
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert got == {"name": (6, 1, 3, 2, "a", 1, 1), "a.b": (6, 2, 2, 2, None, None, None)}
    assert {tuple(r) for r in profile_columns(df.limit(0)).collect()} == {("name", 0, 0, 0, 0, None, 0, None), ("a.b", 0, 0, 0, 0, None, None, None)}


def test_erasing_twice_removes_nothing_more(spark, odd, tmp_path):
    requests = spark.read.parquet(f"{odd}/bookings.parquet").select("customer_id").filter("customer_id LIKE '%7'")
    first = erase_customers(spark, odd, requests, str(tmp_path / "first")).collect()
    again = erase_customers(spark, str(tmp_path / "first"), requests, str(tmp_path / "again")).collect()
    assert sum(r.rows_removed for r in first) > 0
    assert [(r.table_name, r.rows_before, r.rows_removed) for r in again] == [(r.table_name, r.rows_left, 0) for r in first]
    events = spark.read.parquet(str(tmp_path / "first" / "app_events.parquet"))
    assert events.filter("customer_ref LIKE '%7'").join(requests.toDF("customer_ref"), "customer_ref").count() == 0
    assert events.filter("customer_ref is null and booking_ref is null").count() == \
        spark.read.parquet(f"{odd}/app_events.parquet").filter("customer_ref is null and booking_ref is null").count()


LAYOUTS = [CsvLayout(), CsvLayout(";", ",", "dd/MM/yyyy HH:mm:ss", ("n/a",))]
TYPES = {"id": "string", "price": "decimal(6,2)", "at": "timestamp"}


def test_csv_files_of_different_layouts(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,price,at\n" x, ""y""\nz ",1.50,2024-03-02 01:02:03\nn/a,,\n')
    (tmp_path / "b b.csv").write_text("March; all of it\nnote;at;price;id\nok;02/03/2024 01:02:03;1,5;7\nn/a;n/a;wrong;n/a\n")
    (tmp_path / "c.csv").write_text("")
    got = {tuple(map(str, r)) for r in read_layouts(spark, str(tmp_path), LAYOUTS, TYPES).withColumn("at", F.col("at").cast("string")).collect()}
    assert got == {(' x, "y"\nz ', "1.50", "2024-03-02 01:02:03"), ("n/a", "None", "None"), ("7", "1.50", "2024-03-02 01:02:03"), ("None", "None", "None")}


def test_csv_file_without_a_known_header_stops_the_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,price,at\n1,2,\n")
    (tmp_path / "b.csv").write_text("id,cost,at\n1,2,\n")
    with pytest.raises(ValueError, match="b.csv"):
        read_layouts(spark, str(tmp_path), LAYOUTS, TYPES)
