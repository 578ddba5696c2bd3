"""The daily warehouse jobs write exactly the tables the warehouse queries define, are
repeatable, and report constraint violations."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farelens.plans import warehouse as q
from farelens.plans import warehouse_jobs as jobs
from farelens.session import scratch_path
from farelens.sources import tables


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_dimension_and_fact_loads_match_queries_and_repeat(spark, odd):
    root = scratch_path(spark, "wh-test")
    first = _counts(jobs.booking_dimension_load(spark, odd, root))
    facts = _counts(jobs.sales_fact_load(spark, odd, root))
    assert first["dim_location"] == q.dim_location(spark, odd).count()
    assert first["dim_customer"] == q.dim_customer(spark, odd).count()
    assert first["dim_booking"] == q.dim_booking(spark, odd).count()
    assert first["dim_supplier"] == jobs.dim_supplier_merge(spark, odd).count()
    assert facts["fact_sale"] == q.fact_sale(spark, odd).count()
    assert facts["driver_report"] == q.driver_report(spark, odd).count()
    ids_before = sorted(jobs.read_warehouse_table(spark, root, "dim_supplier").collect())
    second = _counts(jobs.booking_dimension_load(spark, odd, root))
    assert second == first
    assert sorted(jobs.read_warehouse_table(spark, root, "dim_supplier").collect()) == ids_before


def test_constraint_report_has_one_row_per_check(spark, sf):
    rows = jobs.warehouse_constraint_check(spark, sf).collect()
    keys = [(r.table_name, r.rule, r.columns) for r in rows]
    assert len(keys) == len(set(keys))
    by = {k: r.violations for k, r in zip(keys, rows)}
    assert by[("dim_location", "key", "RegionID")] == 0
    assert by[("dim_location", "unique", "Region")] == 0
    assert all(v >= 0 for v in by.values())


def test_a_load_that_stops_halfway_is_never_read(spark, odd, monkeypatch):
    root = scratch_path(spark, "wh-test")
    extracts = tables.bookings(spark, odd), tables.driver_reports(spark, odd), tables.supplier_registry(spark, odd)
    counts = _counts(jobs.load_warehouse(*extracts, root))
    assert counts["fact_sale"] == q.fact_sale(spark, odd).count()

    def stop(*_):
        raise RuntimeError("stopped")

    few = extracts[0].limit(3), *extracts[1:]
    with monkeypatch.context() as m:
        m.setattr(jobs.wh, "driver_report", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.load_warehouse(*few, root)
    assert {n: jobs.read_warehouse_table(spark, root, n).count() for n in counts} == counts
    jobs.load_warehouse(*few, root)
    assert jobs.read_warehouse_table(spark, root, "dim_customer").count() <= 3
    assert jobs.read_warehouse_table(spark, root, "dim_supplier").count() == counts["dim_supplier"]


def test_a_table_keeps_its_definition(spark):
    root = scratch_path(spark, "wh-test")
    rows = spark.createDataFrame([("Hue", 1, "x")], "Region string, RegionID short, note string")
    assert jobs.write_version(rows, root, "dim_location", 1).dtypes == [("RegionID", "int"), ("Region", "string")]
    with pytest.raises(AnalysisException):
        jobs.write_version(rows.withColumn("RegionID", F.array("RegionID")), root, "dim_location", 2)


def test_refresh_joins_and_counts_pairs_without_moving_them_again(spark, monkeypatch, tmp_path):
    bookings = spark.createDataFrame(
        [("b1", "c1", "A", "1", "a@x.test"), ("b1", "c2", "B", "2", "a@x.test"), ("b2", "c1", "A", "1", "a@x.test"), (None, "c3", "C", "3", "c@x.test")],
        "booking_id string, customer_id string, first_name string, phone string, email string") \
        .selectExpr("*", "'Hue' AS region", "'van' AS car_class", "'fleet' AS supplier_type", "'S' AS supplier_name", "'F1' AS flight_number",
                    "'done' AS status", "1.50BD AS distance_km", *[f"10.00BD AS {kind}_{unit}" for unit in ("vnd", "usd") for kind in ("total", "payment", "profit")])
    reports = spark.createDataFrame([("b1", "2024-3-1 8:00:00"), ("b1", "soon"), ("b2", "2024-03-08T09:00:00Z"), ("b9", None)],
                                    "booking_id string, pickup_time_utc string") \
        .selectExpr("*", "pickup_time_utc AS pickup_time_local", "'p' AS pickup_location", "'d' AS dropoff_location", "2.00BD AS price",
                    "'ok' AS driver_event_status", "'5' AS ride_score", "'none' AS incident_type")
    registry = spark.createDataFrame([(7, "fleet", "S")], "supplierID long, supplierType string, supplierName string")
    plans, kept = [], jobs.written

    def written(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept(df, name)

    monkeypatch.setattr(jobs, "written", written)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = _counts(jobs.load_warehouse(bookings, reports, registry, str(tmp_path / "warehouse")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # b1 has 2 bookings and 2 reports, so 4 pairs that match 4 pairs and 2 customers each; b2 has 1 pair and 2 customers.
    assert counts["dim_booking"] == 5 and counts["fact_sale"] == 4 * 4 * 2 + 2 and counts["dim_time"] == 1
    assert plans[0].count("Exchange") == 2 and plans[0].count("Window") == 1


def test_calendar_parses_each_pickup_time_once(spark):
    reports = spark.createDataFrame([("2024-3-1 8:00:00",), ("soon",), (None,)], "pickup_time_utc string")
    calendar = jobs.wh.dim_time(reports)
    assert [tuple(r) for r in calendar.collect()] == [(202436, 2024, 3, 6)]
    assert calendar._jdf.queryExecution().optimizedPlan().toString().count("make_timestamp(") == 1
