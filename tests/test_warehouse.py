"""Warehouse dimensions and facts against the same rules stated in SQL."""

from __future__ import annotations

def test_time_id_of_a_february_sunday(spark):
    from pyspark.sql import functions as F
    from farelens.operators.warehouse import time_id
    row = spark.range(1).select(time_id(F.lit("2024-02-04 10:00:00").cast("timestamp")).alias("t")).first()
    assert row.t == 202421


def test_supplier_merge_is_idempotent(spark, sf):
    from farelens.operators.warehouse import merge_suppliers
    from farelens.sources import tables
    b = tables.bookings(spark, sf)
    once = merge_suppliers(tables.supplier_registry(spark, sf), b)
    twice = merge_suppliers(once, b)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_lookup_report_matches_brute_force(spark, odd):
    from farelens.operators import warehouse as wh
    from farelens.sources import tables
    b, r = tables.bookings(spark, odd), tables.driver_reports(spark, odd)
    dims = wh.build_dimensions(b, r, tables.supplier_registry(spark, odd))
    m = wh.sale_measures(wh.booking_report_pairs(b, r))
    d = wh.Dimensions(dims["dim_location"], dims["dim_supplier"], dims["dim_customer"], dims["dim_booking"],
                      dims["dim_vehicle"])
    rep = {x.lookup: x for x in wh.lookup_report(m, d).collect()}
    loc, cus = dims["dim_location"], dims["dim_customer"]
    assert rep["dim_location"].dropped_rows == m.join(loc, m.region == loc.Region, "left_anti").count()
    assert rep["dim_customer"].dropped_rows == m.join(cus, m.email == cus["Email"], "left_anti").count()
    repeated = cus.filter(cus["Email"].isNotNull()).groupBy("Email").count().filter("count > 1")
    assert rep["dim_customer"].repeated_keys == repeated.count()
    assert rep["dim_customer"].rows_with_repeated_key == m.join(repeated, m.email == repeated["Email"], "left_semi").count()
    assert rep["dim_booking"].dropped_rows == 0


def test_sales_fact_meets_small_dimensions_where_it_lies(spark, odd):
    from collections import Counter
    from farelens.operators import warehouse as wh
    from farelens.plans.warehouse import fact_sale
    from farelens.sources import tables
    fact = fact_sale(spark, odd)
    assert "hashpartitioning" not in fact._jdf.queryExecution().executedPlan().toString()
    b, r = tables.bookings(spark, odd), tables.driver_reports(spark, odd)
    joined = wh.build_facts(b, r, wh.build_dimensions(b, r, tables.supplier_registry(spark, odd)))["fact_sale"]
    assert Counter(fact.collect()) == Counter(joined.collect())
