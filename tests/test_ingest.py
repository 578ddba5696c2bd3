"""Sales CSV typing on rows written here, including repeated headers, blank rows and bad
values (made up for the test)."""

from __future__ import annotations

import datetime as dt

from farelens.plans.ingest import SalesIngest

COLS = "order_id string, product string, quantity_ordered string, price_each string, order_date string, purchase_address string"


def test_sales_ingest_keeps_drops_and_quarantines(spark):
    rows = [
        ("1", "Cable", "2", "8.00", "02/19/24 20:21", "1 Main St"),
        ("1", "Cable", "2", "8.00", "02/19/24 20:21", "1 Main St"),
        ("2", "Mount", "1", " 12.5 ", "05/12/24 06:05", None),
        ("Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address"),
        (None, None, None, None, None, None),
        ("3", "Pillow", "1", "$8.00", "02/01/24 10:00", "x"),
        ("4", "Pillow", "1", "1,5", "02/01/24 10:00", "x"),
        ("5", "Pillow", "x", "2.00", "02/01/24 10:00", "x"),
        ("6", "Pillow", "1", "2.00", "2024-02-01", "x"),
        ("7", "Pillow", "1", "99999999999.00", "02/01/24 10:00", "x"),
        ("8", "Pillow", "99999999999", "2.00", "02/01/24 10:00", "x"),
        ("9", "Pillow", "1", "2.00", "02/30/24 10:00", "x"),
    ]
    ing = SalesIngest(spark.createDataFrame(rows, COLS))
    kept = sorted((r.order_id, r.quantity, str(r.price_each), r.order_ts) for r in ing.rows.collect())
    assert kept == [(1, 2, "8.00", dt.datetime(2024, 2, 19, 20, 21)), (1, 2, "8.00", dt.datetime(2024, 2, 19, 20, 21)),
                    (2, 1, "12.50", dt.datetime(2024, 5, 12, 6, 5))]
    assert ing.dropped.count() == 2
    reasons = {r.order_id: r.reason for r in ing.quarantine.collect()}
    assert set(reasons) == {"3", "4", "5", "6", "7", "8", "9"}
    assert reasons["7"] == reasons["8"] == "number out of range"
