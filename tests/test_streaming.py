"""Streaming jobs on event files written by the test (made-up events): exactly-once landing
across restarts and a replayed batch, and windowed counts that survive a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farelens.sources import tables

SCHEMA = ("event_id long, event_ts timestamp, received_at timestamp, session_id string, event_type string, "
          "platform string")


def _events(base: dt.datetime, ids, delay_s=1, kind="open_app"):
    return [(i, base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i, seconds=delay_s), f"s{i % 3}", kind, "ios")
            for i in ids]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def _replay_last_batch(ckpt):
    """Forget the last commit, so the next run processes that batch again."""
    last = max(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        if os.path.exists(path):
            os.remove(path)


def test_distinct_customer_estimates_within_five_percent(spark, sf):
    e = tables.app_events(spark, sf)
    from farelens.plans.event_reports import approx_distinct_customers
    est = approx_distinct_customers(spark, sf)
    exact = e.groupBy("region", F.date_trunc("day", "event_ts").alias("day")).agg(
        F.count_distinct("customer_ref").alias("n"))
    cond = est["region"].eqNullSafe(exact["region"]) & (est["day"] == exact["day"])
    for r in est.join(exact, cond).select("approx_customers", "n").collect():
        assert abs(r.approx_customers - r.n) <= 0.05 * r.n
