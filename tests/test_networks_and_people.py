"""Addresses in every spelling, nested networks, linked customers, cohorts and weekly trends, on made-up rows."""

from __future__ import annotations

import datetime as dt
import ipaddress

import pytest
from pyspark.sql import functions as F

from farelens.functions.addresses import address_bits, in_text_networks, most_specific_network
from farelens.operators.timeseries import weekly_trend
from farelens.plans.booking_reports import customer_identity_merge, retention_cohorts

ADDRESSES = ["10.1.2.3", "255.255.255.255", "0.0.0.0", "2001:db8::1", "2001:DB8:0:0::1", "2001:0db8:0000:0:0:0:0:0001", "::", "::1", "1::", "1:2:3:4:5:6:7::",
             "::ffff:10.1.2.3", "64:ff9b::10.1.2.3", "1:2:3:4:5:6:1.2.3.4", "::1.2.3.4", "1:2:3:4:5:6:7:8", "fe80::a40:1"]
NO_ADDRESSES = ["", "10.1.2", "10.1.2.256", "01.2.3.4", "1.2.3.4.5", ":", ":::", "1::2::3", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "12345::", "g::", ":1:2:3:4:5:6:7",
                "1:2:3:4:5:6:7:8::", "1.2.3.4::", "::1.2.3", "1:2:3:4:5:6:7:1.2.3.4", "10.1.2.3 ", None]


def test_every_spelling_of_an_address(spark):
    rows = spark.createDataFrame([(a,) for a in ADDRESSES + NO_ADDRESSES], "a string").select("a", address_bits(F.col("a")).alias("bits")).collect()
    for r in rows[:len(ADDRESSES)]:
        ip = ipaddress.ip_address(r.a)
        assert r.bits == f"{ip.version}:{int(ip):0{ip.max_prefixlen}b}", r.a
    assert [r.a for r in rows[len(ADDRESSES):] if r.bits is not None] == []


def test_an_address_belongs_to_its_smallest_network(spark):
    networks = ["0.0.0.0/0", "10.0.0.0/8", "10.1.0.0/16", "10.1.2.3", "2001:db8::/32", "2001:DB8::/127", "::ffff:0:0/96", "nonsense", "10.0.0.0/40"]
    got = most_specific_network(spark.createDataFrame([(a, "x") for a in ADDRESSES + NO_ADDRESSES], "a string, bits string"), "a",
                                spark.createDataFrame([(n,) for n in networks], "network string"), "network").collect()
    known = {n: ipaddress.ip_network(n) for n in networks[:7]}
    for r in got:
        ip = ipaddress.ip_address(r.a) if r.a in ADDRESSES else None
        holding = [(net.prefixlen, n) for n, net in known.items() if ip is not None and ip.version == net.version and ip in net]
        assert r.network == (max(holding)[1] if holding else None), r.a
    assert len(got) == len(ADDRESSES + NO_ADDRESSES)


def test_filter_on_networks_of_both_kinds(spark):
    df = spark.createDataFrame([(a,) for a in ["10.9.9.9", "11.0.0.1", "2001:DB8::5", "::1", "x"]], "a string")
    assert [r[0] for r in df.coalesce(1).select(in_text_networks(F.col("a"), ["10.0.0.0/8", "2001:db8::/32"])).collect()] == [True, False, True, False, None]
    with pytest.raises(ValueError):
        in_text_networks(F.col("a"), ["10.0.0.0/99"])


def bookings(spark, tmp_path, rows, kind):
    spark.createDataFrame(rows, kind).write.parquet(str(tmp_path / "bookings.parquet"))
    return str(tmp_path)


def test_people_linked_through_others(spark, tmp_path):
    rows = [("A", " X@y.vn ", None), ("B", "x@Y.vn", "+84 55-1"), ("C", None, "0551"), ("C", "c@y.vn", None), ("D", "C@y.vn", "n/a"), ("E", "", "n/a"),
            ("F", " ", ""), ("f", None, None), ("f", None, None)]
    rows += [(f"chain{i:03}", f"{i}@z.vn", f"00{i + 1}9") for i in range(60)] + [(f"link{i:03}", f"{i + 1}@z.vn", f"00{i + 1}9") for i in range(59)]
    rows += [(f"crowd{i:03}", None, "123") for i in range(300)]
    got = {r.customer_id: tuple(r)[1:] for r in customer_identity_merge(spark, bookings(spark, tmp_path, rows, "customer_id string, email string, phone string")).collect()}
    assert {c: got[c] for c in "ABCDEFf"} == {"A": ("A", 4, 1), "B": ("A", 4, 1), "C": ("A", 4, 2), "D": ("A", 4, 1), "E": ("E", 1, 1), "F": ("F", 1, 1), "f": ("f", 1, 2)}
    assert got["link058"] == ("chain000", 119, 1) and got["crowd299"] == ("crowd000", 300, 1) and len(got) == 7 + 119 + 300


def test_cohorts_keep_months_without_activity(spark, tmp_path):
    day = [dt.datetime(2023, 11, 30, 23), dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 1)]
    rows = [("a", day[0]), ("a", day[2]), ("a", day[2]), ("b", day[0]), ("c", day[1]), ("c", day[1])]
    got = [tuple(r) for r in retention_cohorts(spark, bookings(spark, tmp_path, rows, "customer_id string, booked_at timestamp")).collect()]
    november, january = dt.date(2023, 11, 1), dt.date(2024, 1, 1)
    assert sorted(got) == [(november, 0, 2, 2, 1.0), (november, 1, 2, 0, 0.0), (november, 2, 2, 0, 0.0), (november, 3, 2, 1, 0.5),
                           (january, 0, 1, 1, 1.0), (january, 1, 1, 0, 0.0)]


def test_weekly_trends_share_one_axis(spark):
    monday = dt.datetime(2024, 1, 1)
    rows = [("a", 0, 4.0), ("a", 0, 1.0), ("a", 2, None), (None, 2, 7.0), (None, 2, 8.0), ("b", 3, 5.0), ("b", 3, 5.5), ("b", 3, 9.0)]
    df = spark.createDataFrame([(k, monday + dt.timedelta(days=7 * w + 6), v) for k, w, v in rows], "k string, t timestamp, v double")
    got = {r.k: tuple(r)[1:] for r in weekly_trend(df, "k", "t", "v", 3).collect()}
    assert got == {"a": (0, 2, -2, 0.0, 1.0, -1.0, [2.5, None, None, None]), None: (0, 0, 0, 0.0, 0.0, 0.0, [None, None, 7.5, None]),
                   "b": (3, 0, 3, 1.0, 0.0, 1.0, [None, None, None, 5.5])}
    assert {r.share_earlier for r in weekly_trend(df, "k", "t", "v", 9).collect()} == {None}
