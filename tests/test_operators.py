"""Operators on small rows built here, against known answers and brute-force versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelens.functions.geo import geohash_box, geohash_encode
from farelens.functions.temporal import offset_join_label, parse_utc_time, time_bucket
from farelens.functions.text import hash_bucket, ipv4_number, ipv4_text, spreadsheet_safe
from farelens.operators import aggregates as agg
from farelens.operators import filters as flt
from farelens.operators import timeseries as ts
from farelens.operators import windows as win
from farelens.operators.columns import normalize_result, select_columns

UTC = dt.timezone.utc


def d(*a):
    return dt.datetime(*a)


@pytest.fixture()
def series(spark):
    return spark.createDataFrame(
        [(d(2019, 1, 1), "x", 1.0), (d(2019, 1, 2), "x", 2.0), (d(2019, 1, 5), "x", 3.0), (d(2019, 1, 7), "x", 4.0)],
        "ts timestamp, label string, y double")


@pytest.fixture()
def gap_series(spark):
    return spark.createDataFrame(
        [(d(2019, 1, 1), 1.0), (d(2019, 1, 2), 2.0), (d(2019, 1, 5), None), (d(2019, 1, 7), 4.0)],
        "ts timestamp, y double")


def col_values(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_aggregate_sum_and_p75(spark):
    cats = spark.createDataFrame([(i % 3, i) for i in range(101)], "category int, asc_idx long")
    out = agg.aggregate(cats.withColumn("k", F.lit(1)), ["k"],
                        {"s": ("sum", "asc_idx"), "p": ("percentile", "asc_idx", 75)}).first()
    assert out.s == 5050 and out.p == 75


def test_aggregate_null_semantics(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", 0.0), (None, 5.0)], "g string, x double")
    rows = {r.g: r for r in agg.aggregate(df, ["g"], {
        "count": ("count", "x"), "median": ("median", "x"), "mean": ("mean", "x"),
        "std": ("std", "x"), "nz": ("count_nonzero", "x")}).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["count"] == 3 and rows["a"].median is None and rows["a"].mean == 2.0 and rows["a"].std is None
    assert rows["b"].nz == 0 and rows["b"].std == 0.0


def test_rolling_sum_and_quantile(series):
    out = win.rolling(series, {"y": "r"}, "sum", 2, [], ["ts"], min_periods=0)
    assert col_values(out, "r") == [1, 3, 5, 7]
    out = win.rolling(series, {"y": "q"}, "quantile", 10, [], ["ts"], min_periods=0, quantile=0.25)
    assert col_values(out, "q") == [1, 1.25, 1.5, 1.75]


def test_rolling_trims_incomplete_windows(series):
    out = win.rolling(series, {"y": "m"}, "mean", 3, [], ["ts"])
    assert col_values(out, "m") == [2.0, 3.0]


def test_cumulative_product_and_gap_sum(series, gap_series):
    assert col_values(win.cumulative(series, {"y": "p"}, "prod", [], ["ts"]), "p") == [1, 2, 6, 24]
    assert col_values(win.cumulative(gap_series, {"y": "s"}, "sum", [], ["ts"]), "s") == [1, 3, 3, 7]


def test_diff_ahead(series):
    assert col_values(win.diff(series, {"y": "d"}, -1, [], ["ts"]), "d") == [-1, -1, -1, None]


def test_contribution_down_a_column(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, None)], "i int, v double")
    assert col_values(win.contribution(df, {"v": "c"}, []), "c", "i") == [0.25, 0.75, 0.0]


def test_rank_pct_ties_share_average(spark):
    df = spark.createDataFrame([("r", 1.0), ("r", 2.0), ("r", 2.0), ("r", 5.0), ("r", None)], "g string, v double")
    got = sorted((r.v, r.rank_pct) for r in win.rank_pct(df, "v", ["g"]).collect() if r.v is not None)
    assert [p for _, p in got] == [0.25, 0.625, 0.625, 1.0]


def test_compare_percentage(spark):
    df = spark.createDataFrame([(2, 2), (2, 4), (2, 10), (2, 8), (2, 0)], "y long, z long") \
        .withColumn("i", F.monotonically_increasing_id())
    out = ts.compare(df, "y", "z", "percentage")
    assert col_values(out, "percentage__y__z", "i") == [0.0, -0.5, -0.8, -0.75, None]


def test_resample_forward_and_zero_fill(series, gap_series):
    out = ts.resample_fill(series.select(F.date_trunc("day", "ts").alias("ts"), "y"), "ts", "y")
    assert col_values(out, "ffill") == [1, 2, 2, 2, 3, 3, 4]
    out = ts.resample_fill(gap_series, "ts", "y")
    assert col_values(out, "zero_fill") == [1, 2, 0, 0, 0, 0, 4]
    assert col_values(out, "bfill") == [1, 2, 4, 4, 4, 4, 4]


def test_resample_linear(series):
    out = ts.resample_linear(series, "ts", "y")
    got = col_values(out, "value")
    assert got[:3] == [1.0, 2.0, 2 + 1 / 3] and got[-1] == 4.0 and got[5] == 3.5


def test_offset_labels(spark):
    row = spark.range(1).select(*[offset_join_label(F.lit(d(2020, 1, 7)), g).alias(g.replace("/", "_"))
                                  for g in ["P1W", "P1M", "P3M", "P1Y"]]).first()
    assert list(row) == ["2020-W01", "2020-01", "2020-Q1", "2020"]


def test_relative_period_last_quarter():
    lo, hi = flt.relative_period(dt.datetime(2016, 11, 7), 1, "quarter")
    assert (lo, hi) == (dt.datetime(2016, 8, 7), dt.datetime(2016, 11, 7))
    lo, hi = flt.relative_period(dt.datetime(2024, 6, 30), 1, "month", calendar=True)
    assert (lo, hi) == (dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1))


def test_in_with_null_member(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    assert sorted(r.s or "" for r in df.filter(flt.is_in("s", ["a", None])).collect()) == ["", "a"]
    assert [r.s for r in df.filter(flt.is_in("s", ["a", None], negate=True)).collect()] == ["b"]
    with pytest.raises(ValueError):
        flt.is_in("s", [])


def test_addresses_and_ports(spark):
    row = spark.range(1).select(ipv4_number(F.lit("1.1.1.1")).alias("n"), ipv4_text(F.lit(167772161)).alias("t"),
                                ipv4_number(F.lit("1.1.1.256")).alias("bad")).first()
    assert (row.n, row.t, row.bad) == (16843009, "10.0.0.1", None)
    df = spark.createDataFrame([(167772160,), (184549375,), (184549376,), (None,)], "ip long")
    assert df.filter(flt.in_networks("ip", ["10.0.0.0/8"])).count() == 2
    assert df.filter(flt.in_networks("ip", ["10.0.0.0/8"], negate=True)).count() == 1
    ports = spark.createDataFrame([(80,), (443,), (8080,), (22,)], "p int")
    assert sorted(r.p for r in ports.filter(flt.port_predicate("p", "IN", ["https", 8080])).collect()) == [443, 8080]
    assert sorted(r.p for r in ports.filter(flt.port_predicate("p", ">=", "https")).collect()) == [443, 8080]


def test_spreadsheet_escaping(spark):
    # Made-up cell texts for the test, including formula-like values.
    df = spark.createDataFrame([("=value",), ("-10",), ("  +84 55",), ('""@x',), ("a|b",), ("=a|b",), (None,)], "v string")
    got = [r.e for r in df.select(spreadsheet_safe("v").alias("e")).collect()]
    assert got == ["'=value", "-10", "'  +84 55", "'\"\"@x", "a|b", "'=a\\|b", None]


def _geohash_bisect(lat, lon, precision):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_r, lon_r, bits, even, out, ch, n = [-90.0, 90.0], [-180.0, 180.0], 0, True, "", 0, 0
    while len(out) < precision:
        rng, v = (lon_r, lon) if even else (lat_r, lat)
        mid = (rng[0] + rng[1]) / 2
        if v > mid:
            ch = ch * 2 + 1
            rng[0] = mid
        else:
            ch = ch * 2
            rng[1] = mid
        even, n = not even, n + 1
        if n == 5:
            out += alphabet[ch]
            ch, n = 0, 0
    return out


def test_geohash_known_answer_and_bisection(spark):
    rnd = random.Random(7)
    pts = [(40.71277496, -74.00597306), (0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (45.0, 90.0)]
    pts += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    rows = df.select("lat", "lon", geohash_encode("lon", "lat", 12).alias("g"),
                     geohash_encode("lon", "lat", 7).alias("g7")).collect()
    assert rows[0].g == "dr5regw3pg6f"
    for r in rows:
        assert r.g == _geohash_bisect(r.lat, r.lon, 12)
        assert r.g7 == _geohash_bisect(r.lat, r.lon, 7)


def test_geohash_box_contains_point(spark):
    df = spark.createDataFrame([(10.78, 106.7)], "lat double, lon double")
    b = df.select(geohash_box(geohash_encode("lon", "lat", 5)).alias("b")).first().b
    assert b.west <= 106.7 <= b.east and b.south <= 10.78 <= b.north
    assert math.isclose(b.east - b.west, 360 / 2 ** 13) and math.isclose(b.north - b.south, 180 / 2 ** 12)
    rnd = random.Random(9)
    pts = [(rnd.uniform(-89, 89), rnd.uniform(-179, 179), p) for p in range(1, 13) for _ in range(20)]
    rows = spark.createDataFrame(pts, "lat double, lon double, p int").collect()
    cells = spark.createDataFrame([(_geohash_bisect(r.lat, r.lon, r.p), r.lat, r.lon, r.p) for r in rows],
                                  "g string, lat double, lon double, p int")
    for r in cells.select("lat", "lon", "p", geohash_box("g").alias("b")).collect():
        lon_bits, lat_bits = (5 * r.p + 1) // 2, 5 * r.p // 2
        assert r.b.west <= r.lon <= r.b.east and r.b.south <= r.lat <= r.b.north
        assert math.isclose(r.b.east - r.b.west, 360 / 2 ** lon_bits)
        assert math.isclose(r.b.north - r.b.south, 180 / 2 ** lat_bits)
    bad = spark.createDataFrame([("abc",), ("",), (None,)], "g string").select(geohash_box("g").alias("b")).collect()
    assert all(r.b is None or r.b.west is None for r in bad)


def test_hash_bucket_matches_sha256(spark):
    # Made-up e-mail addresses for the test.
    values = [None, "a@b.c", "An.Nguyen@Mail.Example", " spaced@x.y ", "đặng@example.vn"]
    df = spark.createDataFrame([(v,) for v in values], "e string")
    got = [r.b for r in df.select(hash_bucket("e").alias("b")).collect()]
    want = [int(hashlib.sha256(("None" if v is None else v).encode()).hexdigest(), 16) % 10000 for v in values]
    assert got == want and got[0] == 5777


def test_time_grains(spark):
    t = d(2024, 3, 6, 13, 47, 31)  # a Wednesday
    row = spark.range(1).select(*[time_bucket(F.lit(t), g).alias(str(i)) for i, g in enumerate(
        ["PT15M", "P1W", "week_starting_sunday", "week_ending_saturday", "week_ending_sunday", "P3M", "PT6H"])]).first()
    assert list(row) == [d(2024, 3, 6, 13, 45), d(2024, 3, 4), d(2024, 3, 3), d(2024, 3, 9), d(2024, 3, 10),
                         d(2024, 1, 1), d(2024, 3, 6, 12)]


def test_loose_time_parsing(spark):
    df = spark.createDataFrame([("2024-2-3 8:05:00",), ("2024-02-30 25:61:00",), ("2024-01-01T00:00:00Z",),
                                ("TBD",), ("",), (None,)], "s string")
    got = [r.t for r in df.select(parse_utc_time("s").alias("t")).collect()]
    assert got == [d(2024, 2, 3, 8, 5), None, d(2024, 1, 1), None, None, None]


def test_select_and_normalize(spark):
    df = spark.createDataFrame([(1, float("inf"), [1, 2])], "a int, b double, c array<int>")
    out = normalize_result(df.select("a", "b", "c", F.col("a").alias("a")))
    assert out.columns == ["a", "b", "c", "a__1"]
    row = out.first()
    assert row.b is None and row.c == "[1,2]"
    assert select_columns(df, ["a", "b"], exclude=["b"], rename={"a": "x"}).columns == ["x"]
    with pytest.raises(ValueError):
        select_columns(df, rename={"zz": "a"})


def test_equal_width_buckets(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 5.0), ("c", 10.0), ("d", 9.99)], "k string, v double")
    got = {r.k: r.bucket for r in agg.equal_width_buckets(df, "v", 5).collect()}
    assert got == {"a": 0, "b": 2, "c": 4, "d": 4}
    same = spark.createDataFrame([("a", 3.0), ("b", 3.0)], "k string, v double")
    assert {r.bucket for r in agg.equal_width_buckets(same, "v", 5).collect()} == {0}


def _hex_axial(x, y, size):
    q = (math.sqrt(3) / 3 * x - y / 3) / size
    r = (2 / 3 * y) / size
    s = -q - r
    rq, rr, rs = round(q), round(r), round(s)
    dq, dr, ds = abs(rq - q), abs(rr - r), abs(rs - s)
    if dq > dr and dq > ds:
        rq = -rr - rs
    elif dr > ds:
        rr = -rq - rs
    return rq, rr


def test_hex_bins_against_cube_rounding(spark):
    from farelens.operators.spatial import grid_bins
    rnd = random.Random(12)
    pts = [(rnd.uniform(100, 110), rnd.uniform(8, 22)) for _ in range(400)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = {(r.cell_x, r.cell_y): r.points for r in grid_bins(df, "lon", "lat", F.lit(1.0), 0.5, "hex").collect()}
    want = {}
    for lon, lat in pts:
        k = _hex_axial(lon, lat, 0.5)
        want[k] = want.get(k, 0) + 1
    assert got == want


def test_point_features_are_geojson(spark):
    from farelens.operators.spatial import point_features
    import json
    df = spark.createDataFrame([("BK1", 106.123456789012, 10.5), (None, 105.0, 21.0)], "id string, lon double, lat double")
    rows = point_features(df, "lon", "lat", ["id"]).collect()
    f = json.loads(rows[0].feature)
    assert f["type"] == "Feature" and f["geometry"] == {"type": "Point", "coordinates": [106.123456789, 10.5]}
    assert json.loads(rows[1].feature)["properties"] == {"id": None}
    assert (rows[0].min_lng, rows[0].max_lat) == (105.0, 21.0)


def test_pivot_margins_and_union(spark):
    df = spark.createDataFrame([("d1", "a", 1), ("d1", "b", 2), ("d2", "a", 3), ("d2", "c", 9)], "day string, k string, v int")
    out = {r.day: r for r in agg.pivot(df, ["day"], "k", ["a", "b"], {"s": F.sum("v")}, fill_value=0, margins=True).collect()}
    assert (out["d1"].a, out["d1"].b, out["d1"]["All"]) == (1, 2, 3)
    assert (out[None].a, out[None].b, out[None]["All"], out[None].is_margin) == (4, 2, 6, True)
    u = agg.union_results({"x": df.select("day"), "y": df.select("k")})
    assert u.columns == ["source", "day", "k"] and u.count() == 8


def test_csv_decimal_comma_and_day_first(spark):
    import os
    import tempfile
    from farelens.sources.files import read_csv
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "u.csv"), "w") as fh:
        fh.write("Name;Price;Birth\nAn;1,5;03/02/1990\nBo;x;31/12/1999\n")
    rows = {r.Name: r for r in read_csv(spark, folder, delimiter=";", types={"Price": "double"},
                                        dates={"Birth": "dd/MM/yyyy"}, decimal=",").collect()}
    assert rows["An"].Price == 1.5 and rows["An"].Birth == dt.date(1990, 2, 3) and rows["Bo"].Price is None


def test_waterfall_with_and_without_breakdown(spark):
    df = spark.createDataFrame([("2024-01", 5.0), ("2024-02", -2.0), ("2024-03", 4.0)], "x string, v double")
    rows = {r.x: r for r in win.waterfall(df, "x", "v").collect()}
    assert (rows["2024-02"].decrease, rows["2024-02"].running_total, rows["Total"].v) == (2.0, 3.0, 7.0)
    bd = spark.createDataFrame([("m1", "a", 2.0), ("m1", "b", -1.0), ("m2", "a", 3.0)], "x string, k string, v double")
    rows = {(r.x, r.k): r for r in win.waterfall(bd, "x", "v", breakdown="k").collect()}
    assert rows[("m1", "b")].running_total == 1.0 and rows[("m1", "Total")].v == 1.0
    assert rows[("m2", "Total")].running_total == 4.0 and rows[("m2", "a")].running_total == 4.0


def test_resample_fill_per_series(spark):
    rows = [("a", d(2024, 1, 1), 1), ("a", d(2024, 1, 3), 3), ("b", d(2024, 1, 2), 5), ("b", d(2024, 1, 5), 8)]
    df = spark.createDataFrame(rows, "k string, day timestamp, v long")
    out = {(r.k, r.day.day): r for r in ts.resample_fill(df, "day", "v", keys=["k"]).collect()}
    assert sorted(out) == [("a", 1), ("a", 2), ("a", 3), ("b", 2), ("b", 3), ("b", 4), ("b", 5)]
    assert (out[("a", 2)].ffill, out[("a", 2)].bfill, out[("b", 4)].ffill, out[("b", 4)].zero_fill) == (1, 3, 5, 0)
    lin = {(r.k, r.day.day): r.value for r in ts.resample_linear(df, "day", "v", keys=["k"]).collect()}
    assert lin[("a", 2)] == 2.0 and lin[("b", 3)] == 6.0 and lin[("b", 4)] == 7.0


def test_time_offsets_by_week_label(spark):
    rows = [("a", d(2024, 1, 8, 10)), ("a", d(2024, 1, 9, 10)), ("a", d(2023, 1, 10, 10)), ("b", d(2024, 1, 8, 1))]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    out = {(r.k, r.w.date()): r for r in agg.join_time_offsets(
        df, "t", ["k"], {"n": F.count(F.lit(1))}, d(2024, 1, 1), d(2024, 2, 1), "P1W",
        {"1_year_ago": "1 year ago", "1_week_ago": "1 week ago"}, time_label="w").collect()}
    a = out[("a", dt.date(2024, 1, 8))]
    assert (a.n, a.n__1_year_ago, a.n__1_week_ago) == (2, 1, None)
    assert out[("b", dt.date(2024, 1, 8))].n__1_year_ago is None


def test_weighted_rolling_matches_numpy(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    for kind in ["hamming", "bartlett", "blackman", "hann"]:
        w = np.array(win.window_weights(kind, 4))
        ref = {"hamming": np.hamming(4), "bartlett": np.bartlett(4), "blackman": np.blackman(4), "hann": np.hanning(4)}[kind]
        assert np.allclose(w, ref)
        got = col_values(win.weighted_rolling(df, {"v": "m"}, 4, [], ["i"], kind), "m", "i")
        want = [float(np.dot(vals[j - 3:j + 1], w) / w.sum()) for j in range(3, len(vals))]
        assert np.allclose(got, want)


def test_triangular_weights():
    assert win.window_weights("triang", 3) == [0.5, 1.0, 0.5]
    assert win.window_weights("triang", 4) == [0.25, 0.75, 0.75, 0.25]


def test_pivot_drop_missing(spark):
    df = spark.createDataFrame([("d1", "a", 1), ("d2", "a", 2)], "day string, k string, v int")
    out = agg.pivot(df, ["day"], "k", ["a", "zz"], {"s": F.sum("v")}, drop_missing=True)
    assert out.columns == ["day", "a"]


@pytest.mark.parametrize("n,unit,calendar,start,end", [
    (3, "months", False, (2024, 2, 29), (2024, 5, 31)), (-1, "month", False, (2024, 5, 31), (2024, 6, 30)), (-7, "days", False, (2024, 5, 31), (2024, 6, 7)),
    (1, "quarter", True, (2024, 1, 1), (2024, 4, 1)), (0, "quarter", True, (2024, 4, 1), (2024, 7, 1)), (-1, "quarter", True, (2024, 7, 1), (2024, 10, 1)),
    (1, "week", True, (2024, 5, 20), (2024, 5, 27)), (2, "year", True, (2022, 1, 1), (2023, 1, 1)), (1, "day", True, (2024, 5, 30), (2024, 5, 31))])
def test_relative_periods(n, unit, calendar, start, end):
    as_of = dt.datetime(2024, 5, 31)
    assert flt.relative_period(as_of, n, unit, calendar) == (dt.datetime(*start), dt.datetime(*end))
    week = dt.timedelta(days=7)
    assert flt.relative_period(as_of, n, unit, calendar, shift=week) == (dt.datetime(*start) - week, dt.datetime(*end) - week)
    with pytest.raises(ValueError):
        flt.relative_period(as_of, n, "fortnight", calendar)
