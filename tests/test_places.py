"""Routes, zones and nearest places on made-up positions, against answers worked out by hand or by
comparing every pair."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from farelens.functions.geo import decode_polyline, path_length_km, path_points
from farelens.operators.places import nearest_place, zone_visits


def km(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def encode(points):
    out, before = "", (0, 0)
    for lon, lat in points:
        now = (round(lat * 1e5), round(lon * 1e5))
        for new, old in zip(now, before):
            n = (new - old) * 2 if new >= old else (old - new) * 2 - 1
            while n >= 32:
                out, n = out + chr(n % 32 + 95), n // 32
            out += chr(n + 63)
        before = now
    return out


def test_polylines(spark):
    random.seed(2)
    long = [(round(random.uniform(-180, 180), 5), round(random.uniform(-90, 90), 5)) for _ in range(1000)]
    known = [(-120.2, 38.5), (-120.95, 40.7), (-126.453, 43.252)]
    texts = {"_p~iF~ps|U_ulLnnqC_mqNvxq`@": known, encode(long): long, encode([(0, 0)]): [(0, 0)], "": [], "_": None, "?": None, "a b": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_polyline("t").alias("p")).collect()
    assert {r.t: r.p and [tuple(p) for p in r.p] for r in got} == {t: p if p else p and [] if p is None else [] for t, p in texts.items()}
    assert spark.range(1).select(decode_polyline(F.lit(None).cast("string"))).first()[0] is None


def test_length_of_routes(spark):
    rows = [("json", "[[0, 0], [0, 1], [1, 1]]"), ("polyline", encode([(0, 0), (0, 1), (1, 1)])), ("json", "[[5, 5]]"), ("json", "[[1, 2], [3,"),
            ("json", "[[1, null], [3, 4]]"), ("geohash", "w3g"), ("json", None), ("json", "[[179.5, 0], [-179.5, 0]]")]
    points = path_points("path", F.col("kind"))
    got = [r[0] for r in spark.createDataFrame(rows, "kind string, path string").coalesce(1).select(path_length_km(points)).collect()]
    corner = km((0, 0), (0, 1)) + km((0, 1), (1, 1))
    assert got == pytest.approx([corner, corner, 0, None, None, None, None, km((0, 0), (1, 0))])


def test_zones_of_any_shape(spark):
    random.seed(4)
    ring = [[0, 0], [4, 0], [4, 4], [2, 1], [0, 4], [0, 0]]                   # a notch from above
    hole = [[0.2, 0.2], [0.2, 0.6], [0.6, 0.6], [0.6, 0.2], [0.2, 0.2]]
    tiny = [[1.0, 0.5], [1.001, 0.5], [1.001, 0.501], [1.0, 0.501], [1.0, 0.5]]
    huge = [[-170, -80], [170, -80], [170, 80], [-170, 80], [-170, -80]]
    zones = {1: {"type": "Polygon", "coordinates": [ring, hole]}, 2: {"type": "Polygon", "coordinates": [tiny]},
             3: {"type": "MultiPolygon", "coordinates": [[tiny], [[[9, 9], [10, 9], [10, 10], [9, 9]]]]}, 4: {"type": "Polygon", "coordinates": [huge]},
             5: {"type": "Point", "coordinates": [1, 1]}}
    texts = [(i, json.dumps(z), "x") for i, z in zones.items()] + [(6, None, "x"), (7, "no zone", "x")]
    routes = {1: [[2, 3], [2, 0.5], [0.4, 0.4]], 2: [[1.0005, 0.5005]], 3: [[9.9, 9.5], [175, 0]], 4: [[-175, 85]], 5: []}
    routes |= {i: [[random.uniform(-1, 5), random.uniform(-1, 5)] for _ in range(20)] for i in range(10, 40)}

    def held(i, x, y):
        if i == 1:
            return 0 < x < 4 and 0 < y < (4 - 1.5 * x if x <= 2 else 1 + 1.5 * (x - 2)) and not (0.2 < x < 0.6 and 0.2 < y < 0.6)
        small = 1 < x < 1.001 and 0.5 < y < 0.501
        return {2: small, 3: small or (9 < y < x < 10), 4: abs(x) < 170 and abs(y) < 80}.get(i, False)

    want = {(r, z, sum(held(z, *p) for p in points), held(z, *points[0]), held(z, *points[-1]))
            for r, points in routes.items() for z in zones if any(held(z, *p) for p in points)}
    got = zone_visits(spark.createDataFrame([(i, [list(map(float, p)) for p in r]) for i, r in routes.items()], "route long, points array<array<double>>"),
                      spark.createDataFrame(texts, "zone long, polygon string, sides string"), "route", "zone")
    assert {tuple(r) for r in got.collect()} == want


def test_nearest_place_anywhere_on_earth(spark):
    random.seed(6)
    places = [(i, random.uniform(-180, 180), random.uniform(-90, 90)) for i in range(60)]
    places += [(100, 179.999, 10.0), (101, 50.0, 89.999), (99, 106.7, 10.8), (98, 106.7, 10.8), (102, None, 3.0)]
    spots = [(random.uniform(-180, 180), random.uniform(-90, 90)) for _ in range(300)]
    spots += [(-179.999, 10.0), (-130.0, 89.999), (106.70001, 10.8), (106.70001, 10.8), (0.0, -90.0), (None, 1.0)]
    got = nearest_place(spark.createDataFrame(spots, "lon double, lat double"),
                        spark.createDataFrame(places, "id int, lon double, lat double"), "id").collect()
    want = {s: min((km(s, p[1:]), p[0]) for p in places if p[1] is not None)[1] for s in spots if s[0] is not None}
    assert len(got) == len(want) and {(r.lon, r.lat): r.id for r in got} == want
    assert want[106.70001, 10.8] == 98 and want[-179.999, 10.0] == 100
