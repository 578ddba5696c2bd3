"""Geospatial column functions: geohash encode and decode, web-map cells.

The geohash codec is written as integer arithmetic on Spark columns (no Python UDF):
a coordinate becomes a cell index with ``ceil(x * 2^bits) - 1``, which reproduces the
bisection rule "a value equal to the midpoint stays in the lower half", and the two
indexes are interleaved bit by bit, longitude first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.text import named

# The standard geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_GEOHASH_PRECISION = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cell_index(value: Column, lo: float, hi: float, bits: int) -> Column:
    scaled = (value - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(2 ** bits))
    idx = F.ceil(scaled).cast("long") - F.lit(1)
    return F.greatest(F.lit(0).cast("long"), F.least(idx, F.lit(2 ** bits - 1).cast("long")))


def geohash_encode(lon: Column | str, lat: Column | str, precision: int = 12) -> Column:
    """Base-32 geohash of a point; null when either coordinate is null."""
    if not 1 <= precision <= MAX_GEOHASH_PRECISION:
        raise ValueError(f"precision must be 1..{MAX_GEOHASH_PRECISION}")
    lon, lat = _col(lon), _col(lat)
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    lon_idx = _cell_index(lon, -180.0, 180.0, lon_bits)
    lat_idx = _cell_index(lat, -90.0, 90.0, lat_bits)
    chars = []
    for c in range(precision):
        value = F.lit(0).cast("long")
        for j in range(5 * c, 5 * c + 5):
            if j % 2 == 0:
                bit = F.shiftright(lon_idx, lon_bits - 1 - j // 2).bitwiseAND(F.lit(1))
            else:
                bit = F.shiftright(lat_idx, lat_bits - 1 - j // 2).bitwiseAND(F.lit(1))
            value = value * 2 + bit
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (value + 1).cast("int"), F.lit(1)))
    # A null coordinate makes every character, and so the hash, null; no conditional
    # wraps the bit arithmetic, which keeps its shared parts computed once.
    return F.concat(*chars)


def _part_map(even_char: bool, lon: bool) -> str:
    """For every alphabet digit, the value of the bits it gives to one coordinate, as one
    decimal digit. A character holds 5 bits, most significant first, alternating
    longitude and latitude; even characters start with longitude, odd ones with latitude."""
    out = []
    for d in range(32):
        bits = [(d >> k) & 1 for k in (4, 3, 2, 1, 0)]
        first_is_lon = even_char
        mine = [b for pos, b in enumerate(bits) if (pos % 2 == 0) == (first_is_lon == lon)]
        value = 0
        for b in mine:
            value = value * 2 + b
        out.append(str(value))
    return "".join(out)


def geohash_box(geohash: Column | str) -> Column:
    """Cell of a geohash as ``struct(west, south, east, north)``; the fields are null for
    invalid text.

    Each character is translated to its longitude bits and its latitude bits with
    ``translate``, and the two indexes are sums of shifted digits: plain column
    arithmetic that compiles into whole-stage code."""
    gh = F.lower(_col(geohash))
    n = F.length(gh)
    # Padding with '0' (all bits zero) makes every position present, so the four
    # translated strings are plain common subexpressions, computed once per row.
    padded = F.rpad(gh, MAX_GEOHASH_PRECISION, "0")
    maps = {(e, lon): F.translate(padded, GEOHASH_ALPHABET, _part_map(e, lon)) for e in (True, False) for lon in (True, False)}
    lon30, lat30 = F.lit(0).cast("long"), F.lit(0).cast("long")
    lon_used = lat_used = 0
    for i in range(MAX_GEOHASH_PRECISION):
        even = i % 2 == 0
        lon_used += 3 if even else 2
        lat_used += 2 if even else 3
        lon_part = F.substr(maps[(even, True)], F.lit(i + 1), F.lit(1)).try_cast("long")
        lat_part = F.substr(maps[(even, False)], F.lit(i + 1), F.lit(1)).try_cast("long")
        lon30 = lon30 + F.shiftleft(lon_part, 30 - lon_used)
        lat30 = lat30 + F.shiftleft(lat_part, 30 - lat_used)
    valid = (n >= 1) & (n <= MAX_GEOHASH_PRECISION) & (F.length(F.translate(gh, GEOHASH_ALPHABET, "")) == 0)
    lon_bits = F.floor((n * 5 + 1) / 2).cast("int")
    lat_bits = F.floor(n * 5 / 2).cast("int")
    # Keep the top lon_bits / lat_bits of each 30-bit index (exact in double: < 2^30).
    lon_idx = F.floor(lon30 / F.pow(F.lit(2.0), F.lit(30) - lon_bits))
    lat_idx = F.floor(lat30 / F.pow(F.lit(2.0), F.lit(30) - lat_bits))
    lon_step = F.lit(360.0) / F.pow(F.lit(2.0), lon_bits)
    lat_step = F.lit(180.0) / F.pow(F.lit(2.0), lat_bits)
    # Validity enters as a term that is 0 or null, so the cell arithmetic above is never
    # inside a conditional and its shared parts are computed once per row.
    ok = F.when(valid, F.lit(0.0))
    west = F.lit(-180.0) + lon_idx * lon_step + ok
    south = F.lit(-90.0) + lat_idx * lat_step + ok
    return F.struct(west.alias("west"), south.alias("south"),
                    (west + lon_step).alias("east"), (south + lat_step).alias("north"))


def box_outline(box: Column) -> Column:
    """Closed ring [w,s], [w,n], [e,n], [e,s], [w,s] of a box struct."""
    w, s, e, n = box["west"], box["south"], box["east"], box["north"]
    return F.array(F.array(w, s), F.array(w, n), F.array(e, n), F.array(e, s), F.array(w, s))


def valid_point(lon: Column | str, lat: Column | str) -> Column:
    """Non-null longitude in [-180, 180] and latitude in [-90, 90]."""
    lon, lat = _col(lon), _col(lat)
    return lon.isNotNull() & lat.isNotNull() & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)


def web_mercator_pixel(lon: Column | str, lat: Column | str, zoom: int, tile: int = 256) -> tuple[Column, Column]:
    """Pixel coordinates of a point on a web map at a zoom level."""
    lon, lat = _col(lon), _col(lat)
    scale = float(2 ** zoom * tile)
    rad = F.radians(lat)
    px = (lon + F.lit(180.0)) / F.lit(360.0) * F.lit(scale)
    py = (F.lit(1.0) - F.log(F.tan(rad) + F.lit(1.0) / F.cos(rad)) / F.lit(math.pi)) / F.lit(2.0) * F.lit(scale)
    return px, py


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance of two points in degrees along the surface of a sphere of the earth's mean radius."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(half_lat), F.lit(2)) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), F.lit(2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def unit_vector(lon: Column, lat: Column) -> list[Column]:
    """A point in degrees as x, y and z on the unit sphere, where neither poles nor the date line are special."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


# An encoded polyline writes each number as base-32 digits, lowest first, from '?' for 0; all but the
# last digit of a number are raised by 32, which gives '_' to '~'.
_POLYLINE_DIGITS = "".join(map(chr, range(ord("?"), ord("~") + 1)))
_BASE_32 = "0123456789abcdefghijklmnopqrstuv" * 2


def _running_totals(steps: Column, block: int = 64) -> Column:
    """Sum of each number of an array and all before it. Arrays grow by copying, so totals are first
    taken in short blocks, which keeps long arrays affordable."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / block).cast("int")), lambda b: F.slice(steps, b * block + 1, F.lit(block)))
    none = F.array().cast("array<bigint>")

    def last(totals: Column) -> Column:
        return F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0).cast("long"))

    def joined(inner: Column, ends: Column) -> Column:
        return F.flatten(F.transform(F.arrays_zip(inner.alias("totals"), F.slice(ends, F.lit(1), F.size(inner)).alias("start")),
                                     lambda b: F.transform(b["totals"], lambda total: total + b["start"])))

    inner = F.transform(blocks, lambda b: F.aggregate(b, none, lambda done, step: F.concat(done, F.array(last(done) + step))))
    return F.when(F.size(steps) > 0, named(inner, lambda inner: joined(inner, F.aggregate(
        inner, F.array(F.lit(0).cast("long")), lambda done, b: F.concat(done, F.array(last(done) + last(b))))))).otherwise(none)


def decode_polyline(text: Column | str, decimals: int = 5) -> Column:
    """Vertices of an encoded polyline as an array of [longitude, latitude]; null for text that isn't one."""
    text = _col(text)
    numbers = F.transform(F.regexp_extract_all(text, F.lit("[_-~]*[?-^]"), F.lit(0)),
                          lambda n: F.conv(F.reverse(F.translate(n, _POLYLINE_DIGITS, _BASE_32)), 32, 10).cast("long"))
    steps = F.transform(numbers, lambda n: F.shiftright(n, 1).bitwiseXOR(-n.bitwiseAND(F.lit(1))))
    scale = float(10 ** decimals)

    def every_other(steps: Column, start: int) -> Column:
        return named(F.filter(steps, lambda _, i: i % 2 == start), lambda own: _running_totals(own))

    points = named(steps, lambda s: F.when(F.size(s) % 2 == 0, F.zip_with(
        every_other(s, 1), every_other(s, 0), lambda x, y: F.array(x / scale, y / scale))))
    return F.when(~text.rlike("[^?-~]") & ~text.rlike("[_-~]$"), points)


def path_points(path: Column | str, line_type: Column) -> Column:
    """Vertices as an array of [longitude, latitude], from a path that is a JSON list of such pairs or an
    encoded polyline, as ``line_type`` says. Null for another type or an unreadable path."""
    path = _col(path)
    pairs = F.from_json(path, "array<array<double>>")
    complete = F.forall(pairs, lambda p: F.get(p, F.lit(0)).isNotNull() & F.get(p, F.lit(1)).isNotNull())
    return F.when(line_type == "json", F.when(complete, pairs)).when(line_type == "polyline", decode_polyline(path))


def path_length_km(points: Column) -> Column:
    """Length of a path over its vertices in order; 0 for a single one."""
    start = F.struct(F.get(points, F.lit(0)).alias("at"), F.lit(0.0).alias("km"))
    return F.aggregate(points, start, lambda way, p: F.struct(
        p.alias("at"), (way["km"] + great_circle_km(way["at"][0], way["at"][1], p[0], p[1])).alias("km")), lambda way: way["km"])
