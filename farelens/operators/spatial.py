"""Geometry parsing: delimited coordinate text to numbers, and encoded paths (JSON, polyline
or geohash lists) to one row per vertex carrying the row's other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.geo import geohash_box, path_points

# 'lat, lon' or 'lat, lon, altitude' in decimal degrees; the altitude is in km unless it
# ends with 'm' (metres).
POINT_TEXT = r"^\s*([-+]?\d+(?:\.\d+)?)\s*,\s*([-+]?\d+(?:\.\d+)?)\s*(?:,\s*([-+]?\d+(?:\.\d+)?)\s*(m)?)?\s*$"


def read_point(text: Column, reverse: bool = False) -> Column:
    """``struct(lon, lat, altitude_km)`` from text like 'lat, lon' or 'lat, lon, altitude' ('lon, lat' with
    ``reverse``); null for null and any other text."""
    part = [F.regexp_extract(text, POINT_TEXT, i) for i in range(1, 5)]
    lat, lon = (part[1], part[0]) if reverse else part[:2]
    altitude = part[2].try_cast("double") / F.when(part[3] == "m", 1000.0).otherwise(1.0)
    return F.when(text.rlike(POINT_TEXT), F.struct(
        lon.try_cast("double").alias("lon"), lat.try_cast("double").alias("lat"), altitude.alias("altitude_km")))


def parse_points(df: DataFrame, spec: str, keep: list[str] | None = None, drop_nulls: bool = True,
                 reverse: bool = False) -> DataFrame:
    """Numeric ``lon``, ``lat`` and ``altitude_km`` from delimited text, read as
    'lat, lon' (or 'lon, lat' with ``reverse``). Null text is dropped (or kept as nulls);
    any other text that is not decimal degrees stops the job."""
    s = F.col(spec)
    point = read_point(s, reverse)
    checked = F.when(s.isNull() | point.isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("not a decimal-degree point: "), s)).cast("boolean"))
    rows = df.filter(s.isNotNull()) if drop_nulls else df
    return rows.filter(checked).select(*(keep or []), *[point[c].alias(c) for c in ("lon", "lat", "altitude_km")])


def path_vertices(df: DataFrame, col: str, line_type: str = "json", reverse: bool = False) -> DataFrame:
    """One row per vertex of each path, with ``vertex`` (0-based), ``lon`` and ``lat`` and
    all other columns of the row. ``json`` is a list of [lon, lat] pairs, ``polyline`` an
    encoded polyline, ``geohash`` a comma-separated list of cells (their centres)."""
    c = F.col(col)
    others = [x for x in df.columns if x != col]
    if line_type == "geohash":
        cells = df.select(*others, F.posexplode(F.split(c, r"\s*,\s*")).alias("vertex", "__g"))
        box = geohash_box("__g")
        out = cells.select(*others, "vertex", ((box["west"] + box["east"]) / 2).alias("lon"),
                           ((box["south"] + box["north"]) / 2).alias("lat"))
    else:
        if line_type not in ("json", "polyline"):
            raise ValueError("line_type must be json, polyline or geohash")
        out = df.select(*others, F.posexplode(path_points(c, F.lit(line_type))).alias("vertex", "__p")) \
            .select(*others, "vertex", F.col("__p")[0].alias("lon"), F.col("__p")[1].alias("lat"))
    if reverse:
        out = out.select(*others, "vertex", F.col("lat").alias("lon"), F.col("lon").alias("lat"))
    return out


def point_features(df: DataFrame, lon: str, lat: str, properties: list[str], decimals: int = 10) -> DataFrame:
    """Each point as GeoJSON Feature text (coordinates rounded to ``decimals``, null
    properties kept) with the bounds of all points on every row, as scalar subqueries."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.round(lon, decimals), F.round(lat, decimals)).alias("coordinates")).alias("geometry"),
        F.struct(*properties).alias("properties")), {"ignoreNullFields": "false"})
    return df.select(*properties, feature.alias("feature"),
                     df.agg(F.min(lon)).scalar().alias("min_lng"), df.agg(F.min(lat)).scalar().alias("min_lat"),
                     df.agg(F.max(lon)).scalar().alias("max_lng"), df.agg(F.max(lat)).scalar().alias("max_lat"))


def _hex_cell(x: Column, y: Column, size: float) -> tuple[Column, Column]:
    """Axial coordinates of the pointy-top hexagon of circumradius ``size`` holding (x, y),
    by cube rounding."""
    import math
    q = (F.lit(math.sqrt(3) / 3) * x - F.lit(1 / 3) * y) / size
    r = (F.lit(2 / 3) * y) / size
    s = -q - r
    rq, rr, rs = F.round(q), F.round(r), F.round(s)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    fq = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    fr = F.when(~((dq > dr) & (dq > ds)) & (dr > ds), -rq - rs).otherwise(rr)
    return fq.cast("long"), fr.cast("long")


def grid_bins(df: DataFrame, lon: str, lat: str, weight: Column, size: float, shape: str = "square",
              percentiles: dict[str, float] | None = None) -> DataFrame:
    """Aggregate points into square cells (``floor(coord / size)``) or hexagons of
    circumradius ``size`` degrees: point count, weight sum and weight percentiles
    (linear interpolation between order statistics)."""
    if shape == "square":
        cx, cy = F.floor(F.col(lon) / size), F.floor(F.col(lat) / size)
    elif shape == "hex":
        cx, cy = _hex_cell(F.col(lon), F.col(lat), size)
    else:
        raise ValueError("shape must be square or hex")
    cells = df.select(cx.alias("cell_x"), cy.alias("cell_y"), weight.alias("w"))
    aggs = [F.count(F.lit(1)).alias("points"), F.sum("w").alias("weight_sum")]
    aggs += [F.percentile("w", p).alias(name) for name, p in (percentiles or {}).items()]
    return cells.groupBy("cell_x", "cell_y").agg(*aggs)


def web_map_clusters(df: DataFrame, lon: str, lat: str, metric: Column, zoom: int, radius_px: int) -> DataFrame:
    """Points grouped by ``radius_px`` square cells of web-map pixels at ``zoom`` (latitudes
    beyond the projection's limit are left out): count, and sum, min, max, mean,
    population variance and deviation of the metric over its non-null values."""
    from farelens.functions.geo import web_mercator_pixel
    p = df.filter(F.abs(lat) < 85.0511)
    px, py = web_mercator_pixel(lon, lat, zoom)
    cells = p.select(F.floor(px / radius_px).alias("cell_x"), F.floor(py / radius_px).alias("cell_y"), metric.alias("m"))
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("points"), F.sum("m").alias("price_sum"), F.min("m").alias("price_min"),
        F.max("m").alias("price_max"), F.avg("m").alias("price_mean"), F.var_pop("m").alias("price_var"),
        F.stddev_pop("m").alias("price_std"))


def origin_destination(df: DataFrame, start: tuple[str, str], end: tuple[str, str], dimensions: list[Column],
                       decimals: int = 2) -> DataFrame:
    """Arcs between two positions rounded to ``decimals`` (half away from zero), counted per
    dimension values; rows missing a coordinate are left out."""
    coords = [start[0], start[1], end[0], end[1]]
    keep = F.lit(True)
    for c in coords:
        keep = keep & F.col(c).isNotNull()
    ends = [F.round(c, decimals).alias(a) for c, a in zip(coords, ["src_lng", "src_lat", "dst_lng", "dst_lat"])]
    return df.filter(keep).groupBy(*dimensions, *ends).agg(F.count(F.lit(1)).alias("trips"))
