"""Geospatial jobs over driver pickups: GeoJSON features, square grid bins, web-map
clusters, origin-destination arcs, geohash cells and their outlines.

All cell keys are computed with JVM-side column arithmetic, so each job is one scan and
one aggregation; cells are far fewer than points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.geo import box_outline, geohash_box, geohash_encode as gh_encode, path_length_km, path_points, valid_point
from farelens.operators.places import nearest_place
from farelens.operators.spatial import grid_bins, origin_destination, point_features, read_point, web_map_clusters
from farelens.operators.spatial import path_vertices as vertices
from farelens.session import scratch_path, written
from farelens.sources import tables


def _pickups(spark, folder) -> DataFrame:
    return tables.driver_reports(spark, folder).filter(valid_point("pickup_lng", "pickup_lat"))


_POINTS_SQL = ("pickup_lat IS NOT NULL AND pickup_lng IS NOT NULL AND pickup_lat BETWEEN -90 AND 90 "
               "AND pickup_lng BETWEEN -180 AND 180")


def geojson_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid pickup as a GeoJSON point feature, with the bounds of all points."""
    return point_features(_pickups(spark, folder), "pickup_lng", "pickup_lat", ["booking_id"])


def spatial_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups on a 0.05-degree square grid: count, weight sum and 95th percentile weight,
    where a null or zero price weighs 1."""
    w = F.when(F.col("price").isNull() | (F.col("price") == 0), F.lit(1.0)).otherwise(F.col("price").cast("double"))
    return grid_bins(_pickups(spark, folder), "pickup_lng", "pickup_lat", w, 0.05, "square", {"weight_p95": 0.95})


SPATIAL_BINS_SQL = f"""
SELECT CAST(floor(pickup_lng / 0.05) AS BIGINT) AS cell_x, CAST(floor(pickup_lat / 0.05) AS BIGINT) AS cell_y, count(*) AS points,
       sum(w) AS weight_sum, quantile_cont(w, 0.95) AS weight_p95
FROM (SELECT *, CASE WHEN price IS NULL OR price = 0 THEN 1.0 ELSE CAST(price AS DOUBLE) END AS w FROM driver_reports WHERE {_POINTS_SQL})
GROUP BY ALL
"""


def cluster_points(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups clustered by 40-pixel cells at web-map zoom 10, with price statistics."""
    return web_map_clusters(_pickups(spark, folder), "pickup_lng", "pickup_lat", F.col("price").cast("double"), 10, 40)


CLUSTER_POINTS_SQL = f"""
WITH p AS (SELECT CAST(price AS DOUBLE) AS m,
                  (pickup_lng + 180) / 360 * 262144 AS px,
                  (1 - ln(tan(radians(pickup_lat)) + 1 / cos(radians(pickup_lat))) / pi()) / 2 * 262144 AS py
           FROM driver_reports WHERE {_POINTS_SQL} AND abs(pickup_lat) < 85.0511)
SELECT CAST(floor(px / 40) AS BIGINT) AS cell_x, CAST(floor(py / 40) AS BIGINT) AS cell_y, count(*) AS points,
       sum(m) AS price_sum, min(m) AS price_min, max(m) AS price_max, avg(m) AS price_mean,
       var_pop(m) AS price_var, stddev_pop(m) AS price_std FROM p GROUP BY ALL
"""


def origin_destination_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between pickup and drop-off points rounded to 0.01 degree, by day and status."""
    r = tables.driver_reports(spark, folder)
    return origin_destination(r, ("pickup_lng", "pickup_lat"), ("dropoff_lng", "dropoff_lat"),
                              [F.to_date("reported_at").alias("day"), F.col("driver_event_status").alias("status")])


ORIGIN_DESTINATION_ARCS_SQL = """
SELECT CAST(reported_at AS DATE) AS day, driver_event_status AS status,
       CAST(round(CAST(pickup_lng AS DECIMAL(18,6)), 2) AS DOUBLE) AS src_lng, CAST(round(CAST(pickup_lat AS DECIMAL(18,6)), 2) AS DOUBLE) AS src_lat,
       CAST(round(CAST(dropoff_lng AS DECIMAL(18,6)), 2) AS DOUBLE) AS dst_lng, CAST(round(CAST(dropoff_lat AS DECIMAL(18,6)), 2) AS DOUBLE) AS dst_lat,
       count(*) AS trips
FROM driver_reports WHERE pickup_lat IS NOT NULL AND pickup_lng IS NOT NULL AND dropoff_lat IS NOT NULL AND dropoff_lng IS NOT NULL
GROUP BY ALL
"""


def geohash_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per seven-character geohash cell."""
    p = _pickups(spark, folder)
    return p.groupBy(gh_encode("pickup_lng", "pickup_lat", 7).alias("geohash")).agg(F.count(F.lit(1)).alias("pickups"))


def geohash_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and closed outline of every five-character geohash cell holding pickups."""
    cells = _pickups(spark, folder).select(gh_encode("pickup_lng", "pickup_lat", 5).alias("geohash")).distinct()
    box = geohash_box("geohash")
    return cells.select("geohash", box.alias("b")).select(
        "geohash", ((F.col("b.south") + F.col("b.north")) / 2).alias("center_lat"),
        ((F.col("b.west") + F.col("b.east")) / 2).alias("center_lng"), box_outline(F.col("b")).alias("outline"))


def routes(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded trips with their vertices in ``points``; trips without a readable route are left out."""
    tracks = tables.trip_tracks(spark, folder)
    return tracks.withColumn("points", path_points("path", F.col("line_type"))).filter("points is not null").drop("path", "line_type")


def path_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex of every recorded trip, with the trip's booking and duration. Devices that report no
    route give the centre of one geohash cell."""
    tracks = tables.trip_tracks(spark, folder).select("track_id", "booking_id", "duration_s", "line_type", "path")
    parts = [vertices(tracks.filter(F.col("line_type") == kind), "path", kind) for kind in ("json", "polyline", "geohash")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def track_distance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each recorded route beside the distance billed for its booking, marking routes that are over
    a fifth longer or shorter."""
    measured = routes(spark, folder).filter(F.col("booking_id").isNotNull() & (F.size("points") > 1)) \
        .select("track_id", "booking_id", path_length_km(F.col("points")).alias("track_km"))
    billed = tables.bookings(spark, folder).filter("distance_km > 0").groupBy("booking_id").agg(F.max("distance_km").alias("billed_km"))
    deviation = F.col("track_km") / F.col("billed_km").cast("double") - 1
    return measured.join(billed, "booking_id").select(
        "track_id", "booking_id", "billed_km", "track_km", deviation.alias("deviation"), (F.abs(deviation) > 0.2).alias("mismatch"))


# Polylines: numbers as base-32 digits, lowest first, the sign in the lowest bit, each added to the one before.
TRACK_DISTANCE_AUDIT_SQL = """
WITH steps AS (
  SELECT track_id, booking_id, list_transform(regexp_extract_all(path, '[_-~]*[?-^]'), lambda n: CAST(list_sum(
           list_transform(range(len(n)), lambda i: ((ord(n[i + 1]) - 63) & 31) << CAST(5 * i AS INTEGER))) AS BIGINT)) AS n
  FROM trip_tracks WHERE line_type = 'polyline' AND path IS NOT NULL),
signed AS (SELECT track_id, booking_id, list_transform(n, lambda v: CASE WHEN v % 2 = 1 THEN -(v + 1) // 2 ELSE v // 2 END) AS s FROM steps),
json_points AS (
  SELECT track_id, booking_id, TRY_CAST(CASE WHEN json_valid(path) THEN path END AS JSON)::DOUBLE[][] AS p
  FROM trip_tracks WHERE line_type = 'json'),
vertex AS (
  SELECT track_id, booking_id, i, sum(s[2 * i]) OVER way / 1e5 AS lon, sum(s[2 * i - 1]) OVER way / 1e5 AS lat
  FROM (SELECT track_id, booking_id, s, unnest(range(1, len(s) // 2 + 1)) AS i FROM signed) WINDOW way AS (PARTITION BY track_id ORDER BY i)
  UNION ALL
  SELECT track_id, booking_id, i, p[i][1], p[i][2] FROM (SELECT *, unnest(range(1, len(p) + 1)) AS i FROM json_points)),
leg AS (
  SELECT track_id, booking_id, radians(lat) AS a, radians(lag(lat) OVER way) AS b, radians(lon - lag(lon) OVER way) AS d
  FROM vertex WINDOW way AS (PARTITION BY track_id ORDER BY i)),
km AS (
  SELECT track_id, booking_id, sum(2 * 6371 * asin(sqrt(sin((a - b) / 2) ** 2 + cos(a) * cos(b) * sin(d / 2) ** 2))) AS track_km
  FROM leg GROUP BY ALL HAVING count(b) > 0),
billed AS (SELECT booking_id, max(distance_km) AS billed_km FROM bookings GROUP BY 1)
SELECT track_id, booking_id, billed_km, track_km, track_km / billed_km::DOUBLE - 1 AS deviation,
       abs(track_km / billed_km::DOUBLE - 1) > 0.2 AS mismatch
FROM km JOIN billed USING (booking_id) WHERE billed_km > 0
"""


def starts_by_nearest_area(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per district and airport, each trip counting where its start is nearest to the centre. Starts
    that can't be read are written to quarantine under the shared scratch folder."""
    starts = tables.trip_tracks(spark, folder).select("track_id", "duration_s", "start_point", read_point(F.col("start_point")).alias("p"))
    starts = written(starts.withColumn("p", F.when(valid_point(F.col("p.lon"), F.col("p.lat")), F.col("p"))), "starts")
    starts.filter("p is null").drop("p").write.parquet(scratch_path(spark, "unreadable_starts"))
    readable = starts.filter("p is not null").select("duration_s", "p.*")
    areas = tables.service_areas(spark, folder).filter(
        F.col("area_level").isin("district", "airport") & valid_point("center_lng", "center_lat")) \
        .select("area_id", "area_name", F.col("center_lng").alias("lon"), F.col("center_lat").alias("lat"))
    counted = readable.join(nearest_place(readable, areas, "area_id"), ["lon", "lat"]).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("starts"), F.avg("altitude_km").alias("mean_altitude_km"), F.avg("duration_s").alias("mean_duration_s"))
    return areas.join(counted, "area_id", "left").select(
        "area_id", "area_name", F.coalesce("starts", F.lit(0)).alias("starts"), "mean_altitude_km", "mean_duration_s")


STARTS_BY_NEAREST_AREA_SQL = """
WITH part AS (
  SELECT duration_s, regexp_extract(start_point, '^\\s*([-+]?\\d+(?:\\.\\d+)?)\\s*,\\s*([-+]?\\d+(?:\\.\\d+)?)\\s*(?:,\\s*([-+]?\\d+(?:\\.\\d+)?)\\s*(m)?)?\\s*$',
                                    ['lat', 'lon', 'altitude', 'unit']) AS p FROM trip_tracks),
start AS (
  SELECT row_number() OVER () AS id, duration_s, p.lat::DOUBLE AS lat, p.lon::DOUBLE AS lon,
         TRY_CAST(p.altitude AS DOUBLE) / CASE WHEN p.unit = 'm' THEN 1000 ELSE 1 END AS km
  FROM part WHERE p.lat <> '' AND abs(p.lat::DOUBLE) <= 90 AND abs(p.lon::DOUBLE) <= 180),
area AS (SELECT * FROM service_areas WHERE area_level IN ('district', 'airport') AND center_lat IS NOT NULL AND center_lng IS NOT NULL),
nearest AS (
  SELECT id, duration_s, km, min_by(area_id, (asin(sqrt(sin(radians(lat - center_lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(center_lat)) * sin(radians(lon - center_lng) / 2) ** 2)), area_id)) AS area_id
  FROM start, area GROUP BY ALL)
SELECT area_id, area_name, count(id) AS starts, avg(km) AS mean_altitude_km, avg(duration_s) AS mean_duration_s
FROM area LEFT JOIN nearest USING (area_id) GROUP BY ALL
"""
