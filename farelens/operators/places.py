"""Joins between positions and places: which zones a route enters, and which place is nearest.

Both cut space into cells and join on equal cells, so no position is compared with every place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector
from farelens.session import written

GEOJSON_POLYGON = "struct<type:string,coordinates:array<array<array<double>>>>"
GEOJSON_MULTIPOLYGON = "struct<type:string,coordinates:array<array<array<array<double>>>>>"
SMALLEST_CELL = 0.01
FINEST_CELLS = 2.0 ** -10


def read_polygon(text: Column) -> Column:
    """Sides ``struct(x1, y1, x2, y2)`` of a GeoJSON Polygon or MultiPolygon, holes included; null for
    other text."""
    one, many = F.from_json(text, GEOJSON_POLYGON), F.from_json(text, GEOJSON_MULTIPOLYGON)
    rings = F.when(one["type"] == "Polygon", one["coordinates"]) \
        .when(many["type"] == "MultiPolygon", F.flatten(many["coordinates"]))

    def sides(ring: Column) -> Column:
        return F.transform(ring, lambda p, i: F.struct(
            p[0].alias("x1"), p[1].alias("y1"), F.get(F.get(ring, (i + 1) % F.size(ring)), F.lit(0)).alias("x2"),
            F.get(F.get(ring, (i + 1) % F.size(ring)), F.lit(1)).alias("y2")))

    return F.flatten(F.transform(rings, sides))


def inside(sides: Column, x: Column, y: Column) -> Column:
    """Whether a line from the point to the right crosses an odd number of sides: true within any
    simple polygon, convex or not, and false within its holes."""
    def crosses(s: Column) -> Column:
        return F.when((s["y1"] > y) != (s["y2"] > y),
                      x < (s["x2"] - s["x1"]) * (y - s["y1"]) / (s["y2"] - s["y1"]) + s["x1"]).otherwise(F.lit(False))
    return F.aggregate(sides, F.lit(False), lambda odd, s: odd != crosses(s))


def zone_visits(routes: DataFrame, zones: DataFrame, route_id: str, zone_id: str) -> DataFrame:
    """Zones that hold a vertex of a route: ``vertices_inside``, and whether the first and last vertex are.

    ``routes`` has ``route_id`` and ``points``, an array of [longitude, latitude]; ``zones`` has ``zone_id`` and
    ``polygon``, GeoJSON text. Positions are compared as plain numbers, so a zone across the date line
    has to be cut there. Zones without a readable polygon are never visited.

    A zone lies in cells as large as itself, at most four of them. Cell sizes are powers of two, so
    vertices need to be looked up in a few grids only, whatever the number of zones.
    """
    sides = zones.select(zone_id, read_polygon(F.col("polygon")).alias("sides")).filter(F.size("sides") > 0)
    box = sides.select("*", F.array_min("sides.x1").alias("west"), F.array_max("sides.x1").alias("east"),
                       F.array_min("sides.y1").alias("south"), F.array_max("sides.y1").alias("north"))
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"), F.lit(SMALLEST_CELL))
    box = box.withColumn("grid", F.ceil(F.log2(extent / SMALLEST_CELL)).cast("int"))

    def cell(value: Column, grid: Column) -> Column:
        return F.floor(value / (SMALLEST_CELL * F.pow(F.lit(2.0), grid)))

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(cell(F.col(low), F.col("grid")), cell(F.col(high), F.col("grid"))))

    placed = written(box.withColumn("cell_x", cells("west", "east")).withColumn("cell_y", cells("south", "north")), "zones")
    grids = [r.grid for r in placed.select("grid").distinct().collect()]        # 17 sizes span the earth
    vertices = routes.select(route_id, (F.size("points") - 1).alias("last"), F.posexplode("points").alias("vertex", "p")) \
        .select(route_id, "last", "vertex", F.col("p")[0].alias("x"), F.col("p")[1].alias("y"))
    looked_up = vertices.withColumn("grid", F.explode(F.array(*map(F.lit, grids)).cast("array<int>"))) \
        .withColumn("cell_x", cell(F.col("x"), F.col("grid"))).withColumn("cell_y", cell(F.col("y"), F.col("grid")))
    near = looked_up.join(placed, ["grid", "cell_x", "cell_y"]) \
        .filter(F.col("x").between(F.col("west"), F.col("east")) & F.col("y").between(F.col("south"), F.col("north")))
    return near.filter(inside(F.col("sides"), F.col("x"), F.col("y"))).groupBy(route_id, zone_id).agg(
        F.count(F.lit(1)).alias("vertices_inside"), F.bool_or(F.col("vertex") == 0).alias("starts_inside"),
        F.bool_or(F.col("vertex") == F.col("last")).alias("ends_inside"))


def nearest_place(positions: DataFrame, places: DataFrame, place_id: str) -> DataFrame:
    """``lon``, ``lat``, ``place_id`` and ``km`` of the nearest place, for each distinct position.

    Both tables have ``lon`` and ``lat`` in degrees; rows without them take no part. Distances are along
    a great circle; of equally near places the one with the smallest id counts. Without places the
    result is empty.

    Space is cut into cubes and each position looks for places in its own cube and those around it. A
    place found within one cube's width is the nearest. The other positions look again in cubes four times as
    wide, until the cubes hold the earth. A position far from all places so meets many of them.
    """
    here = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    left = written(positions.filter(here).select("lon", "lat").distinct(), "positions")
    places = places.filter(here).select(place_id, F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"))
    width, found = FINEST_CELLS, []
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while True:
        def cubes(lon: str, lat: str, width: float = width) -> list[Column]:
            return [F.floor(c / width).alias(name) for c, name in zip(unit_vector(F.col(lon), F.col(lat)), "xyz")]

        spread = places.select("*", *cubes("to_lon", "to_lat"))
        for axis in "xyz":
            spread = spread.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        km = great_circle_km(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
        best = left.select("lon", "lat", *cubes("lon", "lat")).join(spread, ["x", "y", "z"]).groupBy("lon", "lat") \
            .agg(F.min(F.struct(km.alias("km"), place_id)).alias("best"))
        straight = 2 * F.sin(F.col("best.km") / (2 * EARTH_RADIUS_KM))
        sure = F.lit(True) if width > 2 else straight < width * (1 - 1e-9)
        found.append(written(best.filter(sure).select("lon", "lat", f"best.{place_id}", "best.km"), "nearest"))
        if width > 2:
            break
        left = written(left.join(found[-1], ["lon", "lat"], "left_anti"), "positions")
        if left.isEmpty():
            break
        width *= 4
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
