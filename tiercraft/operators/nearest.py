"""Nearest other point of the same group on the globe, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0088
#: Edges of the search cells in km.  The last one spans the whole globe.
CELL_EDGES_KM = tuple(0.1 * 8**k for k in range(7))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance between two points given in degrees."""
    half_lat = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    half_lon = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    h = half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_in_group(spark: SparkSession, points: DataFrame, group: str) -> DataFrame:
    """``points`` (``latitude``, ``longitude`` in degrees, ``group`` not null) with ``nearest_km``.

    ``nearest_km`` is the distance to the nearest other row of the same group: 0
    at the same coordinates, null for a group of one row.

    Places lie in a grid of cubes around the globe, so poles and the 180th meridian
    need no special care.  A place looks in its own and the adjacent cubes, and
    anything within one edge is found there.  Places that find nothing that near
    try again with larger cubes.  These lie at least one smaller edge apart, so
    only a bounded number of them meets each neighbour.
    """
    checkpoint_root(spark)
    place = [group, "latitude", "longitude"]
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = points.groupBy(*place).agg(F.count(F.lit(1)).alias("rows")).select(
        *place, "rows",
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    ).checkpoint()
    found = places.where("rows > 1").select(*place, F.lit(0.0).alias("nearest_km"))
    pending = places.where("rows = 1")
    for edge in CELL_EDGES_KM:
        searched = _search(pending, places, group, edge).checkpoint()
        # A little less than the edge, for rounding at the border of a cube.
        near = F.coalesce(F.col("nearest_km") < 0.999 * edge, F.lit(edge == CELL_EDGES_KM[-1]))
        found = found.unionByName(searched.where(near).select(*place, "nearest_km"))
        pending = searched.where(~near).drop("nearest_km")
        if pending.isEmpty():
            break
    return points.join(found, place)


def _search(pending: DataFrame, places: DataFrame, group: str, edge: float) -> DataFrame:
    """``pending`` with the distance to the nearest place in the same or an adjacent cube (null if none)."""
    place = [group, "latitude", "longitude"]
    cube = {f"{axis}_cube": F.floor(F.col(axis) / edge) for axis in "xyz"}
    looking = pending.select(*place, *[c.alias(n) for n, c in cube.items()])
    for n in cube:
        looking = looking.withColumn(n, F.explode(F.sequence(F.col(n) - 1, F.col(n) + 1)))
    others = places.select(group, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                           *[c.alias(n) for n, c in cube.items()])
    pairs = looking.join(others, [group, *cube]).where("latitude != lat OR longitude != lon")
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    nearest = pairs.groupBy(*place).agg(F.min(km).alias("nearest_km"))
    return pending.join(nearest, place, "left")
