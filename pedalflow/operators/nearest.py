"""Nearest station on the globe, for trips that start away from a dock.

Points become places in a cube around the globe, so neither the date line nor the poles
need care.  The cube is cut into cells at several sizes, each four times the last.  The
smallest size at which a station lies in a point's own or an adjoining cell bounds how far
its nearest one can be, and that one then lies in or beside its cell of the next size.
A point is thus compared with stations around it only, however far they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.joins import join_small

EARTH_RADIUS_M = 6_371_000.0

#: Cell edges in earth radii: about 800 m, 3 km, ... and at last the whole globe.
EDGES = [2.0 ** -13 * 4 ** i for i in range(8)]


def distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def _cells(lat: str, lng: str, around: bool) -> Column:
    """For each size the ``size`` and ``cell`` of a point; with ``around`` those of all adjoining cells too."""
    along = F.cos(F.radians(lat))
    axes = [along * F.cos(F.radians(lng)), along * F.sin(F.radians(lng)), F.sin(F.radians(lat))]
    steps = [F.lit(d) for d in ((-1, 0, 1) if around else (0,))]

    def of_size(i: int, edge: float) -> Column:
        x, y, z = (F.floor(a / edge) for a in axes)
        near = reduce(lambda found, axis: F.flatten(F.transform(F.array(*steps), lambda d: F.transform(
            found, lambda c: F.array_append(c, axis + d)))), [y, z], F.transform(F.array(*steps), lambda d: F.array(x + d)))
        return F.transform(near, lambda c: F.struct(F.lit(i).alias("size"), c.alias("cell")))

    return F.flatten(F.array(*[of_size(i, e) for i, e in enumerate(EDGES)]))


def nearest_station(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Each distinct (``lat``, ``lng``) of ``points`` with its nearest ``station_id`` and ``distance_m``.

    ``stations`` holds ``station_id``, ``lat`` and ``lng``; equally near ones are told apart
    by the lesser id.  Rows with a NULL are left out; no stations give no rows.
    """
    points = points.select("lat", "lng").dropna().distinct()
    around = stations.select("station_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng")).dropna().select(
        "*", F.inline(_cells("to_lat", "to_lng", True)))
    own = points.select("*", F.inline(_cells("lat", "lng", False)))
    sizes = join_small(own, around.select("size", "cell").distinct(), ["size", "cell"]).groupBy("lat", "lng").agg(
        F.least(F.min("size") + 1, F.lit(len(EDGES) - 1)).alias("size"))
    candidates = join_small(own.join(sizes, ["lat", "lng", "size"]), around, ["size", "cell"])
    best = F.min(F.struct(distance_m("lat", "lng", "to_lat", "to_lng").alias("distance_m"), "station_id")).alias("best")
    return candidates.groupBy("lat", "lng").agg(best).select("lat", "lng", "best.station_id", "best.distance_m")


def with_nearest_station(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips without a ``start_station_id`` but with a start point, each with the station nearest to it."""
    away = trips.where("start_station_id is null and start_lat is not null and start_lng is not null").drop("start_station_id")
    found = nearest_station(away.select(F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")), stations)
    return away.join(found.withColumnsRenamed({"lat": "start_lat", "lng": "start_lng"}), ["start_lat", "start_lng"]).select(
        *away.columns, "station_id", "distance_m")
