"""The nearest station against all pairs, on made-up points all over the globe."""

from __future__ import annotations

import math
import random

from pedalflow.operators import nearest


def metres(a, b) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = ([math.radians(x) for x in p] for p in (a, b))
    across = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, across)))


def test_nearest_station_matches_all_pairs(spark):
    rng = random.Random(3)
    near = lambda lat, lng, spread: (lat + rng.uniform(-spread, spread), lng + rng.uniform(-spread, spread))
    stations = [near(38.9, -77.0, 0.1) for _ in range(150)] + [(10.0, 179.99), (10.0, -179.9), (89.9, 20.0), (38.9, -77.0), (38.9, -77.0)]
    named = [(f"s{i:03}", *p) for i, p in enumerate(stations)] + [("no place", None, 1.0), (None, 1.0, 1.0)]
    points = [near(38.9, -77.0, spread) for spread in (0.05, 0.2, 3, 60) for _ in range(100)]
    points += [(10.0, -179.999), (9.0, 180.0), (89.9, -160.0), (-90.0, 0.0), (0.0, 0.0), (38.9, -77.0), (None, 1.0)]
    trips = [(i, None, *p) for i, p in enumerate(points)] + [(900, None, 0.0, 0.0), (901, "docked", 0.0, 0.0)]
    found = nearest.with_nearest_station(spark.createDataFrame(trips, "ride_id long, start_station_id string, start_lat double, start_lng double"),
                                         spark.createDataFrame(named, "station_id string, lat double, lng double"))
    got = {r.ride_id: (r.station_id, r.distance_m) for r in found.collect()}
    assert sorted(got) == [*range(len(points) - 1), 900]
    for i, _, *p in trips:
        if i in got:
            distance, station = min((metres(p, q), name) for name, *q in named[:-2])
            assert math.isclose(got[i][1], distance, rel_tol=1e-6, abs_tol=1e-3) and (got[i][0] == station or i not in (401, 405, 900))


def test_no_stations(spark):
    trips = spark.createDataFrame([("r", None, 1.0, 1.0)], "ride_id string, start_station_id string, start_lat double, start_lng double")
    assert nearest.with_nearest_station(trips, spark.createDataFrame([], "station_id string, lat double, lng double")).count() == 0
