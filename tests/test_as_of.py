"""The last report before a trip, and how long a station stood empty, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

import pytest

from pedalflow.operators import as_of

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 30, 20, tzinfo=UTC)
REPORTS = "msg_id long, broker_time timestamp, station_id string, num_bikes_available int, num_docks_available int"
TRIPS = "ride_id string, start_station_id string, started_at timestamp_ntz"


def report_rows(seed: int, n: int) -> list[tuple]:
    """One hot station over days, others with long gaps; equal times, NULLs and counts of 0 and -1 included."""
    rng = random.Random(seed)
    station = lambda: rng.choice(["hot"] * 6 + ["a", "b", None])
    return [(i, START + dt.timedelta(minutes=rng.randint(0, 5000), microseconds=rng.choice([0, 1])), station(),
             rng.choice([0, 0, 3, None]), rng.choice([0, 4, -1, None])) for i in range(n)]


def plain_last_reports(trips, reports, offset_h: int) -> list[tuple]:
    found = []
    for ride, station, started in trips:
        at = started and started.replace(tzinfo=UTC) - dt.timedelta(hours=offset_h)
        before = [r for r in reports if at and station and r[2] == station and r[1] <= at]
        _, seen, _, bikes, docks = max(before, key=lambda r: (r[1], r[0]), default=(None,) * 5)
        found.append((ride, station, started, seen and seen.replace(tzinfo=None), bikes, docks))
    return sorted(found, key=repr)


@pytest.mark.parametrize("zone, offset_h", [("UTC", 0), ("Asia/Tokyo", 9)])
def test_last_report_matches_brute_force(spark, zone, offset_h):
    reports, rng = report_rows(1, 700), random.Random(2)
    moments = [r[1].replace(tzinfo=None) for r in reports] + [dt.datetime(2024, 3, 1), dt.datetime(2030, 1, 1), None]
    trips = [(f"r{i % 450}", rng.choice(["hot", "hot", "a", "b", "none", None]), rng.choice(moments)) for i in range(500)]
    found = as_of.with_last_report(spark.createDataFrame(trips, TRIPS), spark.createDataFrame(reports, REPORTS), zone)
    got = sorted((tuple(r[:3]) + (r.reported_at and r.reported_at.astimezone(UTC).replace(tzinfo=None), r.bikes, r.docks) for r in found.collect()), key=repr)
    assert got == plain_last_reports(trips, reports, offset_h)


def test_a_hot_station_spreads_over_tasks(spark):
    reports = spark.createDataFrame([(i, START + dt.timedelta(minutes=i), "hot", 1, 1) for i in range(6000)], REPORTS)
    trips = spark.createDataFrame([(str(i), "hot", (START + dt.timedelta(minutes=i)).replace(tzinfo=None)) for i in range(6000)], TRIPS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = as_of.with_last_report(trips, reports).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 6000 and max(sizes) < 3000


def test_downtime_matches_brute_force(spark):
    reports, want = report_rows(3, 900), {}
    for station in ("hot", "a", "b"):
        own = sorted((r for r in reports if r[2] == station), key=lambda r: (r[1], r[0]))
        spans = [((b[1] - a[1]).total_seconds() / 60, a) for a, b in zip(own, own[1:])]
        want[station] = [sum(m for m, _ in spans), sum(m for m, a in spans if a[3] == 0), sum(m for m, a in spans if a[4] == 0)]
    found = {r.station_id: [r.observed_min, r.empty_min, r.full_min] for r in as_of.downtime(spark.createDataFrame(reports, REPORTS)).collect()}
    assert found.keys() == want.keys() and all(found[s] == pytest.approx(want[s]) for s in want)


def test_no_rows(spark):
    reports, trips = spark.createDataFrame([], REPORTS), spark.createDataFrame([("r", "a", None)], TRIPS)
    assert as_of.downtime(reports).count() == 0
    assert as_of.with_last_report(trips, reports).count() == 1


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "Europe/Berlin"])
def test_lost_trips_match_brute_force(spark, zone):
    """Berlin's clocks change within these days, and Kolkata's hours begin between those of UTC."""
    local, rng = ZoneInfo(zone), random.Random(7)
    reports = report_rows(4, 120) + [(500, START + dt.timedelta(minutes=9000), "a", 0, 1)]  # a long silence
    trips = [(str(i), rng.choice(["hot", "hot", "a", "b", None]), rng.choice([r[1] for r in reports]) + dt.timedelta(minutes=rng.choice([0, 0, 31])))
             for i in range(400)]
    want = {(s, h): [0, 0, 0] for s in ("hot", "a", "b") for h in range(24)}
    for station in ("hot", "a", "b"):
        own = sorted((r for r in reports if r[2] == station), key=lambda r: (r[1], r[0]))
        for a, b in zip(own, own[1:]):
            if a[3] is None:
                continue
            at = a[1]
            while at < b[1]:
                stop = min(b[1], at.replace(minute=at.minute // 30 * 30, second=0, microsecond=0) + dt.timedelta(minutes=30))
                want[station, at.astimezone(local).hour][a[3] == 0] += (stop - at).total_seconds() / 60
                at = stop
            for _, where, started in trips:
                want[station, started.astimezone(local).hour][2] += where == station and a[3] > 0 and a[1] <= started < b[1]
    rows = [(i, s, t.astimezone(local).replace(tzinfo=None)) for i, s, t in trips]
    found = as_of.lost_trips(spark.createDataFrame(rows, TRIPS), spark.createDataFrame(reports, REPORTS), zone).collect()
    assert {(r.station_id, r.hour): [r.stocked_min, r.empty_min, r.trips] for r in found} == {k: pytest.approx(v) for k, v in want.items()}
    for r in found:
        rate = r.trips / r.stocked_min if r.stocked_min else None
        assert r.lost_trips == (0 if not r.empty_min else rate and pytest.approx(rate * r.empty_min))
