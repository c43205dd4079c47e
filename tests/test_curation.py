"""The clean trips table and its quarantine, on made-up filings."""

from __future__ import annotations

import datetime as dt

from pedalflow.operators import quality
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.sinks.loads import load_curated_trips

DAY = dt.datetime(2024, 1, 5, 8)


def filing(ride: str, month: str, start=DAY, minutes: int | None = 5, station: str | None = "1", name: str | None = "A"):
    end = None if minutes is None else (start or DAY) + dt.timedelta(minutes=minutes)
    return (ride, "classic_bike", start, end, name, station, "B", "2", 1.0, 2.0, 3.0, 4.0, "member", month)


def test_every_ride_is_clean_or_in_quarantine(spark):
    rows = [filing("good", "2024-01"), filing("good", "2024-01"), filing("fixed", "2024-01", station=None), filing("fixed", "2024-02"),
            filing("spoilt", "2024-01"), filing("spoilt", "2024-02", minutes=0), filing("open", "2024-01", minutes=None),
            filing("worst", "2024-01", start=None, station=None), filing("tie", "2024-01", name=None), filing("tie", "2024-01", name="Z"),
            filing("tie", "2024-01", name="a"), filing("back", "2024-01", minutes=-3, station=None)]
    trips = spark.createDataFrame(rows, ", ".join(
        f"{c} {'timestamp_ntz' if c.endswith('_at') else 'double' if c.endswith(('lat', 'lng')) else 'string'}" for c in TRIP_COLUMNS) + ", archive_month string")
    clean = load_curated_trips(trips.unionByName(trips), "test_clean", "test_quarantine")
    assert {r.ride_id: r.start_station_name for r in clean.collect()} == {"good": "A", "fixed": "A", "open": "A", "tie": "a"}
    assert clean.columns == TRIP_COLUMNS and clean.count() == 4
    assert {r.ride_id: r.broken_rules for r in spark.table("test_quarantine").collect()} == {
        "spoilt": [quality.BAD_DURATION], "worst": [quality.NULL_STARTED_AT, quality.NULL_START_STATION],
        "back": [quality.NULL_START_STATION, quality.BAD_DURATION]}
