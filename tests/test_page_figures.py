"""Figures for whole dashboard pages: one scan for all charts, and ranges of dates from stored daily figures."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pedalflow.operators import trip_stats
from pedalflow.plans import trips as jobs
from tests.conftest import data_root
from tests.test_plans import plan_text

RANGES = [(dt.date(2023, 11, 1), dt.date(2024, 4, 30)), (dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2024, 1, 31), dt.date(2024, 2, 1)),
          (dt.date(2020, 1, 1), dt.date(2020, 2, 1)), (dt.date(2024, 2, 1), dt.date(2024, 1, 1))]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_ranges_match_the_trips_themselves(spark, folder):
    found = {(r.first_date, r.last_date): r for r in jobs.trip_kpis_by_range(spark, folder, RANGES).collect()}
    assert found.keys() == set(RANGES)
    rows = spark.read.parquet(f"{folder}/trip_rows.parquet").select("started_at", "ended_at", "start_station_name", "ride_id").collect()
    for (first, last), got in found.items():
        kept = [r for r in rows if r.started_at and first <= r.started_at.date() <= last]
        minutes = [(r.ended_at - r.started_at).total_seconds() / 60 for r in kept if r.ended_at]
        assert got.total_trips == len(kept)
        assert got.avg_duration_min == (pytest.approx(sum(minutes) / len(minutes)) if minutes else None)
        assert got.stations == pytest.approx(len({r.start_station_name for r in kept} - {None}), rel=0.05)
        assert got.unique_rides == pytest.approx(len({r.ride_id for r in kept}), rel=0.05)


def test_ranges_read_only_the_stored_figures(spark, folder):
    plan = plan_text(jobs.trip_kpis_by_range(spark, folder, RANGES[:1]))
    assert "gold_daily_figures" in plan and "trip_rows" not in plan


def test_all_charts_come_from_one_scan(spark, folder):
    page = jobs.dashboard_breakdowns(spark, folder)
    assert plan_text(page, "simple").count("FileScan") == 1
    single = {"hour": trip_stats.trips_by_hour, "bike_type": trip_stats.bike_type_split, "rider_type": trip_stats.rider_type_split}
    rows = page.collect()
    for name, operator in single.items():
        want = {str(r[0]): r[1] for r in operator(jobs.filter_trips(spark, folder)).collect()}
        assert {r.value: r.trips for r in rows if r.breakdown == name} == want


def test_no_trips_give_no_charts(spark, folder):
    assert jobs.dashboard_breakdowns(spark, folder, rider_types=["nobody"]).count() == 0
