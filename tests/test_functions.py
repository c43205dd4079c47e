"""Column expressions: durations, calendar fields, utilization, colours, names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalflow.functions import (
    capacity_color,
    clean_column_name,
    clean_column_names,
    duration_min,
    parse_trip_time,
    utilization_pct,
    whole_second_minutes,
    whole_seconds_between,
)
from pedalflow.functions.stations import GREEN, RED
from pedalflow.operators.trips import with_demand_features


def test_clean_column_names_replaces_each_character():
    assert clean_column_name("Start Date") == "start_date"
    assert clean_column_name("Bike (no)") == "bike__no_"
    assert clean_column_name("a,b;c{d}e=f\tg\nh") == "a_b_c_d_e_f_g_h"


def test_clean_column_names_rejects_collisions():
    with pytest.raises(ValueError):
        clean_column_names(["Ride Id", "ride_id"])


def test_three_duration_forms(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 1, 0, 100000))],
        "s timestamp_ntz, e timestamp_ntz")
    row = df.select(
        (duration_min("s", "e") * 60).alias("exact"),
        (whole_second_minutes("s", "e") * 60).alias("epoch"),
        whole_seconds_between("s", "e").alias("completed"),
    ).first()
    assert row["exact"] == pytest.approx(59.2)
    assert row["epoch"] == pytest.approx(60.0)
    assert row["completed"] == 59


def test_negative_durations_are_kept(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 1, 0, 0))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert df.select(duration_min("s", "e")).first()[0] == pytest.approx(-1.0)


def test_utilization_cases(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (None, 3), (-1, 5)], "b int, d int")
    got = [r[0] for r in df.select(utilization_pct("b", "d")).collect()]
    assert got == pytest.approx([25.0, 0.0, 0.0, -25.0])


def test_capacity_colours(spark):
    df = spark.createDataFrame([(10,), (11,), (21,), (None,)], "capacity int")
    got = [r[0] for r in df.select(capacity_color()).collect()]
    assert got == [GREEN, RED, RED, GREEN]


def test_rush_hour_flags(spark):
    df = spark.createDataFrame([(h, "Monday") for h in [6, 7, 9, 10, 15, 16, 18, 19]], "hour int, weekday string")
    got = [r["rush_hour"] for r in with_demand_features(df).collect()]
    assert got == [0, 1, 1, 0, 0, 1, 1, 0]


def test_parse_trip_time(spark):
    df = spark.createDataFrame([("2024-01-05 10:11:12",), ("2024-01-05 10:11:12.345",), ("junk",),
                                ("2024-02-30 10:00:00",), ("N/A",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_trip_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5, 10, 11, 12, 345000),
                   None, None, None, None]
