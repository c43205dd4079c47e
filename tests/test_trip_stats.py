"""Trip aggregations: histograms, top-k, joins to the date dimension, filters, sketches."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import quality, trip_stats, warehouse
from pedalflow.operators.trips import filter_trips

DDL = ("ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
       "start_station_name string, start_station_id string, end_station_name string, end_station_id string, "
       "start_lat double, start_lng double, end_lat double, end_lng double, member_casual string")


def t(ride, start, minutes, sname="A", ename="B", kind="classic_bike", member="member", sid="1"):
    end = None if start is None or minutes is None else start + dt.timedelta(minutes=minutes)
    return (ride, kind, start, end, sname, sid, ename, "2", 1.0, 2.0, 3.0, 4.0, member)


D0 = dt.datetime(2024, 1, 1, 8, 0)


def test_histogram_last_bin_and_single_bin(spark):
    df = spark.createDataFrame([t("a", D0, 0), t("b", D0, 5), t("c", D0, 10), t("d", None, None)], DDL)
    got = {r["bin"]: r["trips"] for r in trip_stats.duration_histogram(df, bins=2).collect()}
    assert got == {1: 1, 2: 2}
    same = spark.createDataFrame([t("a", D0, 3), t("b", D0, 3)], DDL)
    rows = trip_stats.duration_histogram(same, bins=50).collect()
    assert [(r["bin"], r["trips"]) for r in rows] == [(1, 2)]


def test_histogram_totals_equal_trips_with_duration(spark):
    rng = random.Random(5)
    rows = [t(str(i), D0, rng.uniform(-5, 300)) for i in range(300)]
    df = spark.createDataFrame(rows, DDL)
    got = trip_stats.duration_histogram(df).collect()
    assert sum(r["trips"] for r in got) == 300
    assert all(1 <= r["bin"] <= 50 for r in got)


def test_popularity_keeps_null_and_top_drops_it(spark):
    df = spark.createDataFrame([t("a", D0, 1, sname=None), t("b", D0, 1, sname=None), t("c", D0, 1, sname="X")], DDL)
    pop = {r["start_station_name"]: r["trips_started"] for r in trip_stats.station_popularity(df).collect()}
    assert pop == {None: 2, "X": 1}
    assert [tuple(r) for r in trip_stats.top_start_stations(df).collect()] == [("X", 1)]


def test_top_ties_broken_by_name(spark):
    df = spark.createDataFrame([t("a", D0, 1, sname="B"), t("b", D0, 1, sname="A"), t("c", D0, 1, sname="C"),
                                t("d", D0, 1, sname="C")], DDL)
    assert [r["station"] for r in trip_stats.top_start_stations(df, 2).collect()] == ["C", "A"]


def test_hourly_gold_joins_on_date_alone(spark):
    df = spark.createDataFrame([t("a", D0, 1), t("b", D0, 2), t("c", D0 + dt.timedelta(hours=1), 1)], DDL)
    fact = warehouse.fact_trips(df)
    joined = {r["hour"]: r["total_trips"] for r in warehouse.agg_hourly_usage(fact, warehouse.dim_date(df)).collect()}
    assert joined == {8: 3, 9: 3}
    plain = warehouse.join_date(fact, warehouse.dim_date(df)).groupBy("hour").count().collect()
    assert {r["hour"]: r["count"] for r in plain} == joined
    by_hour = {r["hour"]: r["trips"] for r in trip_stats.trips_by_hour(df).collect()}
    assert by_hour == {8: 2, 9: 1}


def test_route_network_folds_both_directions(spark):
    df = spark.createDataFrame([t("a", D0, 1, "X", "Y"), t("b", D0, 1, "Y", "X"), t("c", D0, 1, "X", "X")], DDL)
    got = sorted(tuple(r) for r in trip_stats.route_network(df).collect())
    assert got == [("X", "X", 1), ("X", "Y", 2)]


def test_filter_lists_nulls_and_empty(spark):
    df = spark.createDataFrame([t("a", D0, 1, member=None), t("b", D0, 1), t("c", D0 + dt.timedelta(days=40), 1)], DDL)
    assert filter_trips(df, [], ["classic_bike"]).count() == 0
    assert {r["ride_id"] for r in filter_trips(df, ["member", None], ["classic_bike"]).collect()} == {"a", "b", "c"}
    got = filter_trips(df, ["member"], ["classic_bike"], (dt.date(2024, 1, 1), dt.date(2024, 1, 31)), [])
    assert {r["ride_id"] for r in got.collect()} == {"b"}
    assert filter_trips(df, ["member"], ["classic_bike"], (None, dt.date(2024, 1, 1))).count() == 2
    assert filter_trips(df, ["member"], ["classic_bike"], stations=["Z"]).count() == 0


def test_dim_station_keeps_greatest_tuple(spark):
    df = spark.createDataFrame([
        ("a", "x", D0, D0, "Alpha", "1", "alpha ", "1", 1.0, 1.0, 2.0, 2.0, "member"),
        ("b", "x", D0, D0, None, "1", "Beta", "2", None, None, 5.0, 5.0, "member"),
        ("c", "x", D0, D0, "Alpha", "1", None, None, 3.0, None, None, None, "member"),
    ], DDL)
    got = {r["station_id"]: (r["station_name"], r["lat"], r["lng"]) for r in warehouse.dim_station(df).collect()}
    assert got == {"1": ("alpha ", 2.0, 2.0), "2": ("Beta", 5.0, 5.0)}


def test_net_flow_fills_missing_side(spark):
    df = spark.createDataFrame([
        ("a", "x", D0, D0 + dt.timedelta(days=1), "A", "1", "B", "2", 0.0, 0.0, 0.0, 0.0, "m"),
        ("b", "x", D0, None, "A", "1", "B", "2", 0.0, 0.0, 0.0, 0.0, "m"),
    ], DDL)
    got = sorted(tuple(r) for r in trip_stats.station_net_flow(df).collect())
    assert got == [("1", dt.date(2024, 1, 1), 2, 0, -2), ("2", dt.date(2024, 1, 2), 0, 1, 1)]


def test_approx_top_routes_within_bound(spark):
    rng = random.Random(1)
    names = [f"S{i}" for i in range(60)]
    rows = []
    for i in range(6000):
        if rng.random() < 0.33:  # one hot route holds a third of all rows
            s, e = "HUB", "S1"
        else:
            s, e = rng.choice(names), rng.choice(names)
        rows.append(t(str(i), D0, 1, s, e))
    df = spark.createDataFrame(rows, DDL).repartition(7)
    exact = collections.Counter((r[4], r[6]) for r in rows)
    total = sum(exact.values())
    got = trip_stats.approx_top_routes(df, n=5).collect()
    assert len(got) == 5
    for r in got:
        true = exact[(r["start_station_name"], r["end_station_name"])]
        assert abs(r["trip_count"] - true) <= total / 1000
    nth = sorted(exact.values(), reverse=True)[4]
    must = {k for k, v in exact.items() if v > nth + total / 500}
    assert must <= {(r["start_station_name"], r["end_station_name"]) for r in got}


def test_trip_gate_reports_every_failure(spark):
    df = spark.createDataFrame([t("a", D0, 0), t("b", D0, None, sid=None), t("c", None, None)], DDL)
    row = quality.trips_quality_report(df).first()
    assert row["bad_duration"] == 1 and row["null_started_at"] == 1 and row["null_start_station_id"] == 1
    assert row["message"] == ("DATA QUALITY FAILED: Null started_at values found | Null start_station_id found"
                              " | Invalid trip durations")
    with pytest.raises(quality.DataQualityError, match="Invalid trip durations"):
        quality.check_trips(df)
    ok = spark.createDataFrame([t("a", D0, 1)], DDL)
    assert quality.check_trips(ok).first()["passed"] is True
    empty = spark.createDataFrame([], DDL)
    assert quality.trips_quality_report(empty).first()["message"] == "DATA QUALITY FAILED: Trip table is empty"


def test_kpis_round_and_count_rides(spark):
    df = spark.createDataFrame([t("a", D0, 1), t("a", D0, 2), t("b", D0, None, sname="B")], DDL)
    row = trip_stats.trip_kpis(df).first()
    assert tuple(row) == (3, 1.5, 2, 2)
    approx = trip_stats.approx_trip_kpis(df).first()
    assert approx["total_trips"] == 3 and approx["unique_rides"] == 2


def test_od_matrix_wide_fills_zero(spark):
    df = spark.createDataFrame([t("a", D0, 1, "X", "Y"), t("b", D0, 1, "Y", "X.1")], DDL)
    rows = {r["start_station_name"]: r.asDict() for r in trip_stats.od_matrix_wide(df).collect()}
    assert rows["X"]["Y"] == 1 and rows["X"]["X.1"] == 0 and rows["Y"]["X.1"] == 1


def test_approx_distinct_counts_stay_within_five_percent(spark):
    ids = spark.range(60000)
    df = ids.select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.format_string("r%06d", F.col("id") % 40000))
        .alias("ride_id"),
        F.lit("2024-01-01 08:00:00").cast("timestamp_ntz").alias("started_at"),
        F.lit("2024-01-01 08:10:00").cast("timestamp_ntz").alias("ended_at"),
        F.format_string("station %d", F.col("id") % 3000).alias("start_station_name"),
    )
    exact = trip_stats.trip_kpis(df).first()
    approx = trip_stats.approx_trip_kpis(df).first()
    assert approx["total_trips"] == exact["total_trips"] == 60000
    assert approx["avg_duration_min"] == 10.0
    for c in ("stations", "unique_rides"):
        assert abs(approx[c] / exact[c] - 1) < 0.05, (c, approx[c], exact[c])


def test_durations_do_not_depend_on_the_session_zone(spark):
    # The clocks of New York went forward between these times.
    trips = spark.createDataFrame([("classic_bike", "member", dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10))],
                                  "rideable_type string, member_casual string, started_at timestamp_ntz, ended_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert trip_stats.duration_percentiles(trips).first()["p50"] == 80
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
