"""Loading more into tables that exist, odd inputs of the feeds and archives, and station reports."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pedalflow.operators import history, trip_stats
from pedalflow.plans import demand, streams
from pedalflow.plans import loads as plans
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.sinks import loads
from pedalflow.sinks.tables import replace_table
from pedalflow.sources.archives import archive_records
from pedalflow.sources.feeds import status_stations
from pedalflow.streaming.history import station_messages

TRIPS = ("ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_name string, "
         "start_station_id string, end_station_name string, end_station_id string, start_lat double, start_lng double, "
         "end_lat double, end_lng double, member_casual string, archive_month string")


def trip(ride, start, month, station="1", minutes=5, kind="classic_bike"):
    end = start + timedelta(minutes=minutes) if start else None
    return (ride, kind, start, end, "A", station, "B", "2", 1.0, 1.0, 1.0, 1.0, "member", month)


def test_a_later_load_keeps_what_is_stored(spark):
    months = [(f"2024-0{m}", datetime(2024, m, 3, 8)) for m in (1, 2, 3, 4)]
    rows = [trip(f"{month}-{i}", day + timedelta(minutes=i), month) for month, day in months for i in range(3)]
    rows.append(trip("no-time", None, "2024-01"))
    df = spark.createDataFrame(rows, TRIPS)
    for by_date in (False, True):
        name = f"reloaded_{by_date}".lower()
        loads.load_trips(df.where("archive_month < '2024-04'"), name, by_date=by_date)
        loads.load_trips(df.where("archive_month in ('2024-02', '2024-04')"), name, by_date=by_date)
        assert sorted(r.ride_id for r in spark.table(name).collect()) == sorted(r[0] for r in rows)
        assert ("trip_date" in spark.table(name).columns) == by_date


def test_merging_new_months_reads_the_filings_twice(spark, monkeypatch):
    months = [(f"2024-0{m}", datetime(2024, m, 3, 8)) for m in (2, 3, 4, 5)]
    rows = [trip(f"{month}-{i}", day + timedelta(minutes=i), month, station=str(i) if i else None) for month, day in months for i in range(3)]
    rows.append(trip("filed again", months[1][1] + timedelta(minutes=1), "2024-04", station="1"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(plans, "trip_rows", lambda *_: spark.createDataFrame(rows, TRIPS).mapInArrow(counted, TRIPS))
    got = sorted(r.ride_id for r in plans.merge_new_months(spark, "", name="merged_by_date").collect())
    # Once for the months that are stored as they are, once for those that are merged.
    assert read.value == 2 * len(rows)
    assert got == sorted(r[0] for r in rows if r[0] != "2024-03-1")


def test_a_later_status_file_keeps_what_is_stored(spark):
    ddl = "archive_file string, station_id string, last_updated string, num_bikes_available string, num_docks_available string, is_renting string"
    df = spark.createDataFrame([(f"f{d}", s, f"2024-02-0{d} 10:00:00", "1", "2", "1") for d in (1, 2, 3) for s in "ab"], ddl)
    loads.load_station_status(df.where("archive_file < 'f3'"), "status_reloaded")
    loads.load_station_status(df.where("archive_file > 'f1'"), "status_reloaded")
    assert spark.table("status_reloaded").count() == 6


def test_replacing_a_table_changes_columns_and_place(spark):
    replace_table(spark.range(3), "replaced")
    assert replace_table(spark.range(2).withColumn("more", F.lit(1)), "replaced").columns == ["id", "more"]
    elsewhere = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert replace_table(spark.range(5).withColumn("more", F.lit(1)), "replaced", root=elsewhere).count() == 5


def test_headers_with_an_unnamed_column_and_with_many(spark):
    values = ["r1", "classic_bike", "2023-07-01 10:00:00", "2023-07-01 10:05:00", "A", "1", "B", "2", "1.5", "2.5", "3.5", "4.5", "member"]
    for extra in (1, 27):
        header = "," * extra + ",".join(TRIP_COLUMNS)
        rows = [("raw/year=2023/month=07/x.zip", f"m{extra}.csv", n + 1, line)
                for n, line in enumerate([header, "," * extra + ",".join(values)])]
        got = archive_records(spark.createDataFrame(rows, "archive string, member string, line_no long, line string")).first()
        assert [got[c] for c in ("ride_id", "start_station_id", "end_lng", "member_casual")] == ["r1", "1", 4.5, "member"]


def test_one_odd_value_costs_only_its_field(spark):
    # Made-up document: one count is written as a fraction, one field is unknown, one is null.
    body = ('{"data": {"stations": [{"station_id": "1", "num_bikes_available": "x", "num_docks_available": 3, "colour": "red"},'
            '{"station_id": "2", "num_bikes_available": 4, "num_docks_available": null}]}, "last_updated": 5}')
    docs = spark.createDataFrame([(1, body)], "doc_id long, body string")
    got = {r.station_id: (r.num_bikes_available, r.num_docks_available) for r in status_stations(docs).collect()}
    assert got == {"1": (None, 3), "2": (4, None)}
    values = sorted(r.value for r in station_messages(docs, F.lit("now")).collect())
    assert '"colour":"red"' in values[0].replace(": ", ":") and '"event_time":"now"' in values[0]
    assert '"num_docks_available":null' in values[1].replace(": ", ":")


def test_streams_read_a_folder_like_a_file(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "status_messages.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(source)
    rows.repartition(3).write.parquet(f"{folder}/status_messages.parquet")
    assert streams.stream_station_history(spark, folder).count() == streams.stream_station_history(
        spark, os.path.dirname(source)).count() > 0


def test_predictions_follow_the_trips(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "trip_rows.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    total = lambda: sum(r[-1] for r in demand.predict_hourly_demand(spark, folder).collect())
    rows = spark.read.parquet(source)
    rows.write.parquet(f"{folder}/trip_rows.parquet")
    before = total()
    rows.write.mode("append").parquet(f"{folder}/trip_rows.parquet")
    assert total() > 1.5 * before


def test_duration_percentiles(spark):
    rows = [trip(str(i), datetime(2024, 1, 1), "2024-01", minutes=i, kind=None if i % 2 else "e") for i in range(200)]
    got = {r.rideable_type: r for r in trip_stats.duration_percentiles(spark.createDataFrame(rows, TRIPS)).collect()}
    assert got["e"].trips == 100 and got["e"].p25 in (48, 50) and got["e"].p99 in (196, 198) and got[None].p50 in (99, 101)


def test_staleness_and_rebalancing(spark):
    at = lambda h, s=0: datetime(2024, 3, 1, h, 0, s)
    epoch = lambda t: int((t - datetime(1970, 1, 1)).total_seconds())
    rows = [(at(8, 10), "1", 2, 8, epoch(at(8))), (at(8, 30), "1", 4, 6, epoch(at(8))), (at(9), "2", 9, None, None), (at(9), None, 1, 1, 1)]
    messages = spark.createDataFrame(rows, "broker_time timestamp, station_id string, num_bikes_available long, num_docks_available long, last_reported long")
    got = {r.station_id: tuple(r)[1:] for r in history.status_staleness(messages).collect()}
    assert got == {"1": (2, 20.0, 30.0, at(8), 3600.0), "2": (1, None, None, None, None)}
    trips = spark.createDataFrame([trip(str(i), at(8), "2024-03") for i in range(3)], TRIPS)
    need = {(r.station_id, r.hour): tuple(r)[2:] for r in history.rebalancing_need(messages, trips).collect()}
    assert need == {("1", 8): (3.0, 7.0, 3, 0, "empty"), ("2", 8): (None, None, 0, 3, None), ("2", 9): (9.0, None, 0, 0, None)}
