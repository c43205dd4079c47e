"""Edge cases of the smaller building blocks: CSV reads, text coercion, staging
partitions, the history gate, the choice of the newest feed document, table
reads and views, and the removal of scratch folders."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pedalflow.operators.board import select_stations
from pedalflow.operators.quality import DataQualityError, check_history
from pedalflow.operators.trips import coerce_trips, with_staging_partition, with_trip_date
from pedalflow.schemas import INFO_DOCUMENT_SCHEMA
from pedalflow.session import path_exists, remove_scratch, scratch_path
from pedalflow.sinks.tables import register_view
from pedalflow.sources.feeds import newest_document
from pedalflow.sources.tables import read_csv, read_table

HIST_DDL = "station_id string, num_bikes_available int, num_docks_available int"


def test_read_csv_keeps_text_unless_inferring(spark, scratch):
    folder = os.path.join(scratch, "csv_read")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('station_id,name,bikes\n031000,"Elm St, North",4\n31001,Oak,\n')
    plain = read_csv(spark, folder)
    assert [f.dataType.typeName() for f in plain.schema.fields] == ["string"] * 3
    rows = sorted(tuple(r) for r in plain.collect())
    assert rows == [("031000", "Elm St, North", "4"), ("31001", "Oak", None)]
    inferred = read_csv(spark, folder, infer=True)
    assert inferred.schema["bikes"].dataType.typeName() == "integer"


def test_coerce_trips_types_text_and_skips_absent_columns(spark):
    df = spark.createDataFrame(
        [("R1", "2024-01-05 08:00:00.5", "yesterday", "31000", "", "38.9", "x"),
         ("R2", None, "2024-01-05 08:10:00", None, "31001", "junk", "y")],
        "ride_id string, started_at string, ended_at string, start_station_id string, "
        "end_station_id string, start_lat string, note string")
    got = {r["ride_id"]: r for r in coerce_trips(df).collect()}
    assert got["R1"]["started_at"] == dt.datetime(2024, 1, 5, 8, 0, 0, 500000)
    assert got["R1"]["ended_at"] is None
    assert got["R1"]["start_station_id"] == "31000" and got["R1"]["end_station_id"] is None
    assert got["R1"]["start_lat"] == 38.9 and got["R2"]["start_lat"] is None
    assert got["R2"]["ended_at"] == dt.datetime(2024, 1, 5, 8, 10)
    assert got["R1"]["note"] == "x"
    assert coerce_trips(df).schema["started_at"].dataType.typeName() == "timestamp_ntz"


def test_staging_partition_falls_back_to_the_run_month(spark):
    df = spark.createDataFrame([("a", dt.datetime(2023, 7, 31, 23, 59)), ("b", None)],
                               "ride_id string, started_at timestamp_ntz")
    got = {r["ride_id"]: (r["year"], r["month"]) for r in with_staging_partition(df, dt.date(2023, 8, 1)).collect()}
    assert got == {"a": ("2023", "07"), "b": ("2023", "08")}
    dates = {r["ride_id"]: r["trip_date"] for r in with_trip_date(df).collect()}
    assert dates == {"a": dt.date(2023, 7, 31), "b": None}


def test_history_gate_fails_on_empty_and_negative_counts(spark):
    with pytest.raises(DataQualityError, match="empty"):
        check_history(spark.createDataFrame([], HIST_DDL))
    with pytest.raises(DataQualityError, match="negative"):
        check_history(spark.createDataFrame([("1", 2, -1), ("2", None, 3)], HIST_DDL))
    report = check_history(spark.createDataFrame([("1", 2, 3), ("2", None, None)], HIST_DDL)).first()
    assert report["passed"] is True and report["row_count"] == 2


def _info(updated, names):
    stations = [{"station_id": str(i), "name": n, "capacity": 10} for i, n in enumerate(names)]
    return json.dumps({"data": {"stations": stations}, "last_updated": updated, "ttl": 300, "version": "2.3"})


def test_newest_document_skips_broken_bodies_and_breaks_ties_by_id(spark):
    newest_broken = _info(300, ["late"])[:-5]  # made up for the test: a cut-off body
    docs = spark.createDataFrame(
        [(1, _info(100, ["a"])), (2, _info(200, ["b"])), (3, _info(200, ["c"])), (4, newest_broken)],
        "doc_id long, body string")
    got = newest_document(docs, INFO_DOCUMENT_SCHEMA).collect()
    assert [r["doc_id"] for r in got] == [3]


def test_select_stations_matches_names_exactly(spark):
    board = spark.createDataFrame([("1", "Elm St"), ("2", "elm st"), ("3", "Elm St ")], "station_id string, name string")
    assert [r["station_id"] for r in select_stations(board, ["Elm St"]).collect()] == ["1"]


def test_scratch_folders_are_the_only_ones_removed(spark, scratch):
    path = scratch_path(spark, "probe")
    spark.range(3).write.parquet(path)
    assert path_exists(spark, path)
    remove_scratch(spark, path)
    assert not path_exists(spark, path)
    outside = os.path.join(scratch, "not_scratch")
    os.makedirs(outside, exist_ok=True)
    with pytest.raises(ValueError, match="not a scratch folder"):
        remove_scratch(spark, outside)
    assert os.path.isdir(outside)


def test_tables_are_read_by_path_or_name_and_views_registered(spark, scratch):
    path = os.path.join(scratch, "read_table_probe")
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.mode("overwrite").parquet(path)
    by_path = read_table(spark, path)
    assert sorted(tuple(r) for r in by_path.collect()) == [(1, "a"), (2, "b")]
    view = register_view(by_path.where("k > 1"), "read_table_probe_view")
    assert [tuple(r) for r in spark.sql("SELECT * FROM read_table_probe_view").collect()] == [(2, "b")]
    assert [tuple(r) for r in read_table(spark, "read_table_probe_view").collect()] == [(2, "b")]
    assert view.columns == ["k", "v"]
