"""ZIP archives and archive lines to typed trip records."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from pedalflow.plans.loads import ingest_trip_csv
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.sources.archives import archive_records, read_months, read_zip_lines

HEADER_TITLE = ("Ride Id,Rideable Type,Started At,Ended At,Start Station Name,Start Station Id,"
                "End Station Name,End Station Id,Start Lat,Start Lng,End Lat,End Lng,Member Casual")
HEADER_SNAKE = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
                "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual")


def _zip(path: str, members: dict[str, str]) -> None:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


@pytest.fixture
def landing(scratch, request):
    root = os.path.join(scratch, "landing", request.node.name)
    os.makedirs(root, exist_ok=True)
    return root


def test_two_csv_members_macosx_and_quoted_comma(spark, landing):
    path = os.path.join(landing, "raw/year=2023/month=07/202307-tripdata.zip")
    _zip(path, {
        "a.csv": HEADER_TITLE + "\n"
                 'R1,classic_bike,2023-07-01 10:00:00,2023-07-01 10:05:00.5,"Elm St, North",31000,'
                 "Oak,31001,38.9,-77.0,38.91,-77.01,member\n\n",
        "sub/b.csv": HEADER_SNAKE + "\n"
                     "R2,electric_bike,2023-07-02 11:00:00,junk,,,Oak,31001,,,38.91,-77.01,casual\n",
        "__MACOSX/._a.csv": "\x00\x01binary junk",
        "notes.txt": "not a csv",
    })
    lines = read_zip_lines(spark, landing)
    recs = {r["ride_id"]: r for r in archive_records(lines).collect()}
    assert set(recs) == {"R1", "R2"}
    assert recs["R1"]["start_station_name"] == "Elm St, North"
    assert recs["R1"]["ended_at"] == dt.datetime(2023, 7, 1, 10, 5, 0, 500000)
    assert recs["R1"]["year"] == "2023" and recs["R1"]["month"] == "07"
    assert recs["R2"]["ended_at"] is None
    assert recs["R2"]["start_station_id"] is None and recs["R2"]["start_lat"] is None


def test_archive_without_csv_fails_naming_it(spark, landing):
    path = os.path.join(landing, "raw/year=2023/month=08/202308-tripdata.zip")
    _zip(path, {"readme.txt": "nothing here\n"})
    with pytest.raises(ValueError, match="202308-tripdata.zip"):
        archive_records(read_zip_lines(spark, landing)).collect()


def test_header_collision_fails(spark):
    lines = spark.createDataFrame([
        ("raw/year=2023/month=07/x.zip", "x.csv", 1, "Ride Id,ride_id"),
        ("raw/year=2023/month=07/x.zip", "x.csv", 2, "a,b"),
    ], "archive string, member string, line_no long, line string")
    with pytest.raises(ValueError, match="collide"):
        archive_records(lines).collect()


def test_null_start_falls_back_to_archive_month_and_ids_stay_text(spark):
    lines = spark.createDataFrame([
        ("raw/year=2023/month=10/202310-tripdata.zip", "m.csv", 1, HEADER_SNAKE),
        ("raw/year=2023/month=10/202310-tripdata.zip", "m.csv", 2,
         "R9,classic_bike,yesterday,,S,31000,E,,1.5,2.5,,,member"),
        ("raw/year=2023/month=10/202310-tripdata.zip", "m.csv", 3, ""),
    ], "archive string, member string, line_no long, line string")
    rows = archive_records(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["started_at"] is None and r["year"] == "2023" and r["month"] == "10"
    assert r["start_station_id"] == "31000" and r["start_lat"] == 1.5 and r["end_lat"] is None


def test_month_range_skips_missing_months(spark):
    lines = spark.createDataFrame([
        (f"raw/year=2023/month={m}/2023{m}-tripdata.zip", "m.csv", n, line)
        for m in ["07", "08", "10"]
        for n, line in [(1, HEADER_SNAKE), (2, f"R{m},classic_bike,2023-{m}-01 00:00:00,,,,,,,,,,member")]
    ], "archive string, member string, line_no long, line string")
    got = sorted(r["ride_id"] for r in archive_records(lines, "2023-08", "2023-09").collect())
    assert got == ["R08"]


def test_read_months_prunes_folders_and_skips_missing(spark, landing):
    for ym in ["202307", "202308", "202310"]:
        y, m = ym[:4], ym[4:]
        _zip(os.path.join(landing, f"year={y}/month={m}/{ym}-tripdata.zip"), {
            f"{ym}.csv": HEADER_SNAKE + "\n"
                         f"R{ym},classic_bike,{y}-{m}-01 00:00:00,,,,,,,,,,member\n",
        })
    lines = read_months(spark, landing, "2023-08", "2023-09")
    got = sorted(r["ride_id"] for r in archive_records(lines).collect())
    assert got == ["R202308"]
    everything = sorted(r["ride_id"] for r in archive_records(read_months(spark, landing)).collect())
    assert everything == ["R202307", "R202308", "R202310"]


def test_archives_are_opened_once(spark, landing):
    path = os.path.join(landing, "year=2022/month=01/202201-tripdata.zip")
    _zip(path, {"m.csv": HEADER_SNAKE + "\n" + "r1" + "," * 12 + "\n"})
    lines = read_zip_lines(spark, path)
    os.unlink(path)  # so that a second look would fail
    assert [r.ride_id for r in archive_records(lines).collect()] == ["r1"]


def test_csv_exports_are_typed_and_staged(spark, scratch, landing):
    """Made-up rows: a quoted name, an unreadable time, an empty id and a bad coordinate."""
    path, staging = os.path.join(landing, "export.csv"), os.path.join(scratch, "staged-csv")
    header = ",".join(c.replace("_", " ").title() for c in TRIP_COLUMNS)
    with open(path, "w") as out:
        out.write(f'{header}\nr1,classic_bike,2024-02-29 08:00:00.5,2024-02-29 08:10:00,"Pier ""A"", North",0042,,,40.5,x,,,member\n'
                  'r2,,soon,,,,,,,,,,\n')
    found = {r.ride_id: r for r in ingest_trip_csv(spark, path, staging, dt.date(2024, 6, 1)).collect()}
    first = found["r1"]
    assert (first.started_at, first.start_station_name, first.start_station_id, first.end_station_id, first.start_lat, first.start_lng) == (
        dt.datetime(2024, 2, 29, 8, 0, 0, 500000), 'Pier "A", North', "0042", None, 40.5, None)
    assert [(found[r].year, found[r].month, found[r].started_at is None) for r in ("r1", "r2")] == [("2024", "02", False), ("2024", "06", True)]
