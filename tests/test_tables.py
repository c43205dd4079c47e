"""Upserts and loads: MERGE semantics, conflicts, reruns, untouched partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pedalflow.schemas import TRIP_COLUMNS, TRIP_KEY
from pedalflow.sinks import loads
from pedalflow.sinks.tables import MergeConflictError, merge_rows, replace_table, upsert, upsert_table

TRIP_DDL = ("ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "start_station_name string, start_station_id string, end_station_name string, "
            "end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, "
            "member_casual string, archive_month string")


def trip(ride, start, start_id, end_id, kind="classic_bike", month=None, member="member"):
    started = start
    ended = None if start is None else start + dt.timedelta(minutes=10)
    month = month or (start.strftime("%Y-%m") if start else "2024-01")
    return (ride, kind, started, ended, "S", start_id, "E", end_id, 1.0, 2.0, 3.0, 4.0, member, month)


def replay(batches, null_safe):
    """Plain-Python MERGE replay: the meaning of a sequential load."""
    idx = {c: i for i, c in enumerate(TRIP_COLUMNS)}

    def eq(a, b, k):
        if a[idx[k]] is None or b[idx[k]] is None:
            return null_safe and k in loads.NULLABLE_TRIP_KEYS and a[idx[k]] is None and b[idx[k]] is None
        return a[idx[k]] == b[idx[k]]

    table = []
    for i, batch in enumerate(batches):
        rows = [r[:13] for r in batch]
        if i == 0:
            table = list(rows)
            continue
        new_table, matched_src = [], set()
        for t in table:
            hits = [j for j, s in enumerate(rows) if all(eq(t, s, k) for k in TRIP_KEY)]
            assert len(hits) <= 1
            if hits:
                new_table.append(rows[hits[0]])
                matched_src.add(hits[0])
            else:
                new_table.append(t)
        new_table += [s for j, s in enumerate(rows) if j not in matched_src]
        table = new_table
    return sorted(table, key=repr)


def stored(df):
    return sorted((tuple(r[c] for c in TRIP_COLUMNS) for r in df.collect()), key=repr)


def test_merge_updates_every_duplicate_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z")], "k int, v string")
    got = sorted(merge_rows(target, source, ["k"]).collect(), key=repr)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, "x"), (1, "x"), (2, "c"), (None, "n"), (3, "y"), (None, "z")], key=repr)
    safe = sorted(map(tuple, merge_rows(target, source, ["k"], ["k"]).collect()), key=repr)
    assert safe == sorted([(1, "x"), (1, "x"), (2, "c"), (None, "z"), (3, "y")], key=repr)


def test_conflict_fails_and_leaves_table(spark):
    name = "conflict_table"
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    with pytest.raises(MergeConflictError):
        upsert_table(spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string"), name, ["k"])
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, "a")]


def test_same_batch_twice_plain_vs_null_safe(spark):
    t0 = dt.datetime(2024, 1, 5, 8, 0)
    batch = [trip("R1", t0, "31000", None, month="2024-01"), trip("R2", t0, "31000", "31001", month="2024-01")]
    rows = batch + [r[:13] + ("2024-02",) for r in batch]
    df = spark.createDataFrame(rows, TRIP_DDL)
    plain = loads.load_trips(df, "twice_plain")
    assert plain.where(F.col("ride_id") == "R1").count() == 2
    assert plain.where(F.col("ride_id") == "R2").count() == 1
    safe = loads.load_trips(df, "twice_safe", null_safe=True)
    assert safe.where(F.col("ride_id") == "R1").count() == 1
    assert safe.count() == 2


def test_load_matches_replay_and_keeps_untouched_partitions(spark):
    rng = random.Random(7)
    starts = [dt.datetime(2024, m, d, h) for m in (1, 2, 3) for d in (1, 2) for h in (8, 9)] + [None]
    ids = ["31000", "31001", None]
    months = ["2024-01", "2024-02", "2024-03", "2024-04"]
    used = {m: set() for m in months}
    rows = []
    for i in range(160):
        m = rng.choice(months)
        key = (rng.choice(starts), rng.choice(ids), rng.choice(ids), rng.choice(["classic_bike", None]))
        if key in used[m] and key[0] is not None and key[3] is not None:
            continue  # the data never hold a key twice within a batch
        used[m].add(key)
        rows.append((f"R{i}", key[3], key[0], None if key[0] is None else key[0] + dt.timedelta(minutes=5),
                     "S", key[1], "E", key[2], 1.0, 2.0, 3.0, 4.0, "member", m))
    df = spark.createDataFrame(rows, TRIP_DDL)
    batches = [[r for r in rows if r[13] == m] for m in months]
    for null_safe, name in [(False, "replay_plain"), (True, "replay_safe")]:
        try:
            expected = replay(batches, null_safe)
        except AssertionError:
            pytest.skip("random batch produced a conflict")
        got = loads.load_trips(df, name, null_safe=null_safe)
        assert stored(got) == expected
        assert set(got.columns[-2:]) == {"year", "month"}


def jobs_of(spark, name, run):
    """How many Spark jobs ``run`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def refiled(spark, n):
    """``n`` months that file the same dockless trip again and add one of their own day."""
    day = dt.datetime(2024, 1, 1, 8)
    return spark.createDataFrame(
        [trip(f"{kind}{m}", day + dt.timedelta(days=m if kind == "new" else 0), None, "2", month=f"2024-{m:02}")
         for m in range(1, n + 1) for kind in ("again", "new")], TRIP_DDL)


def test_null_safe_months_are_merged_by_one_write(spark):
    few, many = (jobs_of(spark, f"safe_{n}", lambda: loads.load_trips(refiled(spark, n), f"safe_{n}", null_safe=True)) for n in (3, 12))
    assert 0 < many <= few + 2
    assert {r.ride_id for r in spark.table("safe_12").collect()} == {"again12", *(f"new{m}" for m in range(1, 13))}


def test_plain_months_are_merged_by_one_write(spark):
    few, many = (jobs_of(spark, f"plain_{n}", lambda: loads.load_trips(refiled(spark, n), f"plain_{n}")) for n in (3, 12))
    assert 0 < many <= few + 2
    assert spark.table("plain_12").count() == 24


def test_a_conflict_keeps_the_months_before_it(spark):
    a, b = dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 2, 5, 8)
    good = [trip("A1", a, "1", "2", month="2024-01"), trip("B1", b, "1", "2", month="2024-02"), trip("B2", b, "1", "2", month="2024-02"),
            trip("B3", b, "1", "2", month="2024-03")]
    bad = [trip("A2", a, "1", "2", month="2024-04"), trip("A3", a, "1", "2", month="2024-04"), trip("A4", a, "1", "2", month="2024-05")]
    with pytest.raises(MergeConflictError, match='"start_station_id":"1"'):
        loads.load_trips(spark.createDataFrame(good + bad, TRIP_DDL), "stopped")
    assert sorted(r.ride_id for r in spark.table("stopped").collect()) == ["A1", "B3", "B3"]


def test_untouched_partition_files_stay(spark, scratch):
    import glob
    import os

    t1 = dt.datetime(2024, 1, 5, 8)
    t2 = dt.datetime(2024, 2, 5, 8)
    df = spark.createDataFrame([trip("A", t1, "1", "2", month="2024-01"), trip("B", t2, "1", "2", month="2024-02"),
                                trip("C", t2, "1", "2", month="2024-03")], TRIP_DDL)
    loads.load_trips(df.where(F.col("archive_month") < "2024-03"), "untouched")
    location = spark.sql("DESCRIBE TABLE EXTENDED untouched").where("col_name = 'Location'").first()[1]
    location = location.replace("file:", "")
    jan = sorted(glob.glob(os.path.join(location, "year=2024", "month=1", "*.parquet")))
    before = [(p, os.path.getmtime(p)) for p in jan]
    loads.load_trips_batch(df.where(F.col("archive_month") == "2024-03"), "untouched", create=False)
    after = [(p, os.path.getmtime(p)) for p in sorted(glob.glob(os.path.join(location, "year=2024", "month=1", "*.parquet")))]
    assert before == after
    got = {r["ride_id"]: r for r in spark.table("untouched").collect()}
    assert set(got) == {"A", "C"}


def test_station_status_upsert_and_dates(spark):
    rows = [
        ("f_01.csv", "1", "1706823722", "5", "3", "1"),
        ("f_01.csv", "2", "2024-02-01T21:07:00", "4", "3", "1"),
        ("f_01.csv", "3", "n/a", "1", "1", "1"),
        ("f_02.csv", "1", "2024-02-01 23:00:00", "9", "0", "0"),
        ("f_02.csv", "3", "", "2", "2", "1"),
        ("f_02.csv", "4", "2024-02-30T10:00:00", "", "1", "1"),
    ]
    df = spark.createDataFrame(rows, "archive_file string, station_id string, last_updated string, "
                                     "num_bikes_available string, num_docks_available string, is_renting string")
    got = sorted((tuple(r) for r in loads.load_station_status(df, "status_test").collect()), key=repr)
    expected = sorted([
        ("1", "2024-02-01 23:00:00", "9", "0", "0", dt.date(2024, 2, 1)),
        ("2", "2024-02-01T21:07:00", "4", "3", "1", dt.date(2024, 2, 1)),
        ("3", "n/a", "1", "1", "1", None),
        ("3", "", "2", "2", "1", None),
        ("4", "2024-02-30T10:00:00", "", "1", "1", None),
    ], key=repr)
    assert got == expected


def test_status_files_are_merged_by_one_write(spark):
    def load(n):
        rows = [(f"f_{i:02}.csv", s, "2024-02-01 10:00:00" if s == "1" else "n/a", str(i), "3", "1") for i in range(n) for s in "12"]
        loads.load_station_status(spark.createDataFrame(
            rows, "archive_file string, station_id string, last_updated string, num_bikes_available string, "
                  "num_docks_available string, is_renting string"), f"status_{n}")

    few, many = (jobs_of(spark, f"status_{n}", lambda: load(n)) for n in (3, 12))
    assert 0 < many <= few + 2
    got = sorted((r.station_id, int(r.num_bikes_available)) for r in spark.table("status_12").collect())
    assert got == [("1", 11), *(("2", i) for i in range(12))]


def test_rows_without_a_batch_stop_the_load(spark):
    d = dt.datetime(2024, 1, 5, 8, 0)
    rows = [trip("a", d, "1", "2"), trip("b", d, "1", "3")[:13] + (None,)]
    df = spark.createDataFrame(rows, TRIP_DDL)
    with pytest.raises(ValueError, match="NULL archive_month"):
        loads.load_trips(df, "trips_with_unlabelled_rows")


def test_conflict_in_partitioned_upsert_fails_inside_the_write(spark):
    name = "conflict_partitioned"
    replace_table(spark.createDataFrame([(1, "a", "p1"), (2, "b", "p2")], "k int, v string, p string"),
                  name, partition_by=["p"])
    batch = spark.createDataFrame([(2, "x", "p2"), (2, "y", "p2"), (3, "z", "p1")], "k int, v string, p string")
    with pytest.raises(MergeConflictError, match='"k":2'):
        upsert_table(batch, name, ["k", "p"], partition_by=["p"])
    assert sorted(tuple(r) for r in spark.table(name).select("k", "v", "p").collect()) == [(1, "a", "p1"),
                                                                                        (2, "b", "p2")]
    # repeated keys that match no stored row are simply inserted
    fine = spark.createDataFrame([(4, "x", "p1"), (4, "y", "p1")], "k int, v string, p string")
    upsert_table(fine, name, ["k", "p"], partition_by=["p"])
    assert spark.table(name).where("k = 4").count() == 2


def test_dataframe_upsert_probes_conflicts_without_writing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    clean = spark.createDataFrame([(2, "x"), (None, "m"), (None, "o"), (3, "y")], "k int, v string")
    assert sorted(map(tuple, upsert(target, clean, ["k"]).collect()), key=repr) == sorted(
        map(tuple, merge_rows(target, clean, ["k"]).collect()), key=repr)
    with pytest.raises(MergeConflictError):
        upsert(target, spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string"), ["k"])
    with pytest.raises(MergeConflictError):
        upsert(target, clean, ["k"], ["k"])
