"""Jobs without a single SQL statement, checked on the real tables against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import duckdb
import pytest

from pedalflow.plans import loads, trips
from pedalflow.schemas import TRIP_COLUMNS
from tests.conftest import data_root

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _rows(folder, table, order=""):
    con = duckdb.connect()
    return con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet') {order}").fetchall()


def _parse_time(text):
    if text is None or not TIME_RE.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def _float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def brute_archive_records(lines, keep_archive=False):
    members = {}
    for _, archive, member, line_no, line in lines:
        members.setdefault((archive, member), []).append((line_no, line))
    out = []
    for (archive, member), rows in members.items():
        last = member.split("/")[-1]
        if not member.endswith(".csv") or last.startswith(".") or member.startswith("__MACOSX/"):
            continue
        rows.sort()
        header = [re.sub(r"[ \t\n,;{}()=]", "_", h).lower() for h in next(csv.reader([rows[0][1]]))]
        year = re.search(r"year=(\d{4})", archive).group(1)
        month = re.search(r"month=(\d{2})", archive).group(1)
        for _, line in rows[1:]:
            if line == "":
                continue
            fields = next(csv.reader([line]))
            rec = {h: (v if v != "" else None) for h, v in zip(header, fields)}
            r = []
            for c in TRIP_COLUMNS:
                v = rec.get(c)
                if c in ("started_at", "ended_at"):
                    v = _parse_time(v)
                elif c.endswith(("_lat", "_lng")):
                    v = _float(v)
                r.append(v)
            s = r[2]
            r += [s.strftime("%Y") if s else year, s.strftime("%m") if s else month]
            if keep_archive:
                r.append(archive)
            out.append(tuple(r))
    return sorted(out, key=repr)


def test_ingest_matches_python_csv(spark, folder):
    expected = brute_archive_records(_rows(folder, "archive_lines"))
    got = sorted((tuple(r) for r in loads.ingest_trip_archives(spark, folder).collect()), key=repr)
    assert got == expected


def test_ingest_rerun_appends_and_returns_its_own_rows(spark, folder, scratch):
    staging = os.path.join(scratch, "staging-rerun")
    first = sorted((tuple(r) for r in loads.ingest_trip_archives(spark, folder, staging=staging).collect()), key=repr)
    second = sorted((tuple(r) for r in loads.ingest_trip_archives(spark, folder, staging=staging).collect()), key=repr)
    assert second == first and len(first) > 0
    staged = spark.read.schema("year string, month string, ride_id string").parquet(staging)
    assert staged.count() == 2 * len(first)
    assert {(r["year"], r["month"]) for r in staged.select("year", "month").distinct().collect()} == \
        {(r[13], r[14]) for r in first}


def replay(rows, key_of, batch_of, null_safe_idx=()):
    """Sequential MERGE replay with a key index; NULL in a plain key matches nothing."""
    table = []
    index = {}

    def key(r):
        k = key_of(r)
        if any(v is None for i, v in enumerate(k) if i not in null_safe_idx):
            return None
        return k

    for i, b in enumerate(sorted({batch_of(r) for r in rows})):
        batch = [r for r in rows if batch_of(r) == b]
        if i == 0:
            table = list(batch)
        else:
            seen = {}
            for r in batch:
                k = key(r)
                if k is not None and k in index:
                    assert k not in seen, "conflict"
                    seen[k] = r
            for pos, r in enumerate(table):
                k = key(r)
                if k is not None and k in seen:
                    table[pos] = seen[k]
            table += [r for r in batch if key(r) is None or key(r) not in index]
        index = {}
        for r in table:
            k = key(r)
            if k is not None:
                index.setdefault(k, True)
    return table


@pytest.mark.parametrize("null_safe", [False, True])
def test_load_trips_matches_replay(spark, folder, null_safe):
    rows = _rows(folder, "trip_rows")
    cols = TRIP_COLUMNS + ["archive_month"]
    pos = {c: i for i, c in enumerate(cols)}
    key_cols = ["started_at", "start_station_id", "end_station_id", "rideable_type"]
    final = replay(rows, lambda r: tuple(r[pos[c]] for c in key_cols), lambda r: r[pos["archive_month"]],
                   null_safe_idx=(1, 2) if null_safe else ())
    expected = sorted((tuple(r[:13]) + ((r[2].year, r[2].month) if r[2] else (None, None)) for r in final), key=repr)
    job = loads.load_trips_null_safe if null_safe else loads.load_trips
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=repr)
    assert got == expected


def test_merge_new_months_matches_replay(spark, folder):
    rows = _rows(folder, "trip_rows")
    key = lambda r: (r[2], r[5], r[7], r[1])  # started_at, both station ids, rideable_type
    final = replay(rows, key, lambda r: max(r[13], "2024-03"))
    expected = sorted((tuple(r[:13]) + (r[2].date() if r[2] else None,) for r in final), key=repr)
    got = sorted((tuple(r) for r in loads.merge_new_months(spark, folder).collect()), key=repr)
    assert got == expected


def _status_date(text):
    if text is None:
        return None
    if re.fullmatch(r"\d+", text):
        return dt.datetime.fromtimestamp(int(text), dt.timezone.utc).date()
    if re.match(r"^\d{4}-\d{2}-\d{2}[T ]\d", text):
        try:
            return dt.datetime.fromisoformat(text.replace("T", " ")).date()
        except ValueError:
            return None
    return None


def test_load_station_status_matches_replay(spark, folder):
    rows = [tuple(r[1:]) + (_status_date(r[2]), r[0]) for r in _rows(folder, "status_archive")]
    final = replay(rows, lambda r: (r[0], r[5]), lambda r: r[6])
    expected = sorted((r[:6] for r in final), key=repr)
    got = sorted((tuple(r) for r in loads.load_station_status(spark, folder).collect()), key=repr)
    assert got == expected


def test_archive_load_matches_replay_and_rerun_is_stable(spark, folder):
    first = sorted((tuple(r) for r in loads.archive_to_trips(spark, folder, name="archive_rerun").collect()), key=repr)
    records = brute_archive_records(_rows(folder, "archive_lines"), keep_archive=True)
    final = replay(records, lambda r: (r[2], r[5], r[7], r[1]), lambda r: r[15], null_safe_idx=(1, 2))
    expected = sorted((tuple(r[:13]) + ((r[2].year, r[2].month) if r[2] else (None, None)) for r in final), key=repr)
    assert first == expected
    second = sorted((tuple(r) for r in loads.archive_to_trips(spark, folder, name="archive_rerun").collect()), key=repr)
    assert first == second


def test_wide_od_matrix_matches_counted_pairs(spark, folder):
    counts = {}
    for row in _rows(folder, "trip_rows"):
        start, end = row[TRIP_COLUMNS.index("start_station_name")], row[TRIP_COLUMNS.index("end_station_name")]
        if start is not None and end is not None:
            counts[(start, end)] = counts.get((start, end), 0) + 1
    starts = sorted({s for s, _ in counts})
    ends = sorted({e for _, e in counts}, key=lambda n: n.encode())
    wide = trips.od_matrix_wide(spark, folder)
    assert wide.columns == ["start_station_name"] + ends
    got = {r[0]: r for r in wide.collect()}
    assert sorted(got) == starts
    for s in starts:
        assert list(got[s][1:]) == [counts.get((s, e), 0) for e in ends], s
