"""Station history: running down counts, episodes, latest rows, broken messages."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

from pyspark.sql import functions as F

from pedalflow.operators import history as hist
from pedalflow.sources.messages import history_from_messages

UTC = dt.timezone.utc
HIST_DDL = ("station_id string, num_bikes_available int, num_docks_available int, event_time string, "
            "ingest_time timestamp, utilization_pct double")


def rows_for(station, bikes_seq, start=dt.datetime(2024, 3, 1, 0, 0, tzinfo=UTC), step_min=1):
    return [(station, b, 5, f"2024-03-01T00:{i:02d}:00", start + dt.timedelta(minutes=i * step_min), 0.0)
            for i, b in enumerate(bikes_seq)]


def test_down_count_example(spark):
    df = spark.createDataFrame(rows_for("a", [0, 0, 3, 0]), HIST_DDL)
    got = [r["down_duration"] for r in hist.with_down_count(df).orderBy("ingest_time").collect()]
    assert got == [1, 2, 2, 3]


def test_current_outages_uses_latest_row_only(spark):
    df = spark.createDataFrame(rows_for("a", [0, 2]) + rows_for("b", [2, 0]), HIST_DDL)
    assert [r["station_id"] for r in hist.current_outages(df).collect()] == ["b"]


def brute_history(rows):
    """Per station, rows in history order with NULL lowest."""
    def key(r):
        return tuple((v is not None, v) for v in (r[4], r[3], r[1], r[2]))
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    return {s: sorted(rs, key=key) for s, rs in by.items()}


def random_rows(seed=3):
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    # a hot station spanning many hours, and a few small ones
    for station, n in [("hot", 600), ("s1", 40), ("s2", 25), (None, 10)]:
        for i in range(n):
            minute = rng.randrange(0, 60 * 30)
            bikes = rng.choice([0, 0, 0, 1, 2, None])
            docks = rng.choice([0, 3, None])
            rows.append((station, bikes, docks, f"2024-03-01T{rng.randrange(24):02d}:00:00",
                         base + dt.timedelta(minutes=minute), 0.0))
    return rows


def test_down_counts_match_brute_force(spark):
    rows = random_rows()
    df = spark.createDataFrame(rows, HIST_DDL)
    got = sorted(((r["station_id"], r["ingest_time"], r["event_time"], r["num_bikes_available"],
                   r["num_docks_available"], r["down_duration"])
                  for r in hist.with_down_count(df).collect()), key=repr)
    expected = []
    for station, rs in brute_history(rows).items():
        count = 0
        for r in rs:
            count += 1 if r[1] == 0 else 0
            expected.append((station, r[4].astimezone(UTC).replace(tzinfo=None), r[3], r[1], r[2],
                             count if station is not None else None))
    got = sorted(((s, t.replace(tzinfo=None) if t.tzinfo else t, e, b, d, c) for s, t, e, b, d, c in got), key=repr)
    # tied rows may swap counts; compare per tie group as multisets
    assert sorted(got, key=repr) == sorted(expected, key=repr) or _same_up_to_ties(got, expected)


def _same_up_to_ties(a, b):
    def groups(rows):
        out = {}
        for r in rows:
            out.setdefault(r[:5], []).append(r[5])
        return {k: sorted(v, key=repr) for k, v in out.items()}
    return groups(a) == groups(b)


def test_outage_episodes_match_brute_force(spark):
    rows = random_rows(11)
    df = spark.createDataFrame(rows, HIST_DDL)
    got = {r["station_id"]: (r["episodes"], r["down_rows"]) for r in hist.outage_episodes(df).collect()}
    expected = {}
    for station, rs in brute_history(rows).items():
        if station is None:
            continue
        seq = [r[1] for r in rs if r[1] is not None]
        runs = sum(1 for k, _ in itertools.groupby(seq, key=lambda b: b == 0) if k)
        zeros = sum(1 for b in seq if b == 0)
        if zeros:
            expected[station] = (runs, zeros)
    assert got == expected


def test_latest_status_prefers_non_null_order_values(spark):
    t = dt.datetime(2024, 3, 1, 10, tzinfo=UTC)
    df = spark.createDataFrame([
        ("a", 1, 5, None, t, 0.0),
        ("a", 2, 5, "2024-03-01T10:00:00", t, 0.0),
        ("a", 9, 5, "2024-03-01T09:00:00", t - dt.timedelta(hours=1), 0.0),
        (None, 0, 0, None, t + dt.timedelta(hours=1), 0.0),
    ], HIST_DDL)
    rows = hist.latest_status(df).collect()
    assert len(rows) == 1 and rows[0]["num_bikes_available"] == 2


def test_snapshot_as_of(spark):
    t = dt.datetime(2024, 3, 7, 12, tzinfo=UTC)
    df = spark.createDataFrame([
        ("a", 0, 5, "x", t - dt.timedelta(minutes=1), 0.0),
        ("a", 4, 5, "x", t + dt.timedelta(minutes=1), 0.0),
        ("b", None, 5, "x", t, 0.0),
        ("c", 3, 5, "x", t + dt.timedelta(minutes=5), 0.0),
    ], HIST_DDL)
    got = {r["station_id"]: r["status_color"] for r in hist.snapshot_as_of(df, t).collect()}
    assert got == {"a": "red", "b": "green"}


def test_broken_message_stays_as_null_row(spark):
    # made-up messages for the test, one truncated and one with a JSON null count
    good = json.dumps({"station_id": "1", "num_bikes_available": 2, "num_docks_available": 6,
                       "event_time": "2024-03-01T00:00:01", "is_renting": 1})
    msgs = spark.createDataFrame([
        (1, 0, dt.datetime(2024, 3, 1, 0, 0, 30, tzinfo=UTC), good),
        (2, 0, dt.datetime(2024, 3, 1, 0, 0, 31, tzinfo=UTC), good[:25]),
        (3, 1, dt.datetime(2024, 3, 1, 0, 1, 5, tzinfo=UTC),
         json.dumps({"station_id": "2", "num_bikes_available": None, "num_docks_available": 3})),
    ], "msg_id long, partition int, broker_time timestamp, value string")
    rows = {r["station_id"]: r for r in history_from_messages(msgs).collect()}
    assert rows["1"]["utilization_pct"] == 25.0
    assert rows[None]["num_bikes_available"] is None and rows[None]["utilization_pct"] == 0.0
    assert rows["2"]["num_bikes_available"] is None and rows["2"]["event_time"] is None
    assert rows["1"]["ingest_time"].replace(tzinfo=None) == dt.datetime(2024, 3, 1, 0, 0)


def test_station_outages_count_rows_not_episodes(spark):
    df = spark.createDataFrame(rows_for("a", [0, 0, 3, 0]) + rows_for("b", [1, 2]), HIST_DDL)
    assert [tuple(r) for r in hist.station_outages(df).collect()] == [("a", 3)]
    top = hist.top_outage_stations(df, 5).collect()
    assert [r["station_id"] for r in top] == ["a"]


def test_peak_hours_are_utc_hours(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(rows_for("a", [4, 6], start=dt.datetime(2024, 3, 1, 15, tzinfo=UTC)), HIST_DDL)
        got = [tuple(r) for r in hist.peak_hours(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(15, 5.0)]


def test_quality_report(spark):
    empty = spark.createDataFrame([], HIST_DDL)
    assert hist.history_quality_report(empty).first()["passed"] is False
    nulls = spark.createDataFrame(rows_for("a", [None, 1]), HIST_DDL)
    assert hist.history_quality_report(nulls).first()["passed"] is True
    neg = nulls.withColumn("num_docks_available", F.lit(-1))
    assert hist.history_quality_report(neg).first()["negative_counts"] == 2


def test_hot_station_in_one_minute_spreads_over_chunks(spark):
    rng = random.Random(5)
    at = dt.datetime(2024, 3, 1, 8, 0, tzinfo=UTC)
    rows = []
    # one station holds most rows, all ingested in the same minute, with many exact copies
    for i in range(900):
        bikes = rng.choice([0, 0, 1, None])
        rows.append(("hot", bikes, 4, f"2024-03-01T07:{rng.randrange(60):02d}:00", at, 0.0))
        if i % 3 == 0:
            rows.append(rows[-1])
    rows += rows_for("cold", [0, 1, 0, 0])
    df = spark.createDataFrame(rows, HIST_DDL).repartition(5)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chunks = hist._in_order_chunks(df).where(F.col("station_id") == "hot").select("chunk").distinct().count()
        assert chunks > 1
        got = [(r["station_id"], r["event_time"], r["num_bikes_available"], r["down_duration"])
               for r in hist.with_down_count(df).collect()]
        episodes = {r["station_id"]: (r["episodes"], r["down_rows"]) for r in hist.outage_episodes(df).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    expected, expected_episodes = [], {}
    for station, rs in brute_history(rows).items():
        count = 0
        for r in rs:
            count += 1 if r[1] == 0 else 0
            expected.append((station, r[3], r[1], count))
        seq = [r[1] for r in rs if r[1] is not None]
        runs = sum(1 for k, _ in itertools.groupby(seq, key=lambda b: b == 0) if k)
        expected_episodes[station] = (runs, sum(1 for b in seq if b == 0))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert episodes == expected_episodes
