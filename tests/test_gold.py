"""Gold tables after each landed month, against a rebuild in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest

from pedalflow.schemas import TRIP_SCHEMA
from pedalflow.sinks import gold
from pedalflow.sinks.loads import staged_batches

MONTHS = ["2024-01", "2024-02", "2024-03"]
SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields) + ", archive_month string"


@pytest.fixture(scope="module")
def filings():
    """Made-up rides, many of them filed in several months; all rides of the first month come again later."""
    rng, rows = random.Random(8), []
    for i in range(240):
        month = rng.choice(MONTHS)
        start = dt.datetime(2024, 1, rng.randint(1, 4), rng.randint(6, 9), 5, 0, 700000) if rng.random() < 0.95 else None
        values = {"ride_id": f"r{rng.randint(0, 99)}", "started_at": start, "ended_at": start and start + dt.timedelta(seconds=rng.randint(-50, 900), milliseconds=400),
                  "start_station_id": rng.choice(["a", "b", None]), "member_casual": rng.choice(["member", "casual", None])}
        rows.append(tuple(values.get(f.name) for f in TRIP_SCHEMA.fields) + (month,))
    return rows + [r[:-1] + (MONTHS[2],) for r in rows if r[-1] == MONTHS[0]] + rows[:9]


def plain(rows):
    names = [f.name for f in TRIP_SCHEMA.fields]
    latest = {}
    for r in rows:
        order = (r[-1], [(v is not None, v) for v in r[:-1]])
        ride = r[names.index("ride_id")]
        if ride not in latest or order > latest[ride][0]:
            latest[ride] = order, dict(zip(names, r))
    daily, station = {}, {}
    for _, t in latest.values():
        start, end = t["started_at"], t["ended_at"]
        minutes = start and (end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds() / 60
        daily.setdefault((start and start.date(), t["member_casual"]), []).append(minutes)
        station[t["start_station_id"]] = station.get(t["start_station_id"], 0) + 1
    mean = lambda m: pytest.approx(sum(m) / len(m)) if m else None
    return {k: (len(v), mean([m for m in v if m is not None])) for k, v in daily.items()}, station


def stored(spark, store):
    return ({(r.date_id, r.member_casual): (r.total_trips, r.avg_duration) for r in gold.daily_trips(spark, store).collect()},
            {r.start_station_id: r.trips_started for r in gold.station_usage(spark, store).collect()})


@pytest.mark.parametrize("runs", [[[0], [1], [1], [2], [0]], [[0, 1, 2]], [[2], [0, 1]]])
def test_landed_months_equal_a_rebuild(spark, scratch, filings, runs):
    store, seen = os.path.join(scratch, f"gold-{uuid.uuid4().hex}"), set()
    for run in runs:
        months = {MONTHS[i] for i in run}
        gold.add_months(spark.createDataFrame([r for r in filings if r[-1] in months], SCHEMA), store)
        seen |= months
        assert stored(spark, store) == plain([r for r in filings if r[-1] in seen])
    hours = {r.hour: r.total_trips for r in gold.hourly_usage(spark, store).collect()}
    assert set(hours) == {6, 7, 8, 9}


def test_landing_reads_each_filing_once(spark, scratch, filings):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = lambda kept: spark.createDataFrame(kept, SCHEMA).mapInArrow(counted, SCHEMA)
    gold.add_months(rows(filings), os.path.join(scratch, f"gold-{uuid.uuid4().hex}"))
    assert read.value == len(filings)
    with staged_batches(rows(filings), "archive_month") as (_, months):
        assert [month for month, _ in months] == MONTHS
        assert sum(batch.count() for _, batch in months) == len(filings)
    assert read.value == 2 * len(filings)
    with staged_batches(rows([]), "archive_month") as (_, months):
        assert months == []
    with pytest.raises(ValueError, match="NULL archive_month"), staged_batches(rows([*filings, filings[0][:-1] + (None,)]), "archive_month"):
        pass
