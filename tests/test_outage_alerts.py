"""Outage alerts: any split of the messages into batches, also repeated ones, gives what plain Python finds."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

import pytest

from pedalflow.streaming import outage_alerts

SCHEMA = "msg_id long, broker_time timestamp, value string"
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def made_up_messages(seed: int, n: int) -> list[tuple]:
    """Messages of a hot station and others, with long outages, equal times, broken text and missing counts."""
    rng, rows, bikes = random.Random(seed), [], {}
    for i in range(n):
        station = rng.choice(["hot"] * 5 + ["a", "b", "c", None])
        bikes[station] = bikes.get(station, 0) if rng.random() < 0.85 else rng.choice([0, 0, 2, None])
        value = json.dumps({"station_id": station, "num_bikes_available": bikes[station]})
        rows.append((i, START + dt.timedelta(minutes=i // 3 * 7), value[:-3] if i % 41 == 5 else value))
    return rows


def plain(rows) -> list[tuple]:
    since, found = {}, {}
    for _, at, value in rows:
        try:
            m = json.loads(value)
        except ValueError:
            continue
        station, bikes = m["station_id"], m["num_bikes_available"]
        if station is None or bikes is None:
            continue
        if bikes:
            since.pop(station, None)
        elif at - since.setdefault(station, at) >= dt.timedelta(minutes=30):
            found.setdefault((station, since[station]), at)
    return sorted((*k, v) for k, v in found.items())


def stored(spark, table) -> list[tuple]:
    return sorted((r[0], *(t.astimezone(dt.timezone.utc) for t in r[1:])) for r in outage_alerts.outage_alerts(spark, table).collect())


@pytest.mark.parametrize("seed, cuts", [(1, []), (2, [40, 41, 350]), (3, [9, 18, 420])])
def test_any_batches_give_the_same_alerts(spark, scratch, seed, cuts):
    rows, table = made_up_messages(seed, 500), os.path.join(scratch, f"alerts-{uuid.uuid4().hex}")
    for number, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        for _ in range(1 + number % 2):  # every second batch is tried again
            outage_alerts.store_batch(spark.createDataFrame(rows[a:b], SCHEMA), number, table)
        assert stored(spark, table) == plain(rows[:b])  # alerts come with the batch that holds their message
    assert len(plain(rows)) > 5


def test_a_restarted_stream_keeps_open_outages(spark, scratch):
    rows, folder = made_up_messages(5, 200), os.path.join(scratch, f"topic-{uuid.uuid4().hex}")
    for some in (rows[:90], rows[90:]):
        spark.createDataFrame(some, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(SCHEMA).parquet(folder)
        outage_alerts.stream_outage_alerts(stream, f"{folder}-alerts", f"{folder}-checkpoint").awaitTermination()
    assert stored(spark, f"{folder}-alerts") == plain(rows)
