"""The streamed table of hourly availability: any split into batches, restarts, replays and late messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

import pytest

from pedalflow.streaming import availability

SCHEMA = "value string, broker_time timestamp"


@pytest.fixture(scope="module")
def messages():
    """Made-up messages: late, without or with unreadable event time, broken, and without a count or a station."""
    rng, start = random.Random(5), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        sent = start + dt.timedelta(minutes=3 * i)
        seen = sent - dt.timedelta(hours=rng.choice([0, 0, 0, 30]))
        value = {"station_id": rng.choice(["a", "b", None]), "num_bikes_available": rng.choice([0, 2, 5, None])}
        value |= rng.choice([{"event_time": seen.strftime("%Y-%m-%dT%H:%M:%S")}, {"event_time": seen.strftime("%Y-%m-%dT%H:%M:%S.%f")}, {}, {"event_time": "soon"}])
        rows.append((json.dumps(value)[: 20 if i % 50 == 7 else None], sent))
    return rows


def plain(rows) -> dict:
    found = {}
    for value, sent in rows:
        try:
            m = json.loads(value)
        except ValueError:
            continue
        if m["station_id"] is not None and m["num_bikes_available"] is not None:
            text = m.get("event_time", "soon")
            at = sent.replace(tzinfo=None) if text == "soon" else dt.datetime.fromisoformat(text)
            found.setdefault((m["station_id"], at.replace(minute=0, second=0, microsecond=0)), []).append(m["num_bikes_available"])
    return {k: (len(v), sum(v) / len(v), v.count(0)) for k, v in found.items()}


def stored(spark, table) -> dict:
    return {(r.station_id, r.hour.astimezone(dt.timezone.utc).replace(tzinfo=None)): (r.messages, r.avg_bikes, r.empty_messages)
            for r in availability.hourly_availability(spark, table).collect()}


def test_any_batches_with_replays_give_the_same_table(spark, scratch, messages, monkeypatch):
    monkeypatch.setattr(availability, "MERGE_EVERY", 3)
    table = os.path.join(scratch, f"hourly-{uuid.uuid4().hex}")
    batches = [messages[i::8] for i in range(8)]
    for number, rows in enumerate(batches):
        for _ in range(2 if number in (2, 5, 7) else 1):  # tried again after a failure, also where batches are summed up
            availability.store_batch(spark.createDataFrame(rows, SCHEMA), number, table)
    assert stored(spark, table) == plain(messages)
    assert os.path.exists(f"{table}/sums/before=6/_SUCCESS")


def test_a_restarted_stream_goes_on_where_it_stopped(spark, scratch, messages):
    folder = os.path.join(scratch, f"topic-{uuid.uuid4().hex}")
    table, checkpoint = f"{folder}-table", f"{folder}-checkpoint"
    for some in (messages[:250], messages[250:], []):
        if some:
            spark.createDataFrame(some, SCHEMA).coalesce(2).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        availability.stream_hourly_availability(stream, table, checkpoint).awaitTermination()
    assert stored(spark, table) == plain(messages)
