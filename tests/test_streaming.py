"""Streams: restart on a checkpoint, documents to messages to history."""

from __future__ import annotations

import datetime as dt
import json
import os

from pedalflow.schemas import STATUS_DOCUMENT_SCHEMA
from pedalflow.sources.messages import HISTORY_COLUMNS
from pedalflow.streaming import history as streams

UTC = dt.timezone.utc


def _message(station, bikes, docks):
    return json.dumps({"station_id": station, "num_bikes_available": bikes, "num_docks_available": docks,
                       "event_time": "2024-03-01T00:00:00"})


def test_restart_adds_no_duplicates(spark, scratch):
    root = os.path.join(scratch, "restart")
    topic, target, ck = (os.path.join(root, p) for p in ("topic", "history", "ck"))
    os.makedirs(topic)
    with open(os.path.join(topic, "part-0.txt"), "w") as fh:
        fh.write("\n".join([_message("1", 2, 2), _message("2", 0, 4), '{"station_id": "3", "num_bi']) + "\n")
    raw = streams.read_messages(spark, topic)
    streams.stream_station_history(raw, target, ck).awaitTermination()
    first = spark.read.parquet(target).count()
    assert first == 3
    # restart on the same checkpoint: nothing is repeated
    streams.stream_station_history(streams.read_messages(spark, topic), target, ck).awaitTermination()
    assert spark.read.parquet(target).count() == 3
    # a new file arrives: only it is added
    with open(os.path.join(topic, "part-1.txt"), "w") as fh:
        fh.write(_message("4", 1, 1) + "\n")
    streams.stream_station_history(streams.read_messages(spark, topic), target, ck).awaitTermination()
    rows = spark.read.parquet(target).select(*HISTORY_COLUMNS).collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r["station_id"] is None) == 1


def test_documents_become_one_message_per_station(spark):
    body = json.dumps({"data": {"stations": [
        {"station_id": "1", "num_bikes_available": 3, "num_docks_available": 1, "last_reported": 1709251200,
         "vehicle_types_available": [{"vehicle_type_id": "1", "count": 3}]},
        {"station_id": "2", "num_docks_available": 5},
    ]}, "last_updated": 1709251260, "ttl": 60, "version": "2.3"})
    docs = spark.createDataFrame([(1, body), (2, body), (3, body[:40])], "doc_id long, body string")
    msgs = streams.station_messages(docs, keep=["doc_id"]).collect()
    assert len(msgs) == 4
    parsed = json.loads(msgs[0]["value"])
    assert parsed["station_id"] == "1" and parsed["vehicle_types_available"][0]["count"] == 3
    assert "event_time" in parsed
    assert {m["num_bikes_available"] for m in msgs if m["station_id"] == "2"} == {None}


def test_feed_stream_to_history(spark, scratch):
    root = os.path.join(scratch, "feed")
    landing = os.path.join(root, "landing")
    body = json.dumps({"data": {"stations": [{"station_id": "9", "num_bikes_available": 1,
                                               "num_docks_available": 3}]},
                       "last_updated": 1, "ttl": 60, "version": "2.3"})
    spark.createDataFrame([(1, body)], "doc_id long, body string").write.parquet(landing)
    docs = spark.readStream.schema("doc_id long, body string").parquet(landing)
    topic = os.path.join(root, "topic")
    streams.publish(streams.station_messages(docs), topic, os.path.join(root, "ck1")).awaitTermination()
    raw = streams.read_messages(spark, topic)
    streams.stream_station_history(raw, os.path.join(root, "hist"), os.path.join(root, "ck2")).awaitTermination()
    rows = spark.read.parquet(os.path.join(root, "hist")).collect()
    assert [(r["station_id"], r["utilization_pct"]) for r in rows] == [("9", 25.0)]
    assert STATUS_DOCUMENT_SCHEMA["data"] is not None


def test_documents_stream_into_raw_feed_once(spark, scratch):
    root = os.path.join(scratch, "raw_feed")
    landing = os.path.join(root, "landing")
    # A made-up status document spread over several lines, plus a cut-off copy.
    body = json.dumps({"data": {"stations": [{"station_id": "9", "num_bikes_available": 1},
                                             {"station_id": "8", "num_bikes_available": 0}]},
                       "last_updated": 1709251260, "ttl": 60, "version": "2.3"}, indent=2)
    spark.createDataFrame([(1, body), (2, body[:30])], "doc_id long, body string").write.parquet(landing)
    docs = spark.readStream.schema("doc_id long, body string").parquet(landing)
    topic, target = os.path.join(root, "topic"), os.path.join(root, "table")
    streams.publish(streams.document_messages(docs), topic, os.path.join(root, "ck1")).awaitTermination()
    raw = streams.read_messages(spark, topic, starting="earliest")
    streams.stream_raw_feed(raw, target, os.path.join(root, "ck2")).awaitTermination()
    # a restart on the same checkpoints adds nothing
    streams.stream_raw_feed(streams.read_messages(spark, topic), target, os.path.join(root, "ck2")).awaitTermination()
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 2
    good = [r for r in rows if r["version"] is not None]
    assert len(good) == 1 and good[0]["last_updated"] == 1709251260 and good[0]["ttl"] == 60
    assert [s["station_id"] for s in good[0]["data"]["stations"]] == ["9", "8"]
    assert sum(1 for r in rows if r["data"] is None and r["version"] is None) == 1
