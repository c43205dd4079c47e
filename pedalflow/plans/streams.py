"""Streaming jobs over landed feed documents and the message topic.

The raw tables stand in for the topic and the fetcher's landing folder: a file
stream over a table's Parquet file delivers its rows as messages or documents.
Streams drain what is available (``availableNow``) and stop; their
checkpoints and outputs live in stable folders per input, so a rerun resumes
instead of repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.history import history_quality_report
from pedalflow.plans.common import state_dir, table
from pedalflow.session import checkpoint_dir
from pedalflow.sources.messages import HISTORY_COLUMNS
from pedalflow.sources.tables import table_path
from pedalflow.streaming import availability, outage_alerts
from pedalflow.streaming import history as streams


def _stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A file stream over the raw table ``name`` of ``data_dir``, a single file or a folder of them."""
    schema = table(spark, data_dir, name).schema
    return spark.readStream.format("parquet").schema(schema).load(f"{table_path(data_dir, name)}*")


def _drain(query) -> None:
    query.awaitTermination()


def stream_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the status messages into the history table; returns the table."""
    target = state_dir(spark, "stream_history", data_dir)
    ck = state_dir(spark, "stream_checkpoints/history", data_dir)
    raw = _stream_table(spark, data_dir, "status_messages")
    _drain(streams.stream_station_history(raw, target, ck))
    return spark.read.parquet(target).select(*HISTORY_COLUMNS)


def history_stream_with_gate(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    """Drains the message stream into history, then evaluates the history gate.

    The report is returned; with ``gate`` a failed report raises instead.
    """
    landed = stream_station_history(spark, data_dir)
    report = history_quality_report(landed)
    if gate:
        from pedalflow.operators.quality import check_history
        check_history(landed)
    return report


def publish_station_messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Splits fetched status documents into per-station messages and publishes them.

    The messages are checkpointed once, so the rows returned are the rows
    written to the topic (their event time is the publish time).
    """
    checkpoint_dir(spark)
    docs = table(spark, data_dir, "status_feed")
    msgs = streams.station_messages(docs, keep=["doc_id"]).select(
        "doc_id", "station_id", "num_bikes_available", "num_docks_available", "last_reported",
        "event_time", "value").checkpoint(eager=True)
    streams.publish(msgs, topic or state_dir(spark, "topics/station_status", data_dir))
    return msgs


def feed_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: documents -> per-station messages on the topic -> history.

    Two checkpointed streams: the producer publishes each station of every
    valid document as a message; the consumer parses messages into history.
    """
    topic = state_dir(spark, "topics/feed_messages", data_dir)
    docs = _stream_table(spark, data_dir, "status_feed")
    _drain(streams.publish(streams.station_messages(docs), topic,
                           state_dir(spark, "stream_checkpoints/feed_publish", data_dir)))
    target = state_dir(spark, "feed_history", data_dir)
    raw = streams.read_messages(spark, topic, fmt="text")
    _drain(streams.stream_station_history(raw, target,
                                          state_dir(spark, "stream_checkpoints/feed_history", data_dir)))
    return spark.read.parquet(target).select(
        "station_id", "num_bikes_available", "num_docks_available", "event_time", "ingest_time",
        F.col("utilization_pct"))


def raw_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams whole fetched status documents through the topic into the raw feed table.

    The producer publishes each document as one message; the consumer reads the
    topic from its earliest message and stores one row per document with the
    nested station list, ``last_updated``, ``ttl`` and ``version``.  Both
    streams are checkpointed, so a rerun adds only documents not seen before.
    """
    topic = state_dir(spark, "topics/feed_documents", data_dir)
    docs = _stream_table(spark, data_dir, "status_feed")
    _drain(streams.publish(streams.document_messages(docs), topic,
                           state_dir(spark, "stream_checkpoints/feed_documents_publish", data_dir)))
    target = state_dir(spark, "raw_feed", data_dir)
    raw = streams.read_messages(spark, topic, fmt="text", starting="earliest")
    _drain(streams.stream_raw_feed(raw, target, state_dir(spark, "stream_checkpoints/raw_feed", data_dir)))
    return spark.read.parquet(target)


def stream_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the status messages into the table of hourly availability; returns the table."""
    target = state_dir(spark, "hourly_availability", data_dir)
    raw = _stream_table(spark, data_dir, "status_messages")
    _drain(availability.stream_hourly_availability(raw, target, state_dir(spark, "stream_checkpoints/hourly_availability", data_dir)))
    return availability.hourly_availability(spark, target)


def stream_outage_alerts(spark: SparkSession, data_dir: str, minutes: float = 30) -> DataFrame:
    """Streams the status messages into alerts for stations that stood empty for ``minutes``; returns the alerts."""
    target = state_dir(spark, f"outage_alerts/{minutes}", data_dir)
    raw = _stream_table(spark, data_dir, "status_messages")
    _drain(outage_alerts.stream_outage_alerts(raw, target, state_dir(spark, f"stream_checkpoints/outage_alerts/{minutes}", data_dir), minutes))
    return outage_alerts.outage_alerts(spark, target)
