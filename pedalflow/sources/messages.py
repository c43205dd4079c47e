"""Station status messages as read from the message topic.

A message table has the topic's shape: ``value`` (the JSON text), and for the
batch replay ``broker_time``.  Parsing is one built-in ``from_json`` per row, so
it runs in whole-stage code and works the same on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.stations import utilization_pct
from pedalflow.functions.time import minute_of
from pedalflow.schemas import STATION_MESSAGE_SCHEMA

HISTORY_COLUMNS = [
    "station_id",
    "num_bikes_available",
    "num_docks_available",
    "event_time",
    "ingest_time",
    "utilization_pct",
]


def parse_station_messages(raw: DataFrame, ingest_time: Column | None = None,
                           value: str = "value") -> DataFrame:
    """History rows from raw messages.

    Reads ``station_id``, both counts and ``event_time`` and ignores other
    fields; a broken message stays as a row of NULLs.  ``ingest_time`` defaults
    to the processing time (one value per micro-batch on a stream).
    """
    ingest = ingest_time if ingest_time is not None else F.current_timestamp()
    parsed = raw.select(
        F.from_json(F.col(value).cast("string"), STATION_MESSAGE_SCHEMA).alias("m"),
        ingest.alias("ingest_time"),
    )
    return with_utilization(
        parsed.select(
            F.col("m.station_id").alias("station_id"),
            F.col("m.num_bikes_available").alias("num_bikes_available"),
            F.col("m.num_docks_available").alias("num_docks_available"),
            F.col("m.event_time").alias("event_time"),
            F.col("ingest_time"),
        )
    )


def with_utilization(df: DataFrame) -> DataFrame:
    """Adds ``utilization_pct`` (see ``functions.stations.utilization_pct``)."""
    return df.withColumn("utilization_pct", utilization_pct())


def history_from_messages(messages: DataFrame) -> DataFrame:
    """Batch replay of the stream: broker time cut to the minute stands for the micro-batch."""
    return parse_station_messages(messages, ingest_time=minute_of(F.col("broker_time")))
