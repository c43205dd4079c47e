"""Hourly availability per station, kept up to date by a stream of status messages.

Every micro-batch adds its own counts to the stored table as one partition, named by the
batch's number.  A batch that a restart repeats replaces its partition, so no message
counts twice, and late messages add to the hour they belong to.  After every
``MERGE_EVERY`` batches their partitions are summed up, so a reader never opens more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.functions.time import parse_event_time
from pedalflow.schemas import STATION_MESSAGE_SCHEMA
from pedalflow.session import path_exists
from pedalflow.sources.json import is_valid, parse_object

#: Batches between two sums.
MERGE_EVERY = 100

KEYS = ["station_id", "hour"]
SUMS = ["messages", "bikes", "empty_messages"]
STORED = "station_id string, hour timestamp, messages long, bikes long, empty_messages long"
BATCHES = f"{STORED}, batch long"


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Messages, the sum of their bikes and those without bikes, per station and UTC hour.

    ``messages`` holds the JSON ``value`` and ``broker_time``, which stands in for a
    missing or unreadable event time.  Messages without a station or a count are left out.
    """
    parsed = messages.select("broker_time", parse_object(F.col("value").cast("string"), STATION_MESSAGE_SCHEMA).alias("m")).where(is_valid(F.col("m")))
    seconds = F.unix_seconds(F.coalesce(parse_event_time("m.event_time"), "broker_time"))
    rows = parsed.select("m.station_id", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"),
                         F.col("m.num_bikes_available").alias("n"))
    return rows.where("station_id is not null and n is not null").groupBy(KEYS).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").alias("bikes"), F.count_if(F.col("n") == 0).alias("empty_messages"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


def _stored(spark: SparkSession, table: str, last: int) -> DataFrame:
    """The counts of all batches up to number ``last``: the newest sum, and the batches after it."""
    merged = (last + 1) // MERGE_EVERY * MERGE_EVERY
    while merged and not path_exists(spark, f"{table}/sums/before={merged}/_SUCCESS"):
        merged -= MERGE_EVERY
    rows = spark.read.schema(BATCHES).parquet(f"{table}/batches").where(F.col("batch").between(merged, last)).drop("batch")
    return rows.unionByName(spark.read.schema(STORED).parquet(f"{table}/sums/before={merged}")) if merged else rows


def store_batch(messages: DataFrame, number: int, table: str) -> None:
    """Adds the counts of micro-batch ``number`` to ``table``, in place of an earlier try at the same batch."""
    hourly_counts(messages).write.mode("overwrite").parquet(f"{table}/batches/batch={number}")
    if (number + 1) % MERGE_EVERY == 0:
        merged = _summed(_stored(messages.sparkSession, table, number))
        if not path_exists(messages.sparkSession, f"{table}/sums/before={number + 1}/_SUCCESS"):
            merged.write.mode("overwrite").parquet(f"{table}/sums/before={number + 1}")


def stream_hourly_availability(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the stream of ``messages`` into ``table``; ``available_now`` drains what is there and stops."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: store_batch(batch, number, table))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_availability(spark: SparkSession, table: str) -> DataFrame:
    """One row per ``station_id`` and ``hour``: ``messages``, ``avg_bikes`` and ``empty_messages``."""
    numbers = spark.read.schema(BATCHES).parquet(f"{table}/batches")
    last = numbers.agg(F.max("batch")).first()[0]
    total = _summed(_stored(spark, table, -1 if last is None else last))
    return total.select(*KEYS, "messages", (F.col("bikes") / F.col("messages")).alias("avg_bikes"), "empty_messages")
