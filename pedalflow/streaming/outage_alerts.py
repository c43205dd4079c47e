"""Alerts for stations that have stood without bikes for a while, from the stream of status messages.

Every micro-batch writes its alerts as one partition, named by the batch's number, and the
outages that are still open.  The open outages of the last two batches are kept, so a
batch that a restart repeats starts from the same ones and replaces its own alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.operators.as_of import HOUR
from pedalflow.schemas import STATION_MESSAGE_SCHEMA
from pedalflow.session import path_exists
from pedalflow.sources.json import is_valid, parse_object

#: Columns of alerts, and of open outages, where ``alerted_at`` is NULL before the alert.
ALERTS = "station_id string, empty_since timestamp, alerted_at timestamp"


def outages(messages: DataFrame, opened: DataFrame, minutes: float = 30) -> DataFrame:
    """The outages that ``messages`` begin or go on with, after those that earlier messages left ``opened``.

    Gives ``station_id``, ``empty_since``, ``alerted_at`` (the first message at least
    ``minutes`` later), ``is_new`` (whether that is among these messages) and ``is_open``.
    An outage is known by the station's last message with bikes before it.  That is looked
    up within each hour and carried across hours, so a station with most of the messages
    spreads over many tasks.
    """
    parsed = messages.select("msg_id", "broker_time", parse_object(F.col("value").cast("string"), STATION_MESSAGE_SCHEMA).alias("m")).where(is_valid(F.col("m")))
    place = F.struct("broker_time", "msg_id")
    rows = parsed.select("m.station_id", "broker_time", "msg_id", F.floor(F.unix_micros("broker_time") / F.lit(HOUR)).alias("hour"),
                         F.when(F.col("m.num_bikes_available") != 0, place).alias("stocked"), F.col("m.num_bikes_available").alias("n"))
    rows = rows.where("station_id is not null and n is not null")
    in_hour = Window.partitionBy("station_id", "hour").orderBy("broker_time", "msg_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("station_id", "hour").agg(F.max("stocked").alias("stocked"))
    carried = hours.select("station_id", "hour", F.max("stocked").over(earlier).alias("carried"),
                           F.max("stocked").over(Window.partitionBy("station_id")).alias("newest"))
    empty = rows.withColumn("last", F.last("stocked", ignorenulls=True).over(in_hour)).where("n = 0").join(carried, ["station_id", "hour"]).select(
        "station_id", "broker_time", F.coalesce("last", "carried").alias("after"), "newest")

    begun = empty.groupBy("station_id", "after").agg(F.min("broker_time").alias("first"), F.first("newest").alias("newest"))
    stations = hours.groupBy("station_id").agg(F.max("stocked").alias("newest"))
    before = opened.join(stations, "station_id", "left").select(
        "station_id", F.lit(None).cast(begun.schema["after"].dataType).alias("after"), "empty_since", "alerted_at", F.col("newest").isNull().alias("untouched"))
    same = [F.col("b.station_id") == F.col("o.station_id"), F.col("b.after").eqNullSafe(F.col("o.after"))]
    goes_on = F.col("b.station_id").isNotNull() & F.col("b.after").eqNullSafe(F.col("b.newest"))
    known = begun.alias("b").join(before.alias("o"), same, "full").select(
        F.coalesce("b.station_id", "o.station_id").alias("station_id"), "b.after", F.coalesce("o.empty_since", "b.first").alias("empty_since"),
        "o.alerted_at", (goes_on | F.coalesce("o.untouched", F.lit(False))).alias("is_open"))

    due = F.col("e.broker_time") >= F.col("k.empty_since") + F.make_dt_interval(secs=F.lit(minutes * 60))
    late = empty.alias("e").join(known.where("alerted_at is null").alias("k"), [
        F.col("e.station_id") == F.col("k.station_id"), F.col("e.after").eqNullSafe(F.col("k.after")), due])
    alerts = late.groupBy("k.station_id", "k.empty_since").agg(F.min("e.broker_time").alias("now"))
    return known.join(alerts, ["station_id", "empty_since"], "left").select(
        "station_id", "empty_since", F.coalesce("alerted_at", "now").alias("alerted_at"), F.col("now").isNotNull().alias("is_new"), "is_open")


def store_batch(messages: DataFrame, number: int, table: str, minutes: float = 30) -> None:
    """Writes the alerts of micro-batch ``number`` to ``table``, in place of an earlier try at the same batch."""
    spark, last = messages.sparkSession, f"{table}/open/{(number - 1) % 2}"
    opened = spark.read.schema(ALERTS).parquet(last) if number and path_exists(spark, last) else spark.createDataFrame([], ALERTS)
    found = outages(messages, opened, minutes).persist()
    try:
        found.where("is_new").select("station_id", "empty_since", "alerted_at").write.mode("overwrite").parquet(f"{table}/alerts/batch={number}")
        found.where("is_open").select("station_id", "empty_since", "alerted_at").write.mode("overwrite").parquet(f"{table}/open/{number % 2}")
    finally:
        found.unpersist()


def stream_outage_alerts(messages: DataFrame, table: str, checkpoint: str, minutes: float = 30, available_now: bool = True) -> StreamingQuery:
    """Starts the stream of ``messages``, in order of ``broker_time`` and ``msg_id``, into the alerts of ``table``."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: store_batch(batch, number, table, minutes))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def outage_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per alert: ``station_id``, ``empty_since`` and ``alerted_at``."""
    return spark.read.schema(ALERTS).parquet(f"{table}/alerts").select("station_id", "empty_since", "alerted_at")
