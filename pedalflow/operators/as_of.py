"""Station reports in time: the last one before a moment, how long each one held, and what an empty station costs.

All need a station's rows in order.  Rows are dealt out by station and hour, so a
station with a large share of all rows spreads over as many tasks as it has hours, in
one shuffle.  What one hour passes on to the next (its last report, its first time)
is a small row per station and hour, carried across hours on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.time import MICROS_PER_MINUTE, wall_clock_micros

HOUR = 3_600_000_000

#: Every time zone's hours begin on a quarter of an hour in UTC.
QUARTER = 900_000_000


def _hour(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(HOUR)).alias("hour")


def with_last_report(trips: DataFrame, reports: DataFrame, zone: str = "UTC") -> DataFrame:
    """Adds to each trip the last report of its start station at or before its start.

    ``reports`` holds ``station_id``, ``broker_time``, ``msg_id`` (the order of equal
    times), ``num_bikes_available`` and ``num_docks_available``; ``started_at`` is
    wall-clock time in ``zone``.  Adds ``reported_at``, ``bikes`` and ``docks``: NULL
    without an earlier report, station or start time.  Every trip is kept once.
    """
    report = F.struct(F.unix_micros("broker_time").alias("at"), "msg_id", F.col("broker_time").alias("reported_at"),
                      F.col("num_bikes_available").alias("bikes"), F.col("num_docks_available").alias("docks"))
    seen = reports.where("station_id is not null").select("station_id", report.alias("report"))
    seen = seen.select("station_id", F.col("report.at").alias("at"), "report", F.lit(None).cast(trips.schema).alias("trip"))
    asked = trips.select(F.col("start_station_id").alias("station_id"), wall_clock_micros("started_at", zone).alias("at"),
                         F.lit(None).cast(seen.schema["report"].dataType).alias("report"), F.struct("*").alias("trip"))
    can_match = F.col("station_id").isNotNull() & F.col("at").isNotNull()
    rows = seen.unionByName(asked.where(can_match)).withColumn("hour", _hour("at"))

    # Reports sort before trips of the same moment.
    in_order = Window.partitionBy("station_id", "hour").orderBy("at", F.col("trip").isNotNull(), "report.msg_id")
    found = rows.withColumn("last", F.last("report", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("trip is not null")
    earlier = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("station_id", "hour").agg(F.max("report").alias("report")).select(
        "station_id", "hour", F.last("report", ignorenulls=True).over(earlier).alias("carried"))
    # Dealt by hour again, or the join could bring all trips of a station into one task.
    carried = carried.repartition("station_id", "hour")
    matched = found.join(carried, ["station_id", "hour"]).select("trip", F.coalesce("last", "carried").alias("last"))
    loose = asked.where(~can_match).select("trip", F.col("report").alias("last"))
    return matched.unionByName(loose).select("trip.*", "last.reported_at", "last.bikes", "last.docks")


def downtime(statuses: DataFrame) -> DataFrame:
    """Minutes that each station was observed, stood empty and stood full.

    A status (``station_id``, ``broker_time``, ``msg_id`` and both counts) holds until the
    station's next one; the last one takes no time.  Only a count of 0 is empty or full.
    """
    rows = statuses.where("station_id is not null").select(
        "station_id", F.unix_micros("broker_time").alias("at"), "msg_id",
        *[F.coalesce(F.col(c) == 0, F.lit(False)).cast("long").alias(name)
          for name, c in (("empty", "num_bikes_available"), ("full", "num_docks_available"))]).withColumn("hour", _hour("at"))
    lasted = F.lead("at").over(Window.partitionBy("station_id", "hour").orderBy("at", "msg_id")) - F.col("at")
    hours = rows.withColumn("lasted", F.coalesce(lasted, F.lit(0))).groupBy("station_id", "hour").agg(
        F.min("at").alias("first"), F.max(F.struct("at", "msg_id", "empty", "full")).alias("last"),
        *[F.sum(F.col("lasted") * F.col(c)).alias(c) for c in ("empty", "full")])
    to_next = F.coalesce(F.lead("first").over(Window.partitionBy("station_id").orderBy("hour")) - F.col("last.at"), F.lit(0))
    minutes = lambda micros: micros / F.lit(float(MICROS_PER_MINUTE))
    return hours.withColumn("to_next", to_next).groupBy("station_id").agg(
        minutes(F.max("last.at") - F.min("first")).alias("observed_min"),
        *[minutes(F.sum(F.col(c) + F.col("to_next") * F.col(f"last.{c}"))).alias(f"{c}_min") for c in ("empty", "full")])


def _stock_minutes(statuses: DataFrame, zone: str) -> DataFrame:
    """``stocked_min`` and ``empty_min`` per station and hour of day in ``zone``.

    Only the last status of an hour can reach into others, so no more rows than
    stations times quarter hours are made where stations fell silent.
    """
    rows = statuses.select("station_id", F.unix_micros("broker_time").alias("at"), "msg_id",
                           F.col("num_bikes_available").alias("bikes")).withColumn("hour", _hour("at"))
    in_hour = Window.partitionBy("station_id", "hour").orderBy("at", "msg_id")
    firsts = rows.groupBy("station_id", "hour").agg(F.min("at").alias("first"))
    following = firsts.select("station_id", "hour", F.lead("first").over(Window.partitionBy("station_id").orderBy("hour")).alias("following"))
    spans = rows.withColumn("next", F.lead("at").over(in_hour)).join(following, ["station_id", "hour"]).select(
        "station_id", "at", F.coalesce("next", "following").alias("end"), "bikes").where("end > at and bikes >= 0")
    quarter = lambda micros: F.floor(micros / F.lit(QUARTER))
    cut = spans.withColumn("quarter", F.explode(F.sequence(quarter(F.col("at")), quarter(F.col("end") - 1))))
    lasted = F.least("end", (F.col("quarter") + 1) * QUARTER) - F.greatest("at", F.col("quarter") * QUARTER)
    clock = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.timestamp_add(
        "MINUTE", (F.col("quarter") * 15).cast("int"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    minutes = lambda state: F.coalesce(F.sum(F.when(state, lasted)), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))
    return cut.groupBy("station_id", F.hour(clock).alias("hour")).agg(
        minutes(F.col("bikes") > 0).alias("stocked_min"), minutes(F.col("bikes") == 0).alias("empty_min"))


def lost_trips(trips: DataFrame, statuses: DataFrame, zone: str = "UTC") -> DataFrame:
    """The trips that each station lost while it had no bikes, for all 24 hours of the day.

    Trips started per minute with bikes, times the minutes without: 0 for an hour in
    which the station never stood empty, NULL for one in which it only did.  A status
    holds until the station's next one, the last takes no time.  ``trips`` needs
    ``start_station_id`` and ``started_at``, wall-clock time in ``zone``; hours are taken there.
    """
    known = statuses.where("station_id is not null")
    stations = known.groupBy("station_id").agg(F.max("broker_time").alias("last_at"))
    started = with_last_report(trips.select("start_station_id", "started_at"), known, zone).where("bikes > 0")
    counted = started.withColumnRenamed("start_station_id", "station_id").join(stations, "station_id").where(
        "reported_at < last_at").groupBy("station_id", F.hour("started_at").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    every = stations.select("station_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    found = every.join(_stock_minutes(known, zone), ["station_id", "hour"], "left").join(
        counted, ["station_id", "hour"], "left").fillna(0)
    lost = F.when(F.col("empty_min") == 0, 0.0).when(F.col("stocked_min") > 0, F.col("trips") / F.col("stocked_min") * F.col("empty_min"))
    return found.withColumn("lost_trips", lost)
