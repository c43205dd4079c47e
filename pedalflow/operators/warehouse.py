"""Star schema and gold tables over the trips.

The date dimension has the grain (date, hour) of trip starts, while the fact
table keys trips by date only.  The hourly gold table joins the two on the
date alone, so each hour gets every trip of each day on which that hour saw a
start.  That result is kept as the table defines it; ``trips_by_hour`` is the
true count per start hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.time import weekday_name, whole_second_minutes
from pedalflow.operators.joins import join_small


def dim_station(trips: DataFrame) -> DataFrame:
    """One row per station id seen at either end, with the greatest (name, lat, lng).

    Both ends are unioned and reduced with ``max(struct)``, which is partially
    aggregated in every task (NULL lowest, names compared by bytes).
    """
    ends = trips.select(
        F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name"),
        F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"),
    ).unionByName(trips.select(
        F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("station_name"),
        F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng"),
    ))
    best = (ends.where(F.col("station_id").isNotNull()).groupBy("station_id")
            .agg(F.max(F.struct("station_name", "lat", "lng")).alias("s")))
    return best.select("station_id", "s.station_name", "s.lat", "s.lng")


def dim_date(trips: DataFrame) -> DataFrame:
    """Distinct (date_id, year, month, day, weekday, hour) of trip starts."""
    s = F.col("started_at")
    return trips.select(
        F.to_date(s).alias("date_id"), F.year(s).alias("year"), F.month(s).alias("month"),
        F.dayofmonth(s).alias("day"), weekday_name(s).alias("weekday"), F.hour(s).alias("hour"),
    ).distinct()


def dim_rideable_type(trips: DataFrame) -> DataFrame:
    """Distinct bike types, NULL included."""
    return trips.select("rideable_type").distinct()


def dim_member_type(trips: DataFrame) -> DataFrame:
    """Distinct rider types, NULL included."""
    return trips.select("member_casual").distinct()


def fact_trips(trips: DataFrame) -> DataFrame:
    """Trip facts: date keys of both ends and minutes between whole epoch seconds."""
    return trips.select(
        "ride_id",
        F.to_date("started_at").alias("start_time_id"),
        F.to_date("ended_at").alias("end_time_id"),
        "rideable_type", "member_casual", "start_station_id", "end_station_id",
        whole_second_minutes("started_at", "ended_at").alias("trip_duration_min"),
        "start_lat", "start_lng", "end_lat", "end_lng",
    )


def agg_daily_trips(fact: DataFrame) -> DataFrame:
    """Per (start date, rider type): trips and mean duration; NULL keys are groups."""
    return fact.groupBy(F.col("start_time_id").alias("date_id"), "member_casual").agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("trip_duration_min").alias("avg_duration"))


def agg_station_usage(fact: DataFrame) -> DataFrame:
    """Trips started per start station id; NULL is its own row."""
    return fact.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("trips_started"))


def join_date(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trip facts INNER JOIN the date dimension ON ``start_time_id = date_id``.

    The dimension has one row per date and hour, so every trip repeats once
    per active hour of its start day.  The dimension holds at most 24 rows per
    day; it is broadcast when its row count allows, else both sides shuffle.
    """
    return join_small(fact, dates, fact["start_time_id"] == dates["date_id"], "inner")


def agg_hourly_usage(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of fact JOIN dim_date ON start_time_id = date_id, counted per hour.

    Facts are counted per date before the join, so the join sees one row per
    date on one side instead of one per trip; the totals equal counting the
    rows of the joined trips per hour.
    """
    per_day = (fact.where(F.col("start_time_id").isNotNull())
               .groupBy("start_time_id").agg(F.count(F.lit(1)).alias("n")))
    hours = dates.where(F.col("date_id").isNotNull()).select("date_id", "hour")
    return join_date(per_day, hours).groupBy("hour").agg(F.sum("n").cast("bigint").alias("total_trips"))
