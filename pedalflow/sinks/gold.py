"""Gold tables kept right while archive months land, with late and re-filed rides.

The store keeps, for each archive month, its rides (one filing each) and the sums over
those of them that no later month files again.  The gold tables are totals of these sums.
A landing month writes its own rides and then the sums of the months that it changes.
Both are computed from the stored rides alone, never by adding to a figure, so a run that
failed halfway or is repeated ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.time import whole_second_minutes
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.session import path_exists
from pedalflow.sinks.tables import write_noting

RIDES = "ride_id string, date_id date, hour int, member_casual string, start_station_id string, minutes double, archive_month string"
SUMS = "grain string, date_id date, hour int, member_casual string, start_station_id string, trips long, minutes double, timed long, archive_month string"

#: The columns that each gold table counts rides by.
GRAINS = {"daily": ["date_id", "member_casual"], "hourly": ["date_id", "hour"], "station": ["start_station_id"]}


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _write_months(rows: DataFrame, path: str) -> list[str]:
    """Replaces the months that ``rows`` holds, which it returns, and leaves the others as they are."""
    return write_noting(rows, "archive_month", path, "overwrite")


def add_months(trips: DataFrame, store: str) -> None:
    """Adds all rows of one or more archive months to the ``store``, in any order of months.

    ``trips`` has the 13 trip columns and ``archive_month``.  Of a ride's rows in a month
    the greatest by these columns counts, NULL lowest.  A month that lands again must
    hold the rides that it held before.
    """
    spark = trips.sparkSession
    best = trips.groupBy("ride_id", "archive_month").agg(F.max(F.struct(*TRIP_COLUMNS)).alias("t"))
    landed = _write_months(best.select(
        "ride_id", F.to_date("t.started_at").alias("date_id"), F.hour("t.started_at").alias("hour"), "t.member_casual", "t.start_station_id",
        whole_second_minutes("t.started_at", "t.ended_at").alias("minutes"), "archive_month"), f"{store}/rides")
    if not landed:
        return
    rides = _read(spark, f"{store}/rides", RIDES)
    again = rides.where(F.col("archive_month").isin(landed)).select("ride_id")
    earlier = rides.where(F.col("archive_month") < max(landed)).join(again, "ride_id", "left_semi")
    changed = sorted({*landed, *(r[0] for r in earlier.select("archive_month").distinct().collect())})

    since = rides.where(F.col("archive_month") >= changed[0])
    columns = [c for c in rides.columns if c not in ("ride_id", "archive_month")]
    latest = since.groupBy("ride_id").agg(F.max(F.struct("archive_month", *columns)).alias("r")).select("r.*")
    grains = F.explode(F.array(*[F.struct(F.lit(name).alias("grain"), *[
        (F.col(c) if c in keys else F.lit(None).cast(rides.schema[c].dataType)).alias(c) for c in columns if c != "minutes"])
        for name, keys in GRAINS.items()]))
    sums = latest.where(F.col("archive_month").isin(changed)).select("archive_month", "minutes", grains.alias("g")).groupBy(
        "g.grain", "g.date_id", "g.hour", "g.member_casual", "g.start_station_id", "archive_month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("minutes").alias("minutes"), F.count("minutes").alias("timed"))
    # A month whose rides were all filed again keeps one row without trips, which replaces its old sums.
    none = spark.createDataFrame([(m,) for m in changed], "archive_month string").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in sums.schema if f.name != "archive_month"], "archive_month")
    _write_months(sums.unionByName(none), f"{store}/sums")


def _mean_minutes():
    """Rides last whole seconds, so their exact total makes the mean independent of the order of adding."""
    return F.round(F.sum("minutes") * 60) / (F.sum("timed") * 60)


def _totals(spark: SparkSession, store: str, grain: str) -> DataFrame:
    return _read(spark, f"{store}/sums", SUMS).where(F.col("grain") == grain).groupBy(*GRAINS[grain]).agg(
        F.sum("trips").alias("total_trips"), _mean_minutes().alias("avg_duration"))


def daily_trips(spark: SparkSession, store: str) -> DataFrame:
    """Rides and their mean minutes per start date and rider type."""
    return _totals(spark, store, "daily")


def station_usage(spark: SparkSession, store: str) -> DataFrame:
    """Rides started per start station id."""
    return _totals(spark, store, "station").select("start_station_id", F.col("total_trips").alias("trips_started"))


def hourly_usage(spark: SparkSession, store: str) -> DataFrame:
    """Per hour of day, all rides of the dates on which a ride started in that hour."""
    hours = _totals(spark, store, "hourly").where("date_id is not null")
    dates = hours.groupBy("date_id").agg(F.sum("total_trips").alias("n"))
    return hours.select("date_id", "hour").join(dates, "date_id").groupBy("hour").agg(F.sum("n").alias("total_trips"))
