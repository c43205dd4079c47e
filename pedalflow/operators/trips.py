"""Row-level trip transformations: calendar fields, filters and point lists.

Every function takes a trips DataFrame (the 13 trip columns, possibly more)
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.time import (
    duration_min,
    parse_trip_time,
    weekday_name,
)
from pedalflow.schemas import TRIP_COLUMNS

# Weekend day names and rush hours of the demand features.
WEEKEND_DAYS = ["Saturday", "Sunday"]
RUSH_HOURS = [7, 8, 9, 16, 17, 18]


def with_time_fields(trips: DataFrame) -> DataFrame:
    """Adds ``date``, ``hour``, ``month``, ``weekday`` and exact ``duration_min``."""
    return trips.select(
        "*",
        F.to_date("started_at").alias("date"),
        F.hour("started_at").alias("hour"),
        F.month("started_at").alias("month"),
        weekday_name("started_at").alias("weekday"),
        duration_min().alias("duration_min"),
    )


def with_trip_date(trips: DataFrame) -> DataFrame:
    """Adds ``trip_date``, the calendar date of ``started_at``."""
    return trips.withColumn("trip_date", F.to_date("started_at"))


def with_year_month(trips: DataFrame) -> DataFrame:
    """Adds integer ``year`` and ``month`` of ``started_at`` (NULL stays NULL)."""
    return trips.withColumn("year", F.year("started_at")).withColumn("month", F.month("started_at"))


def with_staging_partition(trips: DataFrame, run_date: date | Column) -> DataFrame:
    """Text ``year`` and two-digit ``month`` of ``started_at``, else of the run's date (one for all rows, or a column)."""
    other = run_date if isinstance(run_date, Column) else F.lit(run_date)
    part = lambda pattern: F.coalesce(F.date_format("started_at", pattern), F.date_format(other, pattern))
    return trips.withColumn("year", part("yyyy")).withColumn("month", part("MM"))


def coerce_trips(df: DataFrame) -> DataFrame:
    """Types text trip columns: times parsed (bad values NULL), ids and names text,
    coordinates doubles.  Columns that are absent are skipped."""
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in ("started_at", "ended_at"):
            out.append((c if _is_timestamp(df, name) else parse_trip_time(c.cast("string"))).alias(name))
        elif name.endswith(("_lat", "_lng")):
            out.append(c.try_cast("double").alias(name))
        elif name.endswith(("_station_id", "_station_name")):
            out.append(F.nullif(c.cast("string"), F.lit("")).alias(name))
        else:
            out.append(c)
    return df.select(*out)


def _is_timestamp(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("timestamp", "timestamp_ntz")


def with_demand_features(df: DataFrame, weekday: str = "weekday", hour: str = "hour") -> DataFrame:
    """0/1 ``is_weekend`` (Saturday, Sunday) and ``rush_hour`` (7-9, 16-18); NULL gives 0."""
    return df.withColumn(
        "is_weekend", F.when(F.col(weekday).isin(WEEKEND_DAYS), 1).otherwise(0)
    ).withColumn("rush_hour", F.when(F.col(hour).isin(RUSH_HOURS), 1).otherwise(0))


def _in_list(c: Column, values: Sequence) -> Column:
    """Filter ``c IN values`` where a listed NULL matches NULL; an empty list matches nothing.

    Meant for ``where``: a NULL result drops the row like false, and the plain
    ``IN`` / ``IS NULL`` form reaches the Parquet reader as a pushed filter.
    """
    present = [v for v in values if v is not None]
    cond = c.isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | c.isNull()
    return cond


def filter_trips(trips: DataFrame, rider_types: Sequence[str | None],
                 bike_types: Sequence[str | None], dates: tuple[date | None, date | None] = (None, None),
                 stations: Sequence[str | None] = ()) -> DataFrame:
    """Dashboard filter: rider types AND bike types AND an inclusive date range
    (only when both ends are given) AND start station names (only when listed).

    The date range is also written as a bound on ``started_at`` itself so the
    Parquet scan can skip row groups.
    """
    cond = _in_list(F.col("member_casual"), rider_types) & _in_list(F.col("rideable_type"), bike_types)
    start, end = dates
    if start is not None and end is not None:
        lo = F.lit(start).cast("timestamp_ntz")
        hi = F.date_add(F.lit(end), 1).cast("timestamp_ntz")
        cond = cond & (F.col("started_at") >= lo) & (F.col("started_at") < hi)
    if len(stations) > 0:
        cond = cond & _in_list(F.col("start_station_name"), stations)
    return trips.where(cond)


def start_points(trips: DataFrame, by_hour: bool = False) -> DataFrame:
    """``(lat, lon)`` of each trip with both start coordinates.

    With ``by_hour`` every trip is kept, NULLs included, with its start ``hour``.
    """
    if by_hour:
        return trips.select(
            F.hour("started_at").alias("hour"),
            F.col("start_lat").alias("lat"),
            F.col("start_lng").alias("lon"),
        )
    return trips.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()).select(
        F.col("start_lat").alias("lat"), F.col("start_lng").alias("lon")
    )


def flow_segments(trips: DataFrame) -> DataFrame:
    """The four coordinates of every trip that has all four."""
    cols = ["start_lat", "start_lng", "end_lat", "end_lng"]
    return trips.select(*cols).dropna(how="any", subset=cols)


def only_trip_columns(df: DataFrame) -> DataFrame:
    return df.select(*TRIP_COLUMNS)
