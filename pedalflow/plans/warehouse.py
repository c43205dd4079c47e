"""Star schema, gold tables and their refreshes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import warehouse as wh
from pedalflow.plans.common import state_dir, trip_rows, trips
from pedalflow.sinks import gold
from pedalflow.sinks.loads import staged_batches
from pedalflow.sinks.tables import replace_table, upsert_table
from pedalflow.sources.tables import trip_columns

#: Archives up to this month (exclusive) form the gold tables before a refresh.
REFRESH_CUTOFF_MONTH = "2024-04"


def dim_station(spark: SparkSession, data_dir: str, name: str = "dim_station") -> DataFrame:
    return replace_table(wh.dim_station(trips(spark, data_dir)), name)


def dim_date(spark: SparkSession, data_dir: str, name: str = "dim_date") -> DataFrame:
    return replace_table(wh.dim_date(trips(spark, data_dir)), name)


def dim_rideable_type(spark: SparkSession, data_dir: str, name: str = "dim_rideable_type") -> DataFrame:
    return replace_table(wh.dim_rideable_type(trips(spark, data_dir)), name)


def dim_member_type(spark: SparkSession, data_dir: str, name: str = "dim_member_type") -> DataFrame:
    return replace_table(wh.dim_member_type(trips(spark, data_dir)), name)


def fact_trips(spark: SparkSession, data_dir: str, name: str = "fact_trips") -> DataFrame:
    """The fact table, partitioned by start date."""
    facts = wh.fact_trips(trips(spark, data_dir))
    stored = replace_table(facts, name, partition_by=["start_time_id"])
    return stored.select(*facts.columns)


def gold_daily_trips(spark: SparkSession, data_dir: str, name: str = "agg_daily_trips") -> DataFrame:
    return replace_table(wh.agg_daily_trips(wh.fact_trips(trips(spark, data_dir))), name)


def gold_station_usage(spark: SparkSession, data_dir: str, name: str = "agg_station_usage") -> DataFrame:
    return replace_table(wh.agg_station_usage(wh.fact_trips(trips(spark, data_dir))), name)


def gold_hourly_usage(spark: SparkSession, data_dir: str, name: str = "agg_hourly_usage") -> DataFrame:
    t = trips(spark, data_dir)
    return replace_table(wh.agg_hourly_usage(wh.fact_trips(t), wh.dim_date(t)), name)


def _before_cutoff(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    return trip_columns(trip_rows(spark, data_dir).where(F.col("archive_month") < cutoff))


def refresh_daily_trips(spark: SparkSession, data_dir: str, day: date = date(2024, 3, 31),
                        cutoff: str = REFRESH_CUTOFF_MONTH, name: str = "agg_daily_trips") -> DataFrame:
    """Builds the daily gold table from the archives before ``cutoff``, then refreshes
    ``day`` from all trips by a NULL-safe upsert on (date_id, member_casual)."""
    replace_table(wh.agg_daily_trips(wh.fact_trips(_before_cutoff(spark, data_dir, cutoff))), name)
    lo = F.lit(day).cast("timestamp_ntz")
    hi = F.lit(day + timedelta(days=1)).cast("timestamp_ntz")
    day_trips = trips(spark, data_dir).where((F.col("started_at") >= lo) & (F.col("started_at") < hi))
    fresh = wh.agg_daily_trips(wh.fact_trips(day_trips))
    return upsert_table(fresh, name, ["date_id", "member_casual"], ["date_id", "member_casual"], profile=([], False))


def refresh_hourly_usage(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF_MONTH,
                         name: str = "agg_hourly_usage") -> DataFrame:
    """Builds the hourly gold table before ``cutoff``, then upserts the full
    recomputation on hour: counts are replaced, not added."""
    early = _before_cutoff(spark, data_dir, cutoff)
    replace_table(wh.agg_hourly_usage(wh.fact_trips(early), wh.dim_date(early)), name)
    t = trips(spark, data_dir)
    return upsert_table(wh.agg_hourly_usage(wh.fact_trips(t), wh.dim_date(t)), name, ["hour"], profile=([], False))


def refresh_station_usage(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF_MONTH,
                          name: str = "agg_station_usage") -> DataFrame:
    """Builds station usage before ``cutoff``, then upserts the full recomputation
    on start station id, compared NULL-safely."""
    replace_table(wh.agg_station_usage(wh.fact_trips(_before_cutoff(spark, data_dir, cutoff))), name)
    fresh = wh.agg_station_usage(wh.fact_trips(trips(spark, data_dir)))
    return upsert_table(fresh, name, ["start_station_id"], ["start_station_id"], profile=([], False))


def refresh_gold_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the archive months one after another, correcting all gold tables for late and re-filed rides.

    Returns the daily table; the hourly and the station table are stored next to it.
    """
    store = state_dir(spark, "gold_by_month", data_dir)
    with staged_batches(trip_rows(spark, data_dir), "archive_month") as (_, months):
        for _, rows in months:
            gold.add_months(rows, store)
    replace_table(gold.hourly_usage(spark, store), "refreshed_hourly_usage")
    replace_table(gold.station_usage(spark, store), "refreshed_station_usage")
    return replace_table(gold.daily_trips(spark, store), "refreshed_daily_trips")
