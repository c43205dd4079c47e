"""Trip analyses of the dashboards, the views and the OD pages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import nearest, quality, trip_stats
from pedalflow.operators import trips as trip_ops
from pedalflow.plans.common import table, trips
from pedalflow.sinks.tables import register_view, replace_table
from pedalflow.sources.feeds import newest_info_stations
from pedalflow.sources.tables import read_trips

#: The hub station of the city, the default of single-origin views.
HUB_STATION_NAME = "Central Transit Plaza / Concourse Level"


def trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.trip_kpis(trips(spark, data_dir))


def approx_trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.approx_trip_kpis(trips(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.overview_kpis(trips(spark, data_dir))


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.filter_domain(trips(spark, data_dir))


def trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.trips_by_day(trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.trips_by_hour(trips(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.trips_by_weekday(trips(spark, data_dir))


def rider_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.rider_type_split(trips(spark, data_dir))


def bike_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.bike_type_split(trips(spark, data_dir))


def duration_by_bike_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.duration_by_bike_type(trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return trip_stats.duration_histogram(trips(spark, data_dir), bins)


def start_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.start_density(trips(spark, data_dir))


def hourly_start_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.hourly_start_density(trips(spark, data_dir))


def hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.hourly_flows(trips(spark, data_dir))


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.od_matrix(trips(spark, data_dir))


def od_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.od_matrix_wide(trips(spark, data_dir))


def od_from_origin(spark: SparkSession, data_dir: str, origin: str = HUB_STATION_NAME) -> DataFrame:
    return trip_stats.od_from(trips(spark, data_dir), origin)


def start_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.start_points(trips(spark, data_dir))


def start_points_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.start_points(trips(spark, data_dir), by_hour=True)


def flow_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.flow_segments(trips(spark, data_dir))


def top_start_stations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return trip_stats.top_start_stations(trips(spark, data_dir), n)


def top_end_stations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return trip_stats.top_end_stations(trips(spark, data_dir), n)


def top_routes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return trip_stats.top_routes(trips(spark, data_dir), n)


def approx_top_routes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return trip_stats.approx_top_routes(trips(spark, data_dir), n)


def route_network(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return trip_stats.route_network(trips(spark, data_dir), n)


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.station_net_flow(trips(spark, data_dir))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stats.demand_features(trips(spark, data_dir))


def trip_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips(spark, data_dir).select("ride_id", "started_at", "ended_at")
    return trip_ops.with_time_fields(t).select(
        "ride_id", "started_at", "ended_at", "date", "hour", "month", "weekday", "duration_min")


def filter_trips(spark: SparkSession, data_dir: str,
                 rider_types: Sequence[str | None] = ("member", "casual"),
                 bike_types: Sequence[str | None] = ("classic_bike", "electric_bike", "docked_bike"),
                 start_date: date | None = date(2024, 1, 1), end_date: date | None = date(2024, 1, 31),
                 stations: Sequence[str | None] = ()) -> DataFrame:
    return trip_ops.filter_trips(trips(spark, data_dir), list(rider_types), list(bike_types),
                                 (start_date, end_date), list(stations))


def trips_for_years(spark: SparkSession, data_dir: str, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    return read_trips(spark, f"{data_dir.rstrip('/')}/trip_rows.parquet", years)


def monthly_metrics(spark: SparkSession, data_dir: str, view: str = "trips_monthly_metrics") -> DataFrame:
    """The monthly metrics view, registered under ``view``."""
    return register_view(trip_stats.monthly_metrics(trips(spark, data_dir)), view)


def station_popularity(spark: SparkSession, data_dir: str, view: str = "station_popularity") -> DataFrame:
    """The station popularity view, registered under ``view``."""
    return register_view(trip_stats.station_popularity(trips(spark, data_dir)), view)


def trips_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip gate's report; ``quality.check_trips`` raises on the same rules."""
    return quality.trips_quality_report(trips(spark, data_dir))

def trip_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme trip durations per bike type and rider type."""
    return trip_stats.duration_percentiles(trips(spark, data_dir))


def dashboard_breakdowns(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """All charts of the trip page for one filter, whose parameters are those of ``filter_trips``."""
    return trip_stats.dashboard_breakdowns(filter_trips(spark, data_dir, **chosen))


def trip_kpis_by_range(spark: SparkSession, data_dir: str,
                       ranges: Sequence[tuple[date, date]] = ((date(2023, 11, 1), date(2024, 4, 30)), (date(2024, 1, 1), date(2024, 1, 31)),
                                                              (date(2024, 3, 25), date(2024, 4, 7))),
                       name: str = "gold_daily_figures") -> DataFrame:
    """Headline figures of any ranges of dates, answered from the stored figures of each day."""
    daily = replace_table(trip_stats.daily_figures(trips(spark, data_dir)), name)
    return trip_stats.kpis_by_range(daily, spark.createDataFrame(list(ranges), "first_date date, last_date date"))


def dockless_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that started away from a dock, with the station nearest to their start."""
    stations = newest_info_stations(table(spark, data_dir, "info_feed")).select("station_id", "lat", F.col("lon").alias("lng"))
    started = trips(spark, data_dir).select("ride_id", "started_at", "start_station_id", "start_lat", "start_lng")
    return nearest.with_nearest_station(started, stations)
