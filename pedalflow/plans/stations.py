"""Station history, outage and live board analyses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.operators import as_of, board, history as hist, rhythms
from pedalflow.operators import station_versions as versions
from pedalflow.plans.common import history, table, trips
from pedalflow.sinks.tables import replace_table
from pedalflow.sources import feeds
from pedalflow.sources.json import is_valid, parse_object

#: The hub station, the default of single-station views.
HUB_STATION_ID = "15000"
HUB_STATION_NAME = "Central Transit Plaza / Concourse Level"


def history_from_messages(spark: SparkSession, data_dir: str, name: str = "station_history") -> DataFrame:
    """Batch replay of the message stream, written as the station history table."""
    return replace_table(history(spark, data_dir), name)


def station_utilization(spark: SparkSession, data_dir: str, name: str = "utilization") -> DataFrame:
    return replace_table(hist.station_utilization(history(spark, data_dir)), name)


def peak_hours(spark: SparkSession, data_dir: str, name: str = "peak_hours") -> DataFrame:
    return replace_table(hist.peak_hours(history(spark, data_dir)), name)


def station_outages(spark: SparkSession, data_dir: str, name: str = "outages") -> DataFrame:
    return replace_table(hist.station_outages(history(spark, data_dir)), name)


def top_outage_stations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return hist.top_outage_stations(history(spark, data_dir), n)


def bikes_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.bikes_over_time(history(spark, data_dir))


def utilization_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.utilization_over_time(history(spark, data_dir))


def station_peak_hours(spark: SparkSession, data_dir: str, station: str = HUB_STATION_ID) -> DataFrame:
    return hist.station_peak_hours(history(spark, data_dir), station)


def station_series(spark: SparkSession, data_dir: str, station: str = HUB_STATION_ID) -> DataFrame:
    return hist.station_series(history(spark, data_dir), station)


def down_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = hist.with_down_count(history(spark, data_dir))
    return rows.select("station_id", "ingest_time", "event_time", "num_bikes_available",
                       "is_down", "down_duration")


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.latest_status(history(spark, data_dir), [
        "num_bikes_available", "num_docks_available", "event_time", "ingest_time", "utilization_pct"])


def current_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.current_outages(history(spark, data_dir))


def snapshot_as_of(spark: SparkSession, data_dir: str,
                   at: datetime = datetime(2024, 3, 7, 12, 0, 0, tzinfo=timezone.utc)) -> DataFrame:
    return hist.snapshot_as_of(history(spark, data_dir), at)


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.outage_episodes(history(spark, data_dir))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history gate's report; ``quality.check_history`` raises on the same rules."""
    return hist.history_quality_report(history(spark, data_dir))


def info_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station list of every fetched information document."""
    stations = feeds.info_stations(table(spark, data_dir, "info_feed"), keep=["doc_id"])
    return stations.select("doc_id", "station_id", "name", "short_name", "capacity", "lat", "lon")


def station_board(spark: SparkSession, data_dir: str) -> DataFrame:
    info = feeds.newest_info_stations(table(spark, data_dir, "info_feed"))
    status = feeds.newest_status_stations(table(spark, data_dir, "status_feed"))
    return board.station_board(info, status)


def selected_stations(spark: SparkSession, data_dir: str,
                      names: Sequence[str] = (HUB_STATION_NAME,)) -> DataFrame:
    """The live board's rows of the stations that a user picked by name."""
    return board.select_stations(station_board(spark, data_dir), names)


def board_summary(spark: SparkSession, data_dir: str,
                  names: Sequence[str] = (HUB_STATION_NAME,)) -> DataFrame:
    return board.board_summary(station_board(spark, data_dir), list(names))


def board_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    info = feeds.newest_info_stations(table(spark, data_dir, "info_feed"))
    return board.board_from_history(history(spark, data_dir), info)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status messages with the fields of their JSON value; broken JSON gives NULL fields."""
    fields = "station_id string, num_bikes_available int, num_docks_available int, last_reported long"
    parsed = table(spark, data_dir, "status_messages").select(
        "msg_id", "broker_time", parse_object(F.col("value"), T.StructType.fromDDL(fields)).alias("m"))
    return parsed.select("msg_id", "broker_time", *[F.when(is_valid(F.col("m")), F.col(f"m.{c}")).alias(c) for c in (
        "station_id", "num_bikes_available", "num_docks_available", "last_reported")])


def station_status_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stale the reports of each station are, to find stations that stopped reporting."""
    return hist.status_staleness(_messages(spark, data_dir))


def station_rebalancing_need(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Stations and hours of day at which bikes or docks run out while trips drain them."""
    return hist.rebalancing_need(_messages(spark, data_dir), table(spark, data_dir, "trip_rows"), zone)


def trip_start_availability(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """What riders found: the bikes and docks that each trip's start station last reported before it."""
    started = trips(spark, data_dir).select("ride_id", "start_station_id", "started_at")
    reports = _messages(spark, data_dir).where("num_bikes_available is not null")
    return as_of.with_last_report(started, reports, zone)


def station_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes that each station stood without bikes or without docks."""
    return as_of.downtime(_messages(spark, data_dir))


def lost_trips(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Where more bikes would pay off: the trips each station lost while empty, by hour of day."""
    return as_of.lost_trips(trips(spark, data_dir), _messages(spark, data_dir), zone)


def dim_station_versions(spark: SparkSession, data_dir: str, name: str = "dim_station_versions") -> DataFrame:
    """The station dimension with history, so that old trips meet the station as it was."""
    return replace_table(versions.station_versions(table(spark, data_dir, "info_feed")), name)


def station_rhythms(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42, report: str = "station_group_rhythms") -> DataFrame:
    """Groups of stations that run empty at the same hours; writes each group's mean fill per hour to ``report``."""
    found = replace_table(rhythms.station_rhythms(_messages(spark, data_dir)), "station_hourly_fill")  # messages are read once
    grouped = rhythms.rhythm_groups(found, k, seed)
    replace_table(rhythms.group_rhythms(grouped), report)
    return grouped.select("station_id", "station_group")
