"""The live station board: newest information joined with newest status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.stations import capacity_color, status_color
from pedalflow.operators.history import latest_status
from pedalflow.operators.joins import join_small


def station_board(info: DataFrame, status: DataFrame) -> DataFrame:
    """Information stations LEFT JOIN status stations on ``station_id``.

    Stations without a status keep NULL status columns; NULL ids match
    nothing.  ``last_reported`` becomes an instant; ``color`` is the capacity
    colour.  Both sides hold one document's stations, so the status side is
    broadcast after a size check.
    """
    st = status.select(
        "station_id", "num_bikes_available", "num_docks_available", "is_renting",
        F.timestamp_seconds("last_reported").alias("last_reported"),
    ).where(F.col("station_id").isNotNull())
    inf = info.select("station_id", "name", "short_name", "capacity", "lat", "lon")
    joined = join_small(inf, st, "station_id", "left")
    return joined.select(
        "station_id", "name", "short_name", "capacity", "lat", "lon",
        "num_bikes_available", "num_docks_available", "is_renting", "last_reported",
        capacity_color("capacity").alias("color"),
    )


def is_selected(names: Sequence[str]) -> Column:
    """Whether a board row's ``name`` is listed."""
    return F.col("name").isin(list(names)) if names else F.lit(False)


def select_stations(board: DataFrame, names: Sequence[str]) -> DataFrame:
    """The board rows of the selected stations."""
    return board.where(is_selected(names))


def board_summary(board: DataFrame, names: Sequence[str]) -> DataFrame:
    """Active stations (every board row, whatever ``is_renting`` says), plus the latest
    report and mean position of the selected stations (NULL when none is selected)."""
    chosen = is_selected(names)
    return board.agg(
        F.count(F.lit(1)).alias("active_stations"),
        F.max(F.when(chosen, F.col("last_reported"))).alias("latest_report"),
        F.avg(F.when(chosen, F.col("lat"))).alias("mean_lat"),
        F.avg(F.when(chosen, F.col("lon"))).alias("mean_lon"),
    )


def board_from_history(history: DataFrame, info: DataFrame) -> DataFrame:
    """Each station's latest streamed status with name and position, coloured by emptiness."""
    latest = latest_status(history, ["num_bikes_available", "ingest_time"])
    inf = info.where(F.col("station_id").isNotNull()).select("station_id", "name", "lat", "lon")
    joined = join_small(latest, inf, "station_id", "left")
    return joined.select("station_id", "name", "lat", "lon", "num_bikes_available", "ingest_time",
                         status_color().alias("status_color"))
