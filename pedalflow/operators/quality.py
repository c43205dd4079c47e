"""Data quality gates: a report DataFrame, and a wrapper that raises on failure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.history import history_quality_report

# Failure texts of the trip gate, in report order.
EMPTY_TABLE = "Trip table is empty"
NULL_STARTED_AT = "Null started_at values found"
NULL_START_STATION = "Null start_station_id found"
BAD_DURATION = "Invalid trip durations"
FAILURE_PREFIX = "DATA QUALITY FAILED: "


class DataQualityError(RuntimeError):
    """Raised when a quality gate fails; the message lists every failed rule."""


def trips_quality_report(trips: DataFrame) -> DataFrame:
    """Four rules in one pass: not empty, no NULL start time, no NULL start
    station id, no ``ended_at <= started_at`` (a NULL time passes)."""
    counts = trips.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("started_at").isNull()).alias("null_started_at"),
        F.count_if(F.col("start_station_id").isNull()).alias("null_start_station_id"),
        F.count_if(F.coalesce(F.col("ended_at") <= F.col("started_at"), F.lit(False))).alias("bad_duration"),
    )
    failures = F.concat_ws(" | ", F.array_compact(F.array(
        F.when(F.col("row_count") == 0, F.lit(EMPTY_TABLE)),
        F.when(F.col("null_started_at") > 0, F.lit(NULL_STARTED_AT)),
        F.when(F.col("null_start_station_id") > 0, F.lit(NULL_START_STATION)),
        F.when(F.col("bad_duration") > 0, F.lit(BAD_DURATION)),
    )))
    passed = ((F.col("row_count") > 0) & (F.col("null_started_at") == 0)
              & (F.col("null_start_station_id") == 0) & (F.col("bad_duration") == 0))
    return counts.select(
        "*", passed.alias("passed"),
        F.when(~passed, F.concat(F.lit(FAILURE_PREFIX), failures)).alias("message"))


def check_trips(trips: DataFrame) -> DataFrame:
    """Runs the trip gate; raises ``DataQualityError`` with every failure, else returns the report."""
    report = trips_quality_report(trips)
    row = report.first()
    if not row["passed"]:
        raise DataQualityError(row["message"])
    return report


def check_history(history: DataFrame) -> DataFrame:
    """Runs the history gate: fails when empty or when a count is negative."""
    report = history_quality_report(history)
    row = report.first()
    if not row["passed"]:
        if row["row_count"] == 0:
            raise DataQualityError("station history is empty")
        raise DataQualityError(f"{row['negative_counts']} history rows have negative counts")
    return report
