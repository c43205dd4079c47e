"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from pedalflow.functions.names import clean_column_name, clean_column_names
from pedalflow.functions.stations import capacity_color, status_color, utilization_pct
from pedalflow.functions.time import (
    duration_min,
    epoch_seconds_to_date,
    minute_of,
    month_start,
    parse_trip_time,
    utc_hour,
    weekday_name,
    whole_seconds_between,
    whole_second_minutes,
)

__all__ = [
    "capacity_color",
    "clean_column_name",
    "clean_column_names",
    "duration_min",
    "epoch_seconds_to_date",
    "minute_of",
    "month_start",
    "parse_trip_time",
    "status_color",
    "utc_hour",
    "utilization_pct",
    "weekday_name",
    "whole_second_minutes",
    "whole_seconds_between",
]
