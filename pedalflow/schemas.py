"""Declared schemas of every input and stored table.

Schemas are fixed, never inferred: a column with gaps must not turn an id into
``31000.0`` and a bad timestamp must not change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: The 13 trip columns, in archive order.
TRIP_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("member_casual", T.StringType()),
    ]
)

#: The upsert key of the trips table.
TRIP_KEY = ["started_at", "start_station_id", "end_station_id", "rideable_type"]

#: The fields of a station status message that the history keeps.
STATION_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("num_bikes_available", T.IntegerType()),
        T.StructField("num_docks_available", T.IntegerType()),
        T.StructField("event_time", T.StringType()),
    ]
)

#: One station element of a status feed document (GBFS station_status).
STATUS_STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("num_bikes_available", T.LongType()),
        T.StructField("num_bikes_disabled", T.LongType()),
        T.StructField("num_docks_available", T.LongType()),
        T.StructField("num_docks_disabled", T.LongType()),
        T.StructField("num_ebikes_available", T.LongType()),
        T.StructField("num_scooters_available", T.LongType()),
        T.StructField("num_scooters_unavailable", T.LongType()),
        T.StructField("is_installed", T.LongType()),
        T.StructField("is_renting", T.LongType()),
        T.StructField("is_returning", T.LongType()),
        T.StructField("last_reported", T.LongType()),
        T.StructField(
            "vehicle_types_available",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("vehicle_type_id", T.StringType()),
                        T.StructField("count", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)

#: One station element of an information feed document (GBFS station_information).
INFO_STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("has_kiosk", T.BooleanType()),
        T.StructField("rental_methods", T.ArrayType(T.StringType())),
    ]
)


def feed_document_schema(station_schema: T.StructType) -> T.StructType:
    """A GBFS document: ``data.stations`` plus the top-level envelope fields."""
    return T.StructType(
        [
            T.StructField(
                "data",
                T.StructType([T.StructField("stations", T.ArrayType(station_schema))]),
            ),
            T.StructField("last_updated", T.LongType()),
            T.StructField("ttl", T.LongType()),
            T.StructField("version", T.StringType()),
        ]
    )


STATUS_DOCUMENT_SCHEMA = feed_document_schema(STATUS_STATION_SCHEMA)
INFO_DOCUMENT_SCHEMA = feed_document_schema(INFO_STATION_SCHEMA)

#: Columns of a daily station status export file, all text as read from CSV.
STATUS_ARCHIVE_COLUMNS = [
    "station_id",
    "last_updated",
    "num_bikes_available",
    "num_docks_available",
    "is_renting",
]
