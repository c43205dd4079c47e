-- fact_trips: DuckDB statement of the same result, over the raw tables as views.
SELECT ride_id, CAST(started_at AS DATE) AS start_time_id, CAST(ended_at AS DATE) AS end_time_id,
    rideable_type, member_casual, start_station_id, end_station_id,
    (CAST(floor(epoch_us(ended_at) / 1000000) AS BIGINT) - CAST(floor(epoch_us(started_at) / 1000000) AS BIGINT)) / 60.0 AS trip_duration_min,
    start_lat, start_lng, end_lat, end_lng
FROM trip_rows
