-- trips_for_years: DuckDB statement of the same result, over the raw tables as views.
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
FROM trip_rows WHERE year(started_at) IN (2023, 2024)
