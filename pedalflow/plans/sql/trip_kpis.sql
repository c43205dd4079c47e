-- trip_kpis: DuckDB statement of the same result, over the raw tables as views.
SELECT count(*) AS total_trips,
    round(avg(date_diff('microsecond', started_at, ended_at) / 60000000.0), 2) AS avg_duration_min,
    count(DISTINCT start_station_name) AS stations,
    count(DISTINCT ride_id) AS unique_rides
FROM trip_rows
