-- overview_kpis: DuckDB statement of the same result, over the raw tables as views.
SELECT count(*) AS total_trips,
    count(DISTINCT start_station_name) AS stations,
    round(avg(date_diff('microsecond', started_at, ended_at) / 60000000.0), 2) AS avg_duration_min,
    count(DISTINCT rideable_type) AS bike_types
FROM trip_rows
