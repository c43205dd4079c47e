-- trip_time_fields: DuckDB statement of the same result, over the raw tables as views.
SELECT ride_id, started_at, ended_at, CAST(started_at AS DATE) AS date, hour(started_at) AS hour,
    month(started_at) AS month, dayname(started_at) AS weekday, date_diff('microsecond', started_at, ended_at) / 60000000.0 AS duration_min
FROM trip_rows
