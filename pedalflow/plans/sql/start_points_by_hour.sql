-- start_points_by_hour: DuckDB statement of the same result, over the raw tables as views.
SELECT hour(started_at) AS hour, start_lat AS lat, start_lng AS lon FROM trip_rows
