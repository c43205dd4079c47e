-- hourly_flows: DuckDB statement of the same result, over the raw tables as views.
SELECT hour(started_at) AS hour, start_lat, start_lng, end_lat, end_lng, count(*) AS trip_count FROM trip_rows
WHERE started_at IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
