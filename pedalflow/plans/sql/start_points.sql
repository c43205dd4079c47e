-- start_points: DuckDB statement of the same result, over the raw tables as views.
SELECT start_lat AS lat, start_lng AS lon FROM trip_rows WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL
