-- flow_segments: DuckDB statement of the same result, over the raw tables as views.
SELECT start_lat, start_lng, end_lat, end_lng FROM trip_rows
WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
