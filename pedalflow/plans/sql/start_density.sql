-- start_density: DuckDB statement of the same result, over the raw tables as views.
SELECT start_lat, start_lng, count(*) AS trips FROM trip_rows WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY 1, 2
