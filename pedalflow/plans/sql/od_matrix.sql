-- od_matrix: DuckDB statement of the same result, over the raw tables as views.
SELECT start_station_name, end_station_name, count(*) AS trips FROM trip_rows
WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL GROUP BY 1, 2
