-- od_from_origin: DuckDB statement of the same result, over the raw tables as views.
SELECT end_station_name, count(*) AS trips FROM trip_rows
WHERE start_station_name = 'Central Transit Plaza / Concourse Level' AND end_station_name IS NOT NULL GROUP BY 1
