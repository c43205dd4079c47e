-- top_end_stations: DuckDB statement of the same result, over the raw tables as views.
SELECT end_station_name AS station, count(*) AS trips FROM trip_rows WHERE end_station_name IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
