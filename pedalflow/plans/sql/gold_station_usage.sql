-- gold_station_usage: DuckDB statement of the same result, over the raw tables as views.
SELECT start_station_id, count(*) AS trips_started FROM trip_rows GROUP BY 1
