-- route_network: DuckDB statement of the same result, over the raw tables as views.
WITH top AS (
    SELECT start_station_name AS a, end_station_name AS b, count(*) AS trip_count FROM trip_rows
    WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 50
)
SELECT least(a, b) AS station_a, greatest(a, b) AS station_b, CAST(sum(trip_count) AS BIGINT) AS weight FROM top GROUP BY 1, 2
