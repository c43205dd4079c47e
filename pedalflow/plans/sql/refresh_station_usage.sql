-- refresh_station_usage: DuckDB statement of the same result, over the raw tables as views.
WITH initial AS (
    SELECT start_station_id, count(*) AS trips_started FROM trip_rows WHERE archive_month < '2024-04' GROUP BY 1
), fresh AS (
    SELECT start_station_id, count(*) AS trips_started FROM trip_rows GROUP BY 1
)
SELECT i.* FROM initial i
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.start_station_id IS NOT DISTINCT FROM i.start_station_id)
UNION ALL
SELECT * FROM fresh
