-- refresh_daily_trips: DuckDB statement of the same result, over the raw tables as views.
WITH fact_all AS (
    SELECT archive_month, CAST(started_at AS DATE) AS start_time_id, member_casual,
        (CAST(floor(epoch_us(ended_at) / 1000000) AS BIGINT) - CAST(floor(epoch_us(started_at) / 1000000) AS BIGINT)) / 60.0 AS trip_duration_min
    FROM trip_rows
), initial AS (
    SELECT start_time_id AS date_id, member_casual, count(*) AS total_trips, avg(trip_duration_min) AS avg_duration
    FROM fact_all WHERE archive_month < '2024-04' GROUP BY 1, 2
), fresh AS (
    SELECT start_time_id AS date_id, member_casual, count(*) AS total_trips, avg(trip_duration_min) AS avg_duration
    FROM fact_all WHERE start_time_id = DATE '2024-03-31' GROUP BY 1, 2
)
SELECT i.* FROM initial i
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.date_id IS NOT DISTINCT FROM i.date_id
                  AND f.member_casual IS NOT DISTINCT FROM i.member_casual)
UNION ALL
SELECT * FROM fresh
