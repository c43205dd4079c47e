-- refresh_hourly_usage: DuckDB statement of the same result, over the raw tables as views.
WITH initial AS (
    SELECT d.hour, count(*) AS total_trips
    FROM (SELECT CAST(started_at AS DATE) AS start_time_id FROM trip_rows WHERE archive_month < '2024-04') f
    JOIN (SELECT DISTINCT CAST(started_at AS DATE) AS date_id, hour(started_at) AS hour FROM trip_rows WHERE archive_month < '2024-04') d
      ON f.start_time_id = d.date_id GROUP BY 1
), fresh AS (
    SELECT d.hour, count(*) AS total_trips
    FROM (SELECT CAST(started_at AS DATE) AS start_time_id FROM trip_rows) f
    JOIN (SELECT DISTINCT CAST(started_at AS DATE) AS date_id, hour(started_at) AS hour FROM trip_rows) d
      ON f.start_time_id = d.date_id GROUP BY 1
)
SELECT i.* FROM initial i WHERE i.hour NOT IN (SELECT hour FROM fresh WHERE hour IS NOT NULL)
UNION ALL
SELECT * FROM fresh
