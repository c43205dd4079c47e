-- gold_hourly_usage: DuckDB statement of the same result, over the raw tables as views.
WITH fact AS (SELECT CAST(started_at AS DATE) AS start_time_id FROM trip_rows),
dim AS (SELECT DISTINCT CAST(started_at AS DATE) AS date_id, hour(started_at) AS hour FROM trip_rows)
SELECT d.hour, count(*) AS total_trips FROM fact f JOIN dim d ON f.start_time_id = d.date_id GROUP BY 1
