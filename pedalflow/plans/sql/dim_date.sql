-- dim_date: DuckDB statement of the same result, over the raw tables as views.
SELECT DISTINCT CAST(started_at AS DATE) AS date_id, year(started_at) AS year, month(started_at) AS month,
    day(started_at) AS day, dayname(started_at) AS weekday, hour(started_at) AS hour
FROM trip_rows
