-- trips_by_day: DuckDB statement of the same result, over the raw tables as views.
SELECT CAST(started_at AS DATE) AS date, count(*) AS trips FROM trip_rows WHERE started_at IS NOT NULL GROUP BY 1
