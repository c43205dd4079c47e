-- trips_by_weekday: DuckDB statement of the same result, over the raw tables as views.
SELECT dayname(started_at) AS weekday, count(*) AS trips FROM trip_rows WHERE started_at IS NOT NULL GROUP BY 1 ORDER BY 1
