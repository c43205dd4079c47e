-- trips_by_hour: DuckDB statement of the same result, over the raw tables as views.
SELECT hour(started_at) AS hour, count(*) AS trips FROM trip_rows WHERE started_at IS NOT NULL GROUP BY 1
