-- duration_by_bike_type: DuckDB statement of the same result, over the raw tables as views.
SELECT rideable_type, avg(date_diff('microsecond', started_at, ended_at) / 60000000.0) AS avg_duration_min FROM trip_rows WHERE rideable_type IS NOT NULL GROUP BY 1
