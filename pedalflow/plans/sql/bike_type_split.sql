-- bike_type_split: DuckDB statement of the same result, over the raw tables as views.
SELECT rideable_type AS bike_type, count(*) AS count FROM trip_rows WHERE rideable_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
