-- rider_type_split: DuckDB statement of the same result, over the raw tables as views.
SELECT member_casual AS user_type, count(*) AS count FROM trip_rows WHERE member_casual IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
