-- dim_member_type: DuckDB statement of the same result, over the raw tables as views.
SELECT DISTINCT member_casual FROM trip_rows
