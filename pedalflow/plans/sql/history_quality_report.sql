-- history_quality_report: DuckDB statement of the same result, over the raw tables as views.
WITH h AS (
    SELECT
        CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.num_bikes_available') AS INTEGER) END AS b,
        CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.num_docks_available') AS INTEGER) END AS d
    FROM status_messages
), c AS (
    SELECT count(*) AS row_count, count(*) FILTER (WHERE b < 0 OR d < 0) AS negative_counts FROM h
)
SELECT row_count, negative_counts, row_count > 0 AND negative_counts = 0 AS passed FROM c
