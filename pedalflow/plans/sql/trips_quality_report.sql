-- trips_quality_report: DuckDB statement of the same result, over the raw tables as views.
WITH c AS (
    SELECT count(*) AS row_count,
        count(*) FILTER (WHERE started_at IS NULL) AS null_started_at,
        count(*) FILTER (WHERE start_station_id IS NULL) AS null_start_station_id,
        count(*) FILTER (WHERE ended_at <= started_at) AS bad_duration
    FROM trip_rows
)
SELECT *,
    row_count > 0 AND null_started_at = 0 AND null_start_station_id = 0 AND bad_duration = 0 AS passed,
    CASE WHEN NOT (row_count > 0 AND null_started_at = 0 AND null_start_station_id = 0 AND bad_duration = 0)
         THEN 'DATA QUALITY FAILED: ' || array_to_string(list_filter([
            CASE WHEN row_count = 0 THEN 'Trip table is empty' END,
            CASE WHEN null_started_at > 0 THEN 'Null started_at values found' END,
            CASE WHEN null_start_station_id > 0 THEN 'Null start_station_id found' END,
            CASE WHEN bad_duration > 0 THEN 'Invalid trip durations' END], lambda x: x IS NOT NULL), ' | ')
    END AS message
FROM c
