-- bikes_over_time: DuckDB statement of the same result, over the raw tables as views.
WITH h AS (
    SELECT
        CASE WHEN json_valid(value) THEN json_extract_string(value, '$.station_id') END AS station_id,
        CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.num_bikes_available') AS INTEGER) END AS num_bikes_available,
        CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.num_docks_available') AS INTEGER) END AS num_docks_available,
        CASE WHEN json_valid(value) THEN json_extract_string(value, '$.event_time') END AS event_time,
        date_trunc('minute', broker_time) AS ingest_time
    FROM status_messages
), hist AS (
    SELECT *,
        CASE WHEN num_bikes_available + num_docks_available > 0
             THEN 100.0::DOUBLE * num_bikes_available / (num_bikes_available + num_docks_available)
             ELSE 0.0::DOUBLE END AS utilization_pct
    FROM h
)
SELECT ingest_time, CAST(coalesce(sum(num_bikes_available), 0) AS BIGINT) AS total_bikes FROM hist GROUP BY 1
