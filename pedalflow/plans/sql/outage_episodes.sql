-- outage_episodes: DuckDB statement of the same result, over the raw tables as views.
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
, ordered AS (
    SELECT station_id, num_bikes_available,
        lag(num_bikes_available) OVER (
            PARTITION BY station_id
            ORDER BY ingest_time ASC NULLS FIRST, event_time ASC NULLS FIRST,
                     num_bikes_available ASC NULLS FIRST, num_docks_available ASC NULLS FIRST) AS prev
    FROM hist WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
)
SELECT station_id,
    count(*) FILTER (WHERE num_bikes_available = 0 AND (prev IS NULL OR prev <> 0)) AS episodes,
    count(*) FILTER (WHERE num_bikes_available = 0) AS down_rows
FROM ordered GROUP BY 1 HAVING count(*) FILTER (WHERE num_bikes_available = 0) > 0
