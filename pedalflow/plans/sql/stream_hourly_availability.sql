-- stream_hourly_availability: DuckDB statement of the same result, over the raw tables as views.
WITH parsed AS (
    SELECT broker_time, CASE WHEN json_valid(value) THEN value END AS v FROM status_messages
), messages AS (
    SELECT json_extract_string(v, '$.station_id') AS station_id,
        TRY_CAST(json_extract_string(v, '$.num_bikes_available') AS INTEGER) AS bikes,
        coalesce(TRY_CAST(json_extract_string(v, '$.event_time') AS TIMESTAMP), broker_time AT TIME ZONE 'UTC') AS seen_at
    FROM parsed
)
SELECT station_id, date_trunc('hour', seen_at) AT TIME ZONE 'UTC' AS hour, count(*) AS messages, avg(bikes) AS avg_bikes,
    count(*) FILTER (bikes = 0) AS empty_messages
FROM messages WHERE station_id IS NOT NULL AND bikes IS NOT NULL
GROUP BY ALL
