-- stream_outage_alerts: DuckDB statement of the same result, over the raw tables as views.
WITH parsed AS (
    SELECT broker_time, msg_id, CASE WHEN json_valid(value) THEN value END AS v FROM status_messages
), counts AS (
    SELECT json_extract_string(v, '$.station_id') AS station_id, broker_time, msg_id,
        TRY_CAST(json_extract_string(v, '$.num_bikes_available') AS INTEGER) AS n
    FROM parsed
), numbered AS (
    SELECT *, count(*) FILTER (n <> 0) OVER (PARTITION BY station_id ORDER BY broker_time, msg_id) AS outage
    FROM counts WHERE station_id IS NOT NULL AND n IS NOT NULL
), empty AS (
    SELECT station_id, broker_time, min(broker_time) OVER (PARTITION BY station_id, outage) AS empty_since FROM numbered WHERE n = 0
)
SELECT station_id, empty_since, min(broker_time) AS alerted_at FROM empty
WHERE broker_time >= empty_since + INTERVAL 30 MINUTE GROUP BY station_id, empty_since
