-- station_downtime: DuckDB statement of the same result, over the raw tables as views.
WITH parsed AS (
    SELECT broker_time, msg_id, CASE WHEN json_valid(value) THEN value END AS v FROM status_messages
), statuses AS (
    SELECT json_extract_string(v, '$.station_id') AS station_id, epoch_us(broker_time) AS us, msg_id,
        TRY_CAST(json_extract_string(v, '$.num_bikes_available') AS INTEGER) AS bikes,
        TRY_CAST(json_extract_string(v, '$.num_docks_available') AS INTEGER) AS docks
    FROM parsed
), lasting AS (
    SELECT *, coalesce(lead(us) OVER (PARTITION BY station_id ORDER BY us, msg_id) - us, 0) / 60000000.0::DOUBLE AS minutes
    FROM statuses WHERE station_id IS NOT NULL
)
SELECT station_id, (max(us) - min(us)) / 60000000.0::DOUBLE AS observed_min,
    coalesce(sum(minutes) FILTER (bikes = 0), 0) AS empty_min, coalesce(sum(minutes) FILTER (docks = 0), 0) AS full_min
FROM lasting GROUP BY station_id
