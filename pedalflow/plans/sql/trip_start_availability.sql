-- trip_start_availability: DuckDB statement of the same result, over the raw tables as views.
WITH parsed AS (
    SELECT broker_time, msg_id, CASE WHEN json_valid(value) THEN value END AS v FROM status_messages
), reports AS (
    SELECT json_extract_string(v, '$.station_id') AS station_id, broker_time, msg_id,
        TRY_CAST(json_extract_string(v, '$.num_bikes_available') AS INTEGER) AS bikes,
        TRY_CAST(json_extract_string(v, '$.num_docks_available') AS INTEGER) AS docks
    FROM parsed
), kept AS (
    SELECT station_id, broker_time, arg_max(bikes, msg_id) AS bikes, arg_max(struct_pack(d := docks), msg_id).d AS docks
    FROM reports WHERE station_id IS NOT NULL AND bikes IS NOT NULL GROUP BY station_id, broker_time
)
SELECT t.ride_id, t.start_station_id, t.started_at, r.broker_time AS reported_at, r.bikes, r.docks
FROM trip_rows t ASOF LEFT JOIN kept r
  ON t.start_station_id = r.station_id AND t.started_at >= r.broker_time AT TIME ZONE 'UTC'
