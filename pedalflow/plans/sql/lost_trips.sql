-- lost_trips: DuckDB statement of the same result, over the raw tables as views.
WITH parsed AS (
    SELECT broker_time AT TIME ZONE 'UTC' AS began, msg_id, CASE WHEN json_valid(value) THEN value END AS v FROM status_messages
), statuses AS (
    SELECT json_extract_string(v, '$.station_id') AS station_id, began, msg_id,
        TRY_CAST(json_extract_string(v, '$.num_bikes_available') AS INTEGER) AS bikes
    FROM parsed
), lasting AS (
    SELECT *, lead(began) OVER (PARTITION BY station_id ORDER BY began, msg_id) AS until FROM statuses WHERE station_id IS NOT NULL
), pieces AS (
    SELECT *, unnest(generate_series(date_trunc('hour', began), until, INTERVAL 1 HOUR)) AS h FROM lasting WHERE until > began
), minutes AS (
    SELECT station_id, hour(h) AS hour, bikes,
        (epoch_us(least(until, h + INTERVAL 1 HOUR)) - epoch_us(greatest(began, h))) / 60000000.0::DOUBLE AS m
    FROM pieces
), stock AS (
    SELECT station_id, hour, sum(m) FILTER (bikes > 0) AS stocked, sum(m) FILTER (bikes = 0) AS empty FROM minutes GROUP BY ALL
), started AS (
    SELECT l.station_id, hour(t.started_at) AS hour, count(*) AS trips FROM trip_rows t JOIN lasting l
      ON t.start_station_id = l.station_id AND t.started_at >= l.began AND t.started_at < l.until AND l.bikes > 0
    GROUP BY ALL
), every AS (
    SELECT station_id, unnest(range(24)) AS hour FROM (SELECT DISTINCT station_id FROM lasting)
), found AS (
    SELECT station_id, hour, coalesce(stocked, 0) AS stocked_min, coalesce(empty, 0) AS empty_min, coalesce(trips, 0) AS trips
    FROM every LEFT JOIN stock USING (station_id, hour) LEFT JOIN started USING (station_id, hour)
)
SELECT *, CASE WHEN empty_min = 0 THEN 0.0::DOUBLE WHEN stocked_min > 0 THEN trips / stocked_min * empty_min END AS lost_trips FROM found
