-- board_from_history: DuckDB statement of the same result, over the raw tables as views.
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
, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id
        ORDER BY ingest_time DESC NULLS LAST, event_time DESC NULLS LAST,
                 num_bikes_available DESC NULLS LAST, num_docks_available DESC NULLS LAST) AS rn
    FROM hist WHERE station_id IS NOT NULL
), latest AS (SELECT * FROM ranked WHERE rn = 1)
, info_doc AS (
    SELECT body FROM info_feed
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    ORDER BY TRY_CAST(json_extract_string(body, '$.last_updated') AS BIGINT) DESC NULLS LAST, doc_id DESC
    LIMIT 1
), info_el AS (
    SELECT unnest(json_extract(body, '$.data.stations[*]')) AS s FROM info_doc
),
info AS (SELECT json_extract_string(s, '$.station_id') AS station_id,
        json_extract_string(s, '$.name') AS name,
        json_extract_string(s, '$.short_name') AS short_name,
        TRY_CAST(json_extract_string(s, '$.capacity') AS INTEGER) AS capacity,
        TRY_CAST(json_extract_string(s, '$.lat') AS DOUBLE) AS lat,
        TRY_CAST(json_extract_string(s, '$.lon') AS DOUBLE) AS lon FROM info_el)
SELECT l.station_id, i.name, i.lat, i.lon, l.num_bikes_available, l.ingest_time,
    CASE WHEN l.num_bikes_available = 0 THEN 'red' ELSE 'green' END AS status_color
FROM latest l LEFT JOIN info i ON l.station_id = i.station_id
