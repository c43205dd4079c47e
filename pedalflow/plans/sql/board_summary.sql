-- board_summary: DuckDB statement of the same result, over the raw tables as views.
WITH info_doc AS (
    SELECT body FROM info_feed
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    ORDER BY TRY_CAST(json_extract_string(body, '$.last_updated') AS BIGINT) DESC NULLS LAST, doc_id DESC
    LIMIT 1
), info_el AS (
    SELECT unnest(json_extract(body, '$.data.stations[*]')) AS s FROM info_doc
), status_doc AS (
    SELECT body FROM status_feed
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    ORDER BY TRY_CAST(json_extract_string(body, '$.last_updated') AS BIGINT) DESC NULLS LAST, doc_id DESC
    LIMIT 1
), status_el AS (
    SELECT unnest(json_extract(body, '$.data.stations[*]')) AS s FROM status_doc
),
info AS (SELECT json_extract_string(s, '$.station_id') AS station_id,
        json_extract_string(s, '$.name') AS name,
        json_extract_string(s, '$.short_name') AS short_name,
        TRY_CAST(json_extract_string(s, '$.capacity') AS INTEGER) AS capacity,
        TRY_CAST(json_extract_string(s, '$.lat') AS DOUBLE) AS lat,
        TRY_CAST(json_extract_string(s, '$.lon') AS DOUBLE) AS lon FROM info_el),
status AS (
    SELECT json_extract_string(s, '$.station_id') AS station_id,
        TRY_CAST(json_extract_string(s, '$.num_bikes_available') AS BIGINT) AS num_bikes_available,
        TRY_CAST(json_extract_string(s, '$.num_docks_available') AS BIGINT) AS num_docks_available,
        TRY_CAST(json_extract_string(s, '$.is_renting') AS BIGINT) AS is_renting,
        to_timestamp(TRY_CAST(json_extract_string(s, '$.last_reported') AS BIGINT)) AS last_reported
    FROM status_el
),
board AS (
    SELECT i.station_id, i.name, i.short_name, i.capacity, i.lat, i.lon,
        s.num_bikes_available, s.num_docks_available, s.is_renting, s.last_reported,
        CASE WHEN i.capacity > 10 THEN [255, 0, 0] ELSE [0, 255, 0] END AS color
    FROM info i LEFT JOIN status s ON i.station_id = s.station_id
)
SELECT count(*) AS active_stations,
    max(last_reported) FILTER (WHERE name IN ('Central Transit Plaza / Concourse Level')) AS latest_report,
    avg(lat) FILTER (WHERE name IN ('Central Transit Plaza / Concourse Level')) AS mean_lat,
    avg(lon) FILTER (WHERE name IN ('Central Transit Plaza / Concourse Level')) AS mean_lon
FROM board
