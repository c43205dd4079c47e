-- info_stations: DuckDB statement of the same result, over the raw tables as views.
WITH el AS (
    SELECT doc_id, unnest(json_extract(body, '$.data.stations[*]')) AS s
    FROM info_feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT doc_id, json_extract_string(s, '$.station_id') AS station_id,
        json_extract_string(s, '$.name') AS name,
        json_extract_string(s, '$.short_name') AS short_name,
        TRY_CAST(json_extract_string(s, '$.capacity') AS INTEGER) AS capacity,
        TRY_CAST(json_extract_string(s, '$.lat') AS DOUBLE) AS lat,
        TRY_CAST(json_extract_string(s, '$.lon') AS DOUBLE) AS lon
FROM el
