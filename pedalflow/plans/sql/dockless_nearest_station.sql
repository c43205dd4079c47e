-- dockless_nearest_station: DuckDB statement of the same result, over the raw tables as views.
WITH newest AS (
    SELECT body FROM info_feed WHERE json_valid(body)
    ORDER BY TRY_CAST(json_extract_string(body, '$.last_updated') AS DOUBLE) DESC NULLS LAST, doc_id DESC LIMIT 1
), elements AS (
    SELECT unnest(CAST(json_extract(body, '$.data.stations[*]') AS JSON[])) AS s FROM newest
), stations AS (
    SELECT json_extract_string(s, '$.station_id') AS station_id, radians(CAST(json_extract(s, '$.lat') AS DOUBLE)) AS lat,
        radians(CAST(json_extract(s, '$.lon') AS DOUBLE)) AS lng
    FROM elements
), points AS (
    SELECT DISTINCT start_lat, start_lng, radians(start_lat) AS lat, radians(start_lng) AS lng FROM trip_rows
    WHERE start_station_id IS NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
), pairs AS (
    SELECT start_lat, start_lng, station_id, 2 * 6371000.0::DOUBLE * asin(sqrt(least(1.0::DOUBLE,
        pow(sin((s.lat - p.lat) / 2), 2) + cos(p.lat) * cos(s.lat) * pow(sin((s.lng - p.lng) / 2), 2)))) AS distance_m
    FROM points p, stations s WHERE s.station_id IS NOT NULL AND s.lat IS NOT NULL AND s.lng IS NOT NULL
), nearest AS (
    SELECT *, row_number() OVER (PARTITION BY start_lat, start_lng ORDER BY distance_m, station_id) AS place FROM pairs
)
SELECT t.ride_id, t.started_at, t.start_lat, t.start_lng, n.station_id, n.distance_m
FROM trip_rows t JOIN nearest n USING (start_lat, start_lng) WHERE t.start_station_id IS NULL AND n.place = 1
