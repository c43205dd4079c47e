-- dim_station_versions: DuckDB statement of the same result, over the raw tables as views.
WITH valid AS (
    SELECT doc_id, CAST(body->>'$.last_updated' AS BIGINT) AS listed_at, body FROM info_feed
    WHERE json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY' AND body->>'$.last_updated' IS NOT NULL
), docs AS (
    SELECT *, row_number() OVER (ORDER BY listed_at) AS n, lead(listed_at) OVER (ORDER BY listed_at) AS next_at
    FROM (SELECT listed_at, arg_max(body, doc_id) AS body FROM valid GROUP BY listed_at)
), listed AS (
    SELECT n, listed_at, next_at, unnest(CAST(json_extract(body, '$.data.stations') AS JSON[])) AS s FROM docs
), typed AS (
    SELECT n, listed_at, next_at, s->>'$.station_id' AS station_id, s->>'$.name' AS name, TRY_CAST(s->>'$.capacity' AS INTEGER) AS capacity,
        TRY_CAST(s->>'$.lat' AS DOUBLE) AS lat, TRY_CAST(s->>'$.lon' AS DOUBLE) AS lon
    FROM listed
), best AS (
    SELECT * FROM typed WHERE station_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY station_id, n
        ORDER BY name DESC NULLS LAST, capacity DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY station_id, name, capacity, lat, lon ORDER BY n) AS run FROM best
)
SELECT station_id, name, capacity, lat, lon, to_timestamp(min(listed_at)) AS valid_from, to_timestamp(arg_max(struct_pack(t := next_at), n).t) AS valid_to
FROM runs GROUP BY station_id, name, capacity, lat, lon, run
