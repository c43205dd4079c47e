-- dim_station: DuckDB statement of the same result, over the raw tables as views.
WITH ends AS (
    SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat, start_lng AS lng FROM trip_rows
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng FROM trip_rows
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id
        ORDER BY station_name DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST) AS rn
    FROM ends WHERE station_id IS NOT NULL
)
SELECT station_id, station_name, lat, lng FROM ranked WHERE rn = 1
