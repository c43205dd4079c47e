-- curate_trips: DuckDB statement of the same result, over the raw tables as views.
WITH filings AS (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY archive_month DESC,
        rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST, start_station_name DESC NULLS LAST,
        start_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST, start_lat DESC NULLS LAST,
        start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST, member_casual DESC NULLS LAST) AS place
    FROM trip_rows
)
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng, member_casual
FROM filings
WHERE place = 1 AND started_at IS NOT NULL AND start_station_id IS NOT NULL AND coalesce(ended_at > started_at, true)
