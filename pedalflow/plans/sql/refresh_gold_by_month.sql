-- refresh_gold_by_month: DuckDB statement of the same result, over the raw tables as views.
WITH latest AS (
    SELECT * FROM trip_rows QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY archive_month DESC,
        rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
        start_station_name DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST,
        end_station_id DESC NULLS LAST, start_lat DESC NULLS LAST, start_lng DESC NULLS LAST,
        end_lat DESC NULLS LAST, end_lng DESC NULLS LAST, member_casual DESC NULLS LAST) = 1
)
SELECT CAST(started_at AS DATE) AS date_id, member_casual, count(*) AS total_trips,
    sum(seconds)::DOUBLE / (60 * count(seconds)) AS avg_duration
FROM (SELECT *, (epoch_us(date_trunc('second', ended_at)) - epoch_us(date_trunc('second', started_at))) // 1000000 AS seconds FROM latest)
GROUP BY ALL
