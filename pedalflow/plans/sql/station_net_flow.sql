-- station_net_flow: DuckDB statement of the same result, over the raw tables as views.
WITH dep AS (
    SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date, count(*) AS n FROM trip_rows
    WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2
), arr AS (
    SELECT end_station_id AS station_id, CAST(ended_at AS DATE) AS date, count(*) AS n FROM trip_rows
    WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.date, a.date) AS date,
    coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals, coalesce(a.n, 0) - coalesce(d.n, 0) AS net
FROM dep d FULL OUTER JOIN arr a ON d.station_id = a.station_id AND d.date = a.date
