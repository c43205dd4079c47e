-- dashboard_breakdowns: DuckDB statement of the same result, over the raw tables as views.
WITH kept AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0::DOUBLE AS minutes FROM trip_rows
    WHERE member_casual IN ('member', 'casual') AND rideable_type IN ('classic_bike', 'electric_bike', 'docked_bike')
      AND CAST(started_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
), valued AS (
    SELECT 'all' AS breakdown, 'all' AS value, minutes FROM kept
    UNION ALL SELECT 'day', strftime(started_at, '%Y-%m-%d'), minutes FROM kept
    UNION ALL SELECT 'hour', CAST(hour(started_at) AS VARCHAR), minutes FROM kept
    UNION ALL SELECT 'weekday', dayname(started_at), minutes FROM kept
    UNION ALL SELECT 'start_station', start_station_name, minutes FROM kept
    UNION ALL SELECT 'rider_type', member_casual, minutes FROM kept
    UNION ALL SELECT 'bike_type', rideable_type, minutes FROM kept
)
SELECT breakdown, value, count(*) AS trips, avg(minutes) AS avg_duration_min FROM valued WHERE value IS NOT NULL GROUP BY ALL
