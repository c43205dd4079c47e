-- filter_trips: DuckDB statement of the same result, over the raw tables as views.
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
FROM trip_rows
WHERE member_casual IN ('member', 'casual')
  AND rideable_type IN ('classic_bike', 'electric_bike', 'docked_bike')
  AND CAST(started_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
