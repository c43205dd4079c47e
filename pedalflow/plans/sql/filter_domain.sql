-- filter_domain: DuckDB statement of the same result, over the raw tables as views.
SELECT min(CAST(started_at AS DATE)) AS first_date,
    max(CAST(started_at AS DATE)) AS last_date,
    CASE WHEN count(*) FILTER (WHERE member_casual IS NULL) > 0 THEN list_append(list_sort(list_distinct(list(member_casual))), NULL) ELSE list_sort(list_distinct(list(member_casual))) END AS rider_types,
    CASE WHEN count(*) FILTER (WHERE rideable_type IS NULL) > 0 THEN list_append(list_sort(list_distinct(list(rideable_type))), NULL) ELSE list_sort(list_distinct(list(rideable_type))) END AS bike_types,
    list_sort(list_distinct(list(start_station_name))) AS start_stations
FROM trip_rows
