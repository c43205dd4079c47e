-- demand_features: DuckDB statement of the same result, over the raw tables as views.
SELECT CAST(started_at AS DATE) AS date, hour(started_at) AS hour, dayname(CAST(started_at AS DATE)) AS weekday,
    count(*) AS trips,
    CASE WHEN dayname(CAST(started_at AS DATE)) IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour(started_at) IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS rush_hour
FROM trip_rows WHERE started_at IS NOT NULL GROUP BY 1, 2, 3
