-- duration_histogram: DuckDB statement of the same result, over the raw tables as views.
WITH d AS (
    SELECT date_diff('microsecond', started_at, ended_at) / 60000000.0 AS d FROM trip_rows WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
), b AS (SELECT min(d) AS lo, (max(d) - min(d)) / 50.0 AS width FROM d),
binned AS (
    SELECT CAST(CASE WHEN width = 0 THEN 1 ELSE least(floor((d - lo) / width) + 1, 50) END AS INTEGER) AS bin, lo, width
    FROM d, b
)
SELECT bin, lo + (bin - 1) * width AS bin_start, lo + (bin - 1) * width + width AS bin_end, count(*) AS trips
FROM binned GROUP BY bin, lo, width
