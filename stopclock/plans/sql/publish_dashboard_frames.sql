-- The number of rows of each page's frames.
-- uses: lookbacks, departures_by_page, registered_stops
SELECT page, lookback, frame, row_count
FROM (
    SELECT line AS page, lookback,
           count(DISTINCT bucket_30 || day_type) FILTER (bucket_30 BETWEEN '07:00:00' AND '23:00:00') AS time_of_day,
           count(DISTINCT planned_date) AS mean_by_date,
           3 * count(DISTINCT planned_date) AS on_time,
           count(DISTINCT origin_id) FILTER (latitude_mean IS NOT NULL AND longitude_mean IS NOT NULL) AS stop_map
    FROM (
        SELECT line, unnest((SELECT list(lookback) FROM lookbacks)) AS lookback
        FROM (SELECT line FROM line_names UNION SELECT 'All')
    )
    LEFT JOIN (SELECT * FROM departures_by_page WHERE ran) USING (line, lookback)
    LEFT JOIN registered_stops USING (origin_id)
    GROUP BY line, lookback
)
UNPIVOT (row_count FOR frame IN (time_of_day, mean_by_date, on_time, stop_map))
