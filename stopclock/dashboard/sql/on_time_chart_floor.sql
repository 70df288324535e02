-- The lower end of each on-time chart's axis.
-- uses: on_time_series, lookbacks
SELECT lookback, line, (10 * floor(least(lowest_daily, lowest_shown) / 100))::INTEGER AS y_min
FROM (
    SELECT line, min(daily) AS lowest_daily, unnest((SELECT list(lookback) FROM lookbacks)) AS lookback
    FROM on_time_series
    GROUP BY line
)
LEFT JOIN (
    SELECT line, lookback, min(rolling) AS lowest_shown
    FROM on_time_series
    JOIN lookbacks ON span IS NULL OR planned_date >= DATE '2025-04-03' - span
    GROUP BY ALL
) USING (line, lookback)
