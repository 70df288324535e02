-- Daily and seven-day mean delay over the whole history, cut to each lookback's dates.
-- uses: departures_by_page, lookbacks
SELECT lookback, line, planned_date, mean_delay, rolling_avg_7day
FROM (
    SELECT line, planned_date,
           round_even(100 * sum(delay) / count(delay), 0) / 100 + 0 AS mean_delay,
           if(count(*) OVER week = 7,
              round_even(100 * sum(sum(delay)) OVER week / sum(count(delay)) OVER week, 0) / 100 + 0,
              NULL) AS rolling_avg_7day
    FROM departures_by_page
    WHERE ran AND span IS NULL
    GROUP BY line, planned_date
    WINDOW week AS (PARTITION BY line ORDER BY planned_date ROWS 6 PRECEDING)
)
JOIN lookbacks ON span IS NULL OR planned_date >= DATE '2025-04-03' - span
