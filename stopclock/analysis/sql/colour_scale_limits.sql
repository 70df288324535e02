-- The 5th and 95th percentiles of the mean delays on each map.
-- uses: stop_map_by_page
SELECT lookback, line,
       count(*) AS stop_count,
       quantile_cont(mean_delay, 0.05) AS scale_min,
       quantile_cont(mean_delay, 0.95) AS scale_max
FROM stop_map_by_page
WHERE mean_delay IS NOT NULL
GROUP BY ALL
