-- Delay statistics per date.
-- uses: departures_by_lookback
SELECT lookback, planned_date,
       avg(delay) AS mean_delay,
       count(delay) AS delay_count,
       min(delay)::DOUBLE AS min_delay,
       quantile_cont(delay, 0.1) AS q10,
       quantile_cont(delay, 0.25) AS q25,
       quantile_cont(delay, 0.5) AS q50,
       quantile_cont(delay, 0.75) AS q75,
       quantile_cont(delay, 0.9) AS q90,
       max(delay)::DOUBLE AS max_delay,
       if(count(*) OVER week = 7, sum(sum(delay)) OVER week / sum(count(delay)) OVER week, NULL) AS rolling_avg_7day
FROM departures_by_lookback
WHERE ran
GROUP BY lookback, planned_date
WINDOW week AS (PARTITION BY lookback ORDER BY planned_date ROWS 6 PRECEDING)
