-- Delay statistics per day of the week.
-- uses: departures_by_lookback
SELECT lookback, day_of_week,
       avg(delay) AS mean_delay,
       count(delay) AS delay_count,
       min(delay)::DOUBLE AS min_delay,
       quantile_cont(delay, 0.1) AS q10,
       quantile_cont(delay, 0.25) AS q25,
       quantile_cont(delay, 0.5) AS q50,
       quantile_cont(delay, 0.75) AS q75,
       quantile_cont(delay, 0.9) AS q90,
       max(delay)::DOUBLE AS max_delay
FROM departures_by_lookback
WHERE ran
GROUP BY lookback, day_of_week
