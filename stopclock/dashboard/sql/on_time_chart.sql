-- The on-time series, cut to each lookback's dates.
-- uses: on_time_series, lookbacks
SELECT lookback, line, planned_date, minutes || ' mins' AS series,
       if(span IS NOT NULL OR minutes = 7, round_even(daily, 0) / 10, NULL) AS daily_perc,
       round_even(rolling, 0) / 10 AS rolling_perc
FROM on_time_series
JOIN lookbacks ON span IS NULL OR planned_date >= DATE '2025-04-03' - span
