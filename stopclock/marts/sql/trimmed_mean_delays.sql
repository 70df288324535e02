-- Mean delay per line, plain and with outliers left out in four ways.
-- uses: departures_by_lookback
SELECT lookback, line,
       avg(delay) AS mean_delay,
       avg(delay) FILTER (delay <= 60) AS mean_lte60,
       avg(delay) FILTER (delay <= 120) AS mean_lte120,
       avg(delay) FILTER (delay BETWEEN 0 AND 60) AS mean_0_to_60,
       avg(delay) FILTER (delay BETWEEN 0 AND 120) AS mean_0_to_120
FROM departures_by_lookback
WHERE ran AND line IS NOT NULL
GROUP BY ALL
