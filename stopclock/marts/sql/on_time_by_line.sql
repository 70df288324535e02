-- Percentages of departures on time per line.
-- uses: departures_by_lookback
SELECT lookback, line,
       100 * count(*) FILTER (delay <= 2) / count(*) AS perc_lte2,
       100 * count(*) FILTER (delay <= 3) / count(*) AS perc_lte3,
       100 * count(*) FILTER (delay <= 5) / count(*) AS perc_lte5,
       100 * count(*) FILTER (delay <= 7) / count(*) AS perc_lte7,
       100 * count(*) FILTER (delay <= 10) / count(*) AS perc_lte10,
       100 * count(*) FILTER (delay <= 15) / count(*) AS perc_lte15
FROM departures_by_lookback
WHERE ran AND line IS NOT NULL
GROUP BY lookback, line
