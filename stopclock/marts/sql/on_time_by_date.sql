-- Percentages of departures on time per date.
-- uses: departures_by_lookback
SELECT lookback, planned_date,
       100 * count(*) FILTER (delay <= 2) / count(*) AS perc_lte2,
       100 * count(*) FILTER (delay <= 3) / count(*) AS perc_lte3,
       100 * count(*) FILTER (delay <= 5) / count(*) AS perc_lte5,
       100 * count(*) FILTER (delay <= 7) / count(*) AS perc_lte7,
       100 * count(*) FILTER (delay <= 10) / count(*) AS perc_lte10,
       100 * count(*) FILTER (delay <= 15) / count(*) AS perc_lte15,
       if(count(*) OVER week = 7, sum(count(*) FILTER (delay <= 2)) OVER week, NULL)
           / nullif(sum(count(delay)) OVER week, 0) AS rolling_lte2,
       if(count(*) OVER week = 7, sum(count(*) FILTER (delay <= 3)) OVER week, NULL)
           / nullif(sum(count(delay)) OVER week, 0) AS rolling_lte3,
       if(count(*) OVER week = 7, sum(count(*) FILTER (delay <= 5)) OVER week, NULL)
           / nullif(sum(count(delay)) OVER week, 0) AS rolling_lte5,
       if(count(*) OVER week = 7, sum(count(*) FILTER (delay <= 7)) OVER week, NULL)
           / nullif(sum(count(delay)) OVER week, 0) AS rolling_lte7,
       if(count(*) OVER week = 7, sum(count(*) FILTER (delay <= 10)) OVER week, NULL)
           / nullif(sum(count(delay)) OVER week, 0) AS rolling_lte10,
       if(count(*) OVER week = 7, sum(count(*) FILTER (delay <= 15)) OVER week, NULL)
           / nullif(sum(count(delay)) OVER week, 0) AS rolling_lte15
FROM departures_by_lookback
WHERE ran
GROUP BY lookback, planned_date
WINDOW week AS (PARTITION BY lookback ORDER BY planned_date ROWS 6 PRECEDING)
