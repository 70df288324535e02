-- How often each delay occurs.
-- uses: departures_by_lookback
SELECT lookback, delay AS delay_minutes, count(*) AS row_count
FROM departures_by_lookback
WHERE ran AND delay IS NOT NULL
GROUP BY ALL
