-- Mean delay per daytime half hour.
-- uses: departures_by_page
SELECT lookback, line, bucket_30 AS time_bucket, day_type,
       round_even(100 * sum(delay) / count(delay), 0) / 100 + 0 AS mean_delay
FROM departures_by_page
WHERE ran AND bucket_30 BETWEEN '07:00:00' AND '23:00:00'
GROUP BY ALL
