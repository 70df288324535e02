-- Delay and punctuality per line and planned half hour.
-- uses: service_day_departures
SELECT line, time_bucket(INTERVAL 30 MINUTE, planned_at) AS window_start,
       count(*) AS row_count,
       count(delay) AS delay_count,
       avg(delay) AS mean_delay,
       count(*) FILTER (delay <= 2) AS count_lte2,
       count(*) FILTER (delay <= 3) AS count_lte3,
       count(*) FILTER (delay <= 5) AS count_lte5,
       count(*) FILTER (delay <= 7) AS count_lte7,
       count(*) FILTER (delay <= 10) AS count_lte10,
       count(*) FILTER (delay <= 15) AS count_lte15
FROM service_day_departures
WHERE ran AND line IS NOT NULL
GROUP BY ALL
