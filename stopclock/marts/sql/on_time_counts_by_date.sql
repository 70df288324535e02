-- The daily counts behind the on-time percentages.
-- uses: departures_by_lookback
SELECT lookback, planned_date,
       count(*) AS row_count,
       count(delay) AS delay_count,
       coalesce(sum(delay), 0)::BIGINT AS delay_sum,
       count(*) FILTER (delay <= 2) AS count_lte2,
       count(*) FILTER (delay <= 3) AS count_lte3,
       count(*) FILTER (delay <= 5) AS count_lte5,
       count(*) FILTER (delay <= 7) AS count_lte7,
       count(*) FILTER (delay <= 10) AS count_lte10,
       count(*) FILTER (delay <= 15) AS count_lte15
FROM departures_by_lookback
WHERE ran
GROUP BY ALL
