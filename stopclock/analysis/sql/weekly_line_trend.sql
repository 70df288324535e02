-- The weekly league table of lines.
-- uses: service_day_departures
SELECT *,
       if(lag(week_start) OVER weeks = week_start - 7, lag(perc_lte5) OVER weeks, NULL) AS previous_perc_lte5,
       (rank() OVER (PARTITION BY week_start ORDER BY perc_lte5 DESC))::INTEGER AS week_rank
FROM (
    SELECT line, date_trunc('week', planned_date)::DATE AS week_start,
           count(*) AS row_count,
           avg(delay) AS mean_delay,
           100 * count(*) FILTER (delay <= 5) / count(*) AS perc_lte5
    FROM service_day_departures
    WHERE ran AND line IS NOT NULL
    GROUP BY ALL
)
WINDOW weeks AS (PARTITION BY line ORDER BY week_start)
