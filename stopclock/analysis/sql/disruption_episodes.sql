-- Runs of days on which a line's median delay was at least three minutes above its usual one.
-- uses: service_day_departures
SELECT line,
       min(planned_date) AS first_date,
       max(planned_date) AS last_date,
       count(*) AS delay_count,
       avg(delay) AS mean_delay,
       usual_delay
FROM (
    SELECT *, planned_date - (dense_rank() OVER (PARTITION BY line ORDER BY planned_date))::INTEGER AS episode
    FROM (
        SELECT line, planned_date, delay, median(delay) OVER (PARTITION BY line) AS usual_delay
        FROM service_day_departures
        WHERE ran AND line IS NOT NULL AND delay IS NOT NULL
        QUALIFY median(delay) OVER (PARTITION BY line, planned_date) >= usual_delay + 3
    )
)
GROUP BY line, usual_delay, episode
