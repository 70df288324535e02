-- The headline figures of the morning after the night's run.
-- uses: lookbacks, timed_history_after_night
SELECT lookback,
       count(planned_at) AS row_count,
       count(*) FILTER (NOT ran) AS cancelled_count,
       count(DISTINCT origin_id) AS stop_count,
       avg(delay) FILTER (ran) AS mean_delay,
       count(*) FILTER (ran AND delay <= 5) / nullif(count(*) FILTER (ran), 0) AS share_lte5
FROM lookbacks
LEFT JOIN timed_history_after_night
    ON hour(planned_at) >= 5 AND (span IS NULL OR planned_at > TIMESTAMP '2025-04-08 04:30' - to_days(span))
GROUP BY lookback
