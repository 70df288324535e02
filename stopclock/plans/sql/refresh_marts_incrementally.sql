-- The per-line delay mart as a full rebuild would give it.
-- uses: lookbacks, timed_history_after_delivery
SELECT lookback, line,
       count(delay) AS delay_count,
       avg(delay) AS mean_delay,
       quantile_cont(delay, 0.5) AS q50,
       quantile_cont(delay, 0.9) AS q90
FROM timed_history_after_delivery
JOIN lookbacks ON span IS NULL OR planned_at > TIMESTAMP '2025-04-05 04:30' - to_days(span)
WHERE hour(planned_at) >= 5 AND ran AND line IS NOT NULL
GROUP BY ALL
