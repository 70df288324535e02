-- The error of earlier estimates per service and lead time.
-- uses: estimate_pairs
SELECT service_name, lead_minutes,
       count(*) AS pair_count,
       avg(final_delay - early_delay) AS mean_error,
       avg(abs(final_delay - early_delay)) AS mean_abs_error,
       count(*) FILTER (abs(final_delay - early_delay) <= 2) / count(*) AS share_within_2
FROM estimate_pairs
GROUP BY ALL
