-- The least-squares line from early to final delay, per service and lead time.
-- uses: estimate_pairs
SELECT service_name, lead_minutes,
       count(*) AS pair_count,
       round(any_value(gradient), 6) + 0 AS slope,
       round(any_value(base), 6) + 0 AS intercept,
       round(sqrt(avg((final_delay - base - gradient * early_delay) ** 2)), 6) AS rmse
FROM (
    SELECT *,
           if(min(early_delay) OVER fit = max(early_delay) OVER fit, 0, regr_slope(final_delay, early_delay) OVER fit)
               AS gradient,
           avg(final_delay) OVER fit - gradient * avg(early_delay) OVER fit AS base
    FROM estimate_pairs
    WHERE abs(early_delay) <= 120 AND abs(final_delay) <= 120
    WINDOW fit AS (PARTITION BY service_name, lead_minutes)
)
GROUP BY service_name, lead_minutes
