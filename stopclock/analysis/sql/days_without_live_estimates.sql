-- Service days with at least seven delays, all of them 0.
-- uses: service_day_departures
SELECT service_name, planned_date, delay_count,
       sum(delay_sum) OVER service / sum(delay_count) OVER service AS mean_delay_all,
       sum(delay_sum) FILTER (NOT flat) OVER service / sum(delay_count) FILTER (NOT flat) OVER service
           AS mean_delay_live
FROM (
    SELECT service_name, planned_date,
           count(*) AS delay_count,
           sum(delay) AS delay_sum,
           count(*) >= 7 AND bool_and(delay = 0) AS flat
    FROM service_day_departures
    WHERE ran AND delay IS NOT NULL
    GROUP BY ALL
)
WINDOW service AS (PARTITION BY service_name)
QUALIFY flat
