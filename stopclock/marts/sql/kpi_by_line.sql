-- Headline figures per line and for the network.
-- uses: departures_by_page
SELECT lookback, line,
       count(*) AS row_count,
       count(*) FILTER (ran) AS running_count,
       count(DISTINCT origin_id) AS stop_count,
       count(*) FILTER (NOT ran) AS cancelled_count,
       strftime(min(planned_date), '%d/%m/%Y') AS first_date,
       strftime(max(planned_date), '%d/%m/%Y') AS last_date,
       count(DISTINCT service_name) AS service_name_count,
       avg(delay) AS mean_delay_incl_cancelled,
       count(*) FILTER (delay <= 5) / count(*) AS share_lte5_incl_cancelled,
       avg(delay) FILTER (ran) AS mean_delay,
       count(*) FILTER (ran AND delay <= 5) / nullif(running_count, 0) AS share_lte5
FROM departures_by_page
GROUP BY lookback, line
