-- Punctuality at the first, last and middle stops of routes.
-- uses: departures_by_page
SELECT line, stop_role,
       count(*) AS row_count,
       avg(delay) AS mean_delay,
       100 * count(*) FILTER (delay <= 5) / count(*) AS perc_lte5,
       100 * count(*) FILTER (delay <= 7) / count(*) AS perc_lte7
FROM departures_by_page
JOIN (
    SELECT service_name, origin_id,
           CASE WHEN bool_or(is_first) THEN 'first' WHEN bool_or(is_last) THEN 'last' ELSE 'middle' END AS stop_role
    FROM (
        SELECT *, stop_seq = min(stop_seq) OVER route AS is_first, stop_seq = max(stop_seq) OVER route AS is_last
        FROM route_stops
        WINDOW route AS (PARTITION BY route_id)
    )
    GROUP BY ALL
) USING (service_name, origin_id)
WHERE ran AND span IS NULL
GROUP BY ALL
