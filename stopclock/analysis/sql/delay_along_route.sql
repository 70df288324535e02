-- Mean delay at each stop of each route, and its gain over the nearest earlier stop that has one.
-- uses: service_day_departures
SELECT route_id, stop_seq, service_name, origin_id, coalesce(delay_count, 0) AS delay_count, mean_delay,
       mean_delay - lag(mean_delay IGNORE NULLS) OVER (PARTITION BY route_id ORDER BY stop_seq) AS delay_gain
FROM route_stops
LEFT JOIN (
    SELECT service_name, origin_id, count(delay) AS delay_count, avg(delay) AS mean_delay
    FROM service_day_departures
    WHERE ran
    GROUP BY ALL
) USING (service_name, origin_id)
