-- The stops that each query group polls.
SELECT lines_query_group, origin_id,
       count(DISTINCT service_name) AS service_count,
       count(*) OVER (PARTITION BY lines_query_group) AS group_stop_count
FROM route_stops
JOIN tracked_services USING (service_name)
GROUP BY lines_query_group, origin_id
