-- What the history holds of each listed or recorded pair of service and stop.
-- uses: dated_departures
SELECT service_name, origin_id,
       count(recorded) AS row_count,
       count(DISTINCT planned_date) AS day_count,
       min(planned_date) AS first_date,
       max(planned_date) AS last_date,
       CASE WHEN count(listed) = 0 THEN 'unlisted'
            WHEN row_count = 0 THEN 'never_seen'
            WHEN last_date IS NULL OR last_date < DATE '2025-03-27' THEN 'silent'
            ELSE 'active'
       END AS status
FROM (SELECT *, true AS recorded FROM dated_departures)
FULL JOIN (SELECT DISTINCT service_name, origin_id, true AS listed FROM route_stops) USING (service_name, origin_id)
GROUP BY service_name, origin_id
