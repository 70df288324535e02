-- The number of rows that fail each check, per query group.
-- uses: timed_departures
SELECT lines_query_group, check_name, row_count, failed_rows
FROM (
    SELECT lines_query_group,
           count(*) AS row_count,
           count(*) FILTER (planned_at IS NULL) AS bad_planned,
           count(*) FILTER (actual_at IS NULL) AS bad_actual,
           count(*) FILTER (hour(planned_at) < 5) AS before_service_day,
           count(*) FILTER (abs(delay) > 120) AS extreme_delay,
           count(*) FILTER (is_cancelled NOT IN ('True', 'False')) AS odd_flag,
           count(*) - count(listed) AS off_whitelist,
           count(*) - count(DISTINCT (departure, poll)) AS exact_repeat,
           count(DISTINCT (departure, poll)) - count(DISTINCT departure) AS repeated_key
    FROM (
        SELECT *,
               (origin_id, service_name, destination_name, planned_departure_date, planned_departure_time) AS departure,
               (query_date_unix, actual_departure_date, actual_departure_time, is_cancelled) AS poll
        FROM timed_departures
    )
    LEFT JOIN (SELECT DISTINCT service_name, origin_id, true AS listed FROM route_stops) USING (service_name, origin_id)
    GROUP BY lines_query_group
)
UNPIVOT (failed_rows FOR check_name IN (
    bad_planned, bad_actual, before_service_day, extreme_delay, odd_flag, off_whitelist, exact_repeat, repeated_key
))
