-- Regular weekly departures on the due dates on which they were not recorded.
-- uses: timed_departures
SELECT origin_id, service_name, destination_name, due_date AS planned_date, planned_departure_time, due_days, seen_days,
       CASE WHEN NOT EXISTS (FROM timed_departures t WHERE t.planned_date = due_date
                                                      AND list_contains(query_groups, t.lines_query_group))
            THEN 'not_collected'
            WHEN NOT EXISTS (FROM timed_departures t WHERE t.planned_date = due_date
                                                      AND t.service_name = due.service_name
                                                      AND t.destination_name = due.destination_name)
            THEN 'route_absent'
            ELSE 'departure_absent'
       END AS cause
FROM (
    SELECT *, first_date + 7 * unnest(range(due_days))::INTEGER AS due_date
    FROM (
        SELECT origin_id, service_name, destination_name, planned_departure_time,
               min(planned_date) AS first_date,
               ((max(planned_date) - min(planned_date)) // 7 + 1)::INTEGER AS due_days,
               count(DISTINCT planned_date)::INTEGER AS seen_days,
               list(planned_date) AS dates,
               list(lines_query_group) AS query_groups
        FROM timed_departures
        WHERE planned_at IS NOT NULL
        GROUP BY origin_id, service_name, destination_name, planned_departure_time, isodow(planned_date)
    )
    WHERE seen_days >= 3 AND seen_days > due_days / 2
) AS due
WHERE NOT list_contains(dates, due_date)
