-- The latest sighting of each wanted departure in the raw answers.
-- uses: collect_responses
SELECT query_date_unix, origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
       actual_departure_date, actual_departure_time, is_cancelled, lines_query_group
FROM collect_responses
SEMI JOIN tracked_services USING (service_name, lines_query_group)
SEMI JOIN route_stops USING (service_name, origin_id)
WHERE planned_departure_date = strftime(poll_date, '%d/%m/%Y')
  AND destination_name IS NOT NULL AND planned_departure_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY origin_id, service_name, destination_name, planned_departure_date, planned_departure_time
    ORDER BY query_date_unix DESC, response_id, list_position
) = 1
