-- The distinct whitelisted rows of the history and of the extracts' latest polls.
SELECT *
FROM (
    SELECT * FROM departures
    UNION
    SELECT query_date_unix, origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
           actual_departure_date, actual_departure_time, is_cancelled, lines_query_group
    FROM daily_extracts
    QUALIFY row_number() OVER (
        PARTITION BY origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
                     lines_query_group
        ORDER BY query_date_unix DESC, extract_row_id
    ) = 1
)
SEMI JOIN route_stops USING (service_name, origin_id)
