-- One poll for each whitelisted departure of the history and the extracts.
SELECT query_date_unix, origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
       actual_departure_date, actual_departure_time, is_cancelled, lines_query_group
FROM (SELECT * FROM departures UNION ALL BY NAME SELECT * FROM daily_extracts)
SEMI JOIN route_stops USING (service_name, origin_id)
QUALIFY row_number() OVER (
    PARTITION BY origin_id, service_name, destination_name, planned_departure_date, planned_departure_time
    ORDER BY query_date_unix DESC, extract_row_id NULLS LAST, actual_departure_date NULLS LAST,
             actual_departure_time NULLS LAST, is_cancelled NULLS LAST, lines_query_group
) = 1
