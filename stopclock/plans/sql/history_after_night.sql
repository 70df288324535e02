-- The history once the raw polls have been compacted and added.
-- uses: ranked_polls
SELECT *
FROM (
    SELECT * FROM departures
    UNION
    SELECT query_date_unix, origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
           actual_departure_date, actual_departure_time, is_cancelled, lines_query_group
    FROM ranked_polls
    WHERE poll_rank = 0
)
SEMI JOIN route_stops USING (service_name, origin_id)
