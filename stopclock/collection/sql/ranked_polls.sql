-- The wanted poll rows, numbered per departure from its latest back.
-- uses: filed_polls
SELECT *,
       (row_number() OVER (
           PARTITION BY origin_id, service_name, destination_name, planned_departure_date, planned_departure_time
           ORDER BY query_date_unix DESC, snapshot_id
       ) - 1)::INTEGER AS poll_rank
FROM filed_polls
SEMI JOIN tracked_services USING (service_name, lines_query_group)
WHERE on_its_day AND identified
