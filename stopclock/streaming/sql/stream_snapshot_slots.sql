-- The polls that compaction keeps, with their ranks.
-- uses: kept_polls
SELECT snapshot_id, poll_rank,
       query_date_unix, origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
       actual_departure_date, actual_departure_time, is_cancelled, lines_query_group
FROM kept_polls
