-- Each wanted departure's latest poll.
-- uses: ranked_polls
SELECT snapshot_id,
       query_date_unix, origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
       actual_departure_date, actual_departure_time, is_cancelled, lines_query_group
FROM ranked_polls
WHERE poll_rank = 0
