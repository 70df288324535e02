-- Every row that landed after its day closed, and each departure's latest row among the others.
-- uses: ranked_polls
SELECT snapshot_id,
       if(landed_unix >= epoch(service_date + INTERVAL 27 HOUR), 'late', 'final') AS outcome,
       service_date,
       query_date_unix, origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
       actual_departure_date, actual_departure_time, is_cancelled, lines_query_group
FROM ranked_polls
QUALIFY outcome = 'late' OR poll_rank = min(poll_rank) OVER (
    PARTITION BY outcome, origin_id, service_name, destination_name, planned_departure_date, planned_departure_time
)
