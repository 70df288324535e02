-- The compacted days.
-- uses: kept_polls
SELECT snapshot_id, service_date, query_date_unix, origin_id, service_name, destination_name,
       sys_planned_departure_date, sys_actual_departure_date, transport_mode, occupancy_status,
       planned_departure_date, planned_departure_time, actual_departure_date, actual_departure_time, is_cancelled,
       lines_query_group
FROM kept_polls
