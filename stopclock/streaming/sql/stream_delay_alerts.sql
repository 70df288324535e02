-- The first poll that showed a departure cancelled, and the first that showed it over 15 minutes late.
-- uses: timed_filed_polls
SELECT origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
       if(ran, 'delayed', 'cancelled') AS alert_kind, query_date_unix AS first_seen_unix, delay AS delay_minutes
FROM timed_filed_polls
SEMI JOIN tracked_services USING (service_name)
WHERE identified AND (NOT ran OR delay > 15)
QUALIFY row_number() OVER (
    PARTITION BY ran, origin_id, service_name, destination_name, planned_departure_date, planned_departure_time
    ORDER BY query_date_unix, snapshot_id
) = 1
