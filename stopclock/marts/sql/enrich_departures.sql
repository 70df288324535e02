-- The typed analysis table.
-- uses: service_day_departures
SELECT origin_id, service_name, destination_name, planned_at, actual_at, delay AS delay_minutes, planned_date,
       hour(planned_at)::INTEGER AS planned_hour, day_of_week, day_type, bucket_15, bucket_30, service, line,
       (NOT ran)::INTEGER AS cancelled
FROM service_day_departures
