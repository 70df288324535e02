-- The rows that marts count, with their calendar columns.
-- uses: timed_departures
SELECT *,
       (isodow(planned_at) - 1)::INTEGER AS day_of_week,
       if(isodow(planned_at) > 5, 'Weekend', 'Weekday') AS day_type,
       strftime(time_bucket(INTERVAL 15 MINUTE, planned_at), '%H:%M:%S') AS bucket_15,
       strftime(time_bucket(INTERVAL 30 MINUTE, planned_at), '%H:%M:%S') AS bucket_30
FROM timed_departures
WHERE hour(planned_at) >= 5
