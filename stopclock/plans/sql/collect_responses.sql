-- One row for each departure that a good response lists.
-- uses: checked_responses
SELECT response_id, list_position, poll_date, lines_query_group, query_date_unix, origin_id,
       element ->> 'ServiceName' AS service_name,
       element ->> 'DestinationName' AS destination_name,
       element ->> 'SysPlannedDepartureDate' AS sys_planned_departure_date,
       element ->> 'SysActualDepartureDate' AS sys_actual_departure_date,
       element ->> 'TransportMode' AS transport_mode,
       element ->> 'OccupancyStatus' AS occupancy_status,
       element ->> 'PlannedDepartureDate' AS planned_departure_date,
       element ->> 'PlannedDepartureTime' AS planned_departure_time,
       element ->> 'ActualDepartureDate' AS actual_departure_date,
       element ->> 'ActualDepartureTime' AS actual_departure_time,
       CASE element ->> 'IsCancelled' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS is_cancelled
FROM (
    SELECT *, unnest(listed) AS element, (generate_subscripts(listed, 1) - 1)::INTEGER AS list_position
    FROM checked_responses
    WHERE reason IS NULL
)
