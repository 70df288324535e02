-- The route table of the tracked services.
-- uses: route_table
SELECT service, left(service, -1) AS line, * EXCLUDE (service, line)
FROM route_table
WHERE service IN (SELECT split_part(service_name, ' ', 2) FROM tracked_services)
