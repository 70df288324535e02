-- Every history row as it stands in its month's download.
SELECT strftime(polled_at, '%Y_%m') AS file_month,
       strftime(polled_at, '%Y-%m-%d %H:%M:%S') AS query_date,
       origin_id,
       nullif(service_name, '') AS service_name,
       nullif(destination_name, '') AS destination_name,
       nullif(planned_departure_date, '') AS planned_departure_date,
       nullif(planned_departure_time, '') AS planned_departure_time,
       nullif(actual_departure_date, '') AS actual_departure_date,
       nullif(actual_departure_time, '') AS actual_departure_time,
       nullif(is_cancelled, '') AS is_cancelled
FROM (SELECT *, timezone('Europe/London', to_timestamp(query_date_unix)) AS polled_at FROM departures)
