-- Every row of a table with its strictly read moments, its delay, its service and its line.
SELECT *,
       date_diff('minute', planned_at, actual_at) AS delay,
       planned_at::DATE AS planned_date,
       nullif(split_part(service_name, ' ', 2), '') AS service,
       nullif(left(split_part(service_name, ' ', 2), -1), '') AS line,
       is_cancelled IS DISTINCT FROM 'True' AS ran
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(planned_departure_date, '\d\d/\d\d/\d{4}')
                 AND regexp_full_match(planned_departure_time, '([01]\d|2[0-3]):[0-5]\d')
                THEN try_strptime(planned_departure_date || ' ' || planned_departure_time, '%d/%m/%Y %H:%M')
           END AS planned_at,
           CASE WHEN regexp_full_match(actual_departure_date, '\d\d/\d\d/\d{4}')
                 AND regexp_full_match(actual_departure_time, '([01]\d|2[0-3]):[0-5]\d')
                THEN try_strptime(actual_departure_date || ' ' || actual_departure_time, '%d/%m/%Y %H:%M')
           END AS actual_at
    FROM $rows
)
