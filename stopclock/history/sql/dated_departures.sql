-- Every history row with its line and its planned date, whatever its time.
SELECT service_name, origin_id,
       nullif(left(split_part(service_name, ' ', 2), -1), '') AS line,
       if(regexp_full_match(planned_departure_date, '\d\d/\d\d/\d{4}'),
          try_strptime(planned_departure_date, '%d/%m/%Y'), NULL)::DATE AS planned_date
FROM departures
