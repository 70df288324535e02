-- Each raw poll row with its folder's day and query group, and whether the night jobs want it.
SELECT *,
       split_part(file_path, '/', 3) AS folder_day,
       string_split(file_path, '/')[4] AS lines_query_group,
       if(regexp_full_match(folder_day, '\d{8}'), try_strptime(folder_day, '%Y%m%d'), NULL)::DATE AS service_date,
       coalesce(planned_departure_date = strftime(service_date, '%d/%m/%Y'), false) AS on_its_day,
       service_name IS NOT NULL AND destination_name IS NOT NULL AND planned_departure_date IS NOT NULL
           AND planned_departure_time IS NOT NULL AND query_date_unix IS NOT NULL AS identified
FROM poll_snapshots
