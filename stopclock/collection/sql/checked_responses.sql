-- Each distinct response with its local date, its list of departures and the first check it fails.
SELECT * EXCLUDE (answer),
       timezone('Europe/London', to_timestamp(query_date_unix))::DATE AS poll_date,
       json_extract(answer, '$.Result.Departures[*]') AS listed,
       CASE WHEN status_code IS NULL THEN 'request_failed'
            WHEN status_code <> 200 THEN 'bad_status'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(answer, '$.Result') IS DISTINCT FROM 'OBJECT' THEN 'no_result'
            WHEN json_type(answer, '$.Result.Departures') IS DISTINCT FROM 'ARRAY' THEN 'no_departures'
            WHEN json_array_length(answer, '$.Result.Departures') = 0 THEN 'empty_list'
       END AS reason
FROM (SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL) AS answer FROM api_responses)
