-- Each cancelled departure with the wait for the next bus from its stop to its destination.
-- uses: timed_departures
WITH latest_polls AS (
    SELECT * FROM timed_departures
    WHERE hour(planned_at) >= 5
    QUALIFY query_date_unix = max(query_date_unix) OVER (
        PARTITION BY origin_id, service_name, destination_name, planned_at
    )
), outcomes AS (
    SELECT origin_id, service_name, destination_name, planned_at,
           bool_and(ran) AS ran, coalesce(max(actual_at), planned_at) AS left_at
    FROM latest_polls
    GROUP BY origin_id, service_name, destination_name, planned_at
)
SELECT missed.origin_id, missed.service_name, missed.destination_name, missed.planned_at,
       min(later.left_at) AS next_left_at,
       date_diff('minute', missed.planned_at, min(later.left_at)) AS wait_minutes
FROM outcomes AS missed
LEFT JOIN (SELECT * FROM outcomes WHERE ran) AS later
    ON later.origin_id = missed.origin_id AND later.destination_name = missed.destination_name
   AND later.planned_at::DATE = missed.planned_at::DATE AND later.left_at >= missed.planned_at
WHERE NOT missed.ran
GROUP BY missed.origin_id, missed.service_name, missed.destination_name, missed.planned_at
