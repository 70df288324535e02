-- Departures that were no longer listed at the stop's next poll, though still over two minutes away.
-- uses: filed_polls, timed_filed_polls
SELECT origin_id, service_name, destination_name, planned_departure_date, planned_departure_time,
       actual_at AS estimated_at, query_date_unix AS last_seen_unix, next_poll_unix
FROM (
    SELECT *
    FROM timed_filed_polls
    WHERE identified
    WINDOW departure AS (
        PARTITION BY origin_id, service_name, destination_name, planned_departure_date, planned_departure_time
    )
    QUALIFY count(DISTINCT query_date_unix) OVER departure >= 3
        AND row_number() OVER (departure ORDER BY query_date_unix DESC, snapshot_id) = 1
)
JOIN (
    SELECT *,
           lead(query_date_unix) OVER (PARTITION BY origin_id, lines_query_group ORDER BY query_date_unix)
               AS next_poll_unix
    FROM (SELECT DISTINCT origin_id, lines_query_group, query_date_unix FROM filed_polls)
) USING (origin_id, lines_query_group, query_date_unix)
WHERE ran AND actual_at > timezone('Europe/London', to_timestamp(next_poll_unix)) + INTERVAL 120 SECOND
