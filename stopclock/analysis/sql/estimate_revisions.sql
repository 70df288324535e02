-- The stretches of polls in which a departure's estimate stood still.
-- uses: filed_polls
SELECT origin_id, service_name, destination_name, planned_departure_date, planned_departure_time, version_no,
       actual_departure_date, actual_departure_time, is_cancelled,
       min(query_date_unix) AS first_seen_unix,
       max(query_date_unix) AS last_seen_unix,
       last(next_unix ORDER BY query_date_unix) AS replaced_unix,
       count(*) AS poll_count
FROM (
    SELECT *, (sum(changed) OVER (PARTITION BY departure ORDER BY query_date_unix))::INTEGER AS version_no
    FROM (
        SELECT *,
               (estimate IS DISTINCT FROM lag(estimate) OVER polls)::INTEGER AS changed,
               lead(query_date_unix) OVER polls AS next_unix
        FROM (
            SELECT *,
                   (origin_id, service_name, destination_name, planned_departure_date, planned_departure_time) AS departure,
                   [actual_departure_date, actual_departure_time, is_cancelled] AS estimate
            FROM filed_polls
            WHERE identified
            QUALIFY row_number() OVER (PARTITION BY departure, query_date_unix ORDER BY snapshot_id) = 1
        )
        WINDOW polls AS (PARTITION BY departure ORDER BY query_date_unix)
    )
)
GROUP BY ALL
