-- Polls, failures and affected stops per query group and two-minute window.
-- uses: checked_responses
SELECT lines_query_group,
       120 * floor(query_date_unix / 120)::BIGINT AS window_start_unix,
       count(*) AS poll_count,
       count(reason) AS failed_polls,
       count(DISTINCT origin_id) FILTER (reason IS NOT NULL) AS failed_stops,
       coalesce(sum(length(listed)) FILTER (reason IS NULL), 0)::BIGINT AS listed_departures
FROM checked_responses
GROUP BY ALL
