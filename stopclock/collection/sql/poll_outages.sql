-- Runs of two or more failed polls. A run's responses share the number of good ones before them.
-- uses: checked_responses
SELECT first(response_id ORDER BY query_date_unix, response_id) AS first_response_id,
       origin_id, lines_query_group,
       min(query_date_unix) AS start_unix,
       max(query_date_unix) AS end_unix,
       count(*) AS failed_polls,
       last(next_unix ORDER BY query_date_unix, response_id) AS recovered_unix
FROM (
    SELECT *,
           sum((reason IS NULL)::INTEGER) OVER polls AS good_so_far,
           lead(query_date_unix) OVER polls AS next_unix
    FROM checked_responses
    WINDOW polls AS (PARTITION BY origin_id, lines_query_group ORDER BY query_date_unix, response_id)
)
WHERE reason IS NOT NULL
GROUP BY origin_id, lines_query_group, good_so_far
HAVING count(*) >= 2
