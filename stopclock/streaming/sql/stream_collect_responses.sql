-- The snapshot rows and the failed polls together.
-- uses: collect_responses, collect_poll_errors
SELECT response_id, list_position, 'snapshot' AS outcome, * EXCLUDE (response_id, list_position) FROM collect_responses
UNION ALL BY NAME
SELECT -1 AS list_position, 'error' AS outcome, * EXCLUDE (reason) FROM collect_poll_errors
