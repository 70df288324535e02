-- One row for each failed poll.
-- uses: checked_responses
SELECT response_id, origin_id, query_date_unix, poll_date, lines_query_group, reason
FROM checked_responses
WHERE reason IS NOT NULL
