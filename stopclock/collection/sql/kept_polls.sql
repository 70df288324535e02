-- The rows that compaction keeps, with the padded labels of the collection report.
-- uses: ranked_polls
SELECT *,
       string_split(service_name, ' ')[2] AS piece,
       lpad(piece, greatest(length(piece), 3)::INTEGER, '0') AS padded_service,
       lpad(left(piece, -1), greatest(length(piece) - 1, 2)::INTEGER, '0') AS padded_line
FROM ranked_polls
WHERE poll_rank IN (0, 5, 10, 15, 20)
