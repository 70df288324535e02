-- Headline figures of each compacted day.
-- uses: kept_polls
SELECT service_date,
       count(*) AS row_count,
       count(DISTINCT service_name) AS service_names,
       count(DISTINCT padded_service) AS services,
       count(DISTINCT padded_line) AS line_count,
       count(DISTINCT origin_id) AS stops
FROM kept_polls
GROUP BY ALL
