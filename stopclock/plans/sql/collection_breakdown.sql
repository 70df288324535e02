-- Each compacted day's rows by hour, query group, line and service.
-- uses: kept_polls
SELECT service_date, dimension, label, count(*) AS row_count
FROM (
    SELECT service_date,
           unnest(['hour', 'group', 'line', 'service']) AS dimension,
           unnest([split_part(planned_departure_time, ':', 1), lines_query_group, padded_line, padded_service]) AS label
    FROM kept_polls
)
WHERE label IS NOT NULL
GROUP BY ALL
