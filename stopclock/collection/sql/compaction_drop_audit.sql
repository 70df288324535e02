-- The fate of every raw poll row, counted per folder.
-- uses: filed_polls, ranked_polls
SELECT folder_day, coalesce(lines_query_group, '') AS lines_query_group, fate, count(*) AS row_count
FROM (
    SELECT folder_day, lines_query_group,
           CASE WHEN tracked IS NULL THEN 'unwanted_service'
                WHEN NOT on_its_day THEN 'other_day'
                WHEN NOT identified THEN 'null_key'
                WHEN poll_rank NOT IN (0, 5, 10, 15, 20) THEN 'thinned'
                WHEN poll_rank > 0 THEN 'earlier_poll'
                WHEN listed IS NULL THEN 'off_whitelist'
                ELSE 'history'
           END AS fate
    FROM filed_polls
    LEFT JOIN (SELECT *, true AS tracked FROM tracked_services) USING (service_name, lines_query_group)
    LEFT JOIN (SELECT snapshot_id, poll_rank FROM ranked_polls) USING (snapshot_id)
    LEFT JOIN (SELECT DISTINCT service_name, origin_id, true AS listed FROM route_stops) USING (service_name, origin_id)
)
GROUP BY ALL
