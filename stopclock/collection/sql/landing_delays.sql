-- How long after their poll the rows of each folder reached storage.
-- uses: filed_polls
SELECT service_date AS folder_date, lines_query_group,
       count(*) AS row_count,
       count(*) FILTER (landed_unix >= epoch(service_date + INTERVAL 27 HOUR)) AS rows_after_close,
       quantile_cont(minutes, 0.5) AS median_minutes,
       quantile_cont(minutes, 0.99) AS q99_minutes,
       max(minutes) AS max_minutes
FROM (SELECT *, floor((landed_unix - query_date_unix) / 60)::BIGINT AS minutes FROM filed_polls)
GROUP BY ALL
