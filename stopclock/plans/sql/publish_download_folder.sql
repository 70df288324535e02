-- What merging the extracts into the history does to each file of the download folder.
-- uses: upsert_departures, build_stop_details
WITH polled AS (
    SELECT timezone('Europe/London', to_timestamp(query_date_unix)) AS polled_at, merge_action
    FROM (
        SELECT query_date_unix, merge_action FROM upsert_departures
        UNION ALL
        SELECT query_date_unix, NULL FROM departures
    )
), months AS (
    SELECT strftime(polled_at, 'monthlyData_%Y_%m.csv.bz2') AS file_name,
           count(*) FILTER (merge_action IS NULL) AS rows_before,
           count(*) FILTER (merge_action = 'kept') AS rows_kept,
           count(merge_action) AS row_count,
           strftime(max(polled_at) FILTER (merge_action IS NOT NULL), '%Y-%m-%d %H:%M:%S') AS last_query_date
    FROM polled
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN rows_before = 0 THEN 'added'
            WHEN row_count = 0 THEN 'removed'
            WHEN rows_kept = rows_before AND rows_kept = row_count THEN 'unchanged'
            ELSE 'rewritten'
       END AS action,
       rows_before, row_count, last_query_date
FROM months
UNION ALL
SELECT 'StopDetails.csv', 'unchanged', count(*), count(*), NULL FROM build_stop_details
