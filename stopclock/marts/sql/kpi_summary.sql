-- The network's headline figures, with a row for an empty lookback too.
-- uses: lookbacks, kpi_by_line
SELECT * EXCLUDE (span, line) REPLACE (
           coalesce(row_count, 0) AS row_count,
           coalesce(running_count, 0) AS running_count,
           coalesce(stop_count, 0) AS stop_count,
           coalesce(cancelled_count, 0) AS cancelled_count,
           coalesce(service_name_count, 0) AS service_name_count
       )
FROM lookbacks
LEFT JOIN (SELECT * FROM kpi_by_line WHERE line = 'All') USING (lookback)
