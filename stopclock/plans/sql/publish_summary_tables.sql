-- The number of rows of the dashboard's headline box and route tables.
-- uses: kpi_display, route_summary_by_line, route_summary_by_service
SELECT 'headline_box' AS summary, count(*) AS row_count FROM kpi_display
UNION ALL
SELECT 'lines', count(*) FROM route_summary_by_line
UNION ALL
SELECT 'services', count(*) FROM route_summary_by_service
