-- Each compacted day's summary and breakdowns as a message.
-- uses: collection_summary, collection_breakdown
SELECT service_date,
       'Data collection on ' || strftime(service_date, '%d/%m/%Y') AS subject,
       format('{} rows kept, of {} service names, {} services, {} lines and {} stops.',
              row_count, service_names, services, line_count, stops) || sections AS body
FROM collection_summary
JOIN (
    SELECT service_date, string_agg(E'\n\nRows by ' || dimension || entries, '' ORDER BY dimension) AS sections
    FROM (
        SELECT service_date, dimension, string_agg(E'\n  ' || label || ': ' || row_count, '' ORDER BY label) AS entries
        FROM collection_breakdown
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (service_date)
