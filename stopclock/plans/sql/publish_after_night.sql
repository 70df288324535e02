-- The figures and the axis floor of every page and lookback on the morning after the night's run.
-- uses: night_by_page, lookbacks
SELECT page, lookback, row_count, cancelled_count, last_date, mean_delay, y_min
FROM (
    SELECT pages.page, lookback,
           count(planned_at) AS row_count,
           count(*) FILTER (NOT ran) AS cancelled_count,
           max(planned_date) AS last_date,
           round_even(10 * sum(delay) FILTER (ran) / count(delay) FILTER (ran), 0) / 10 + 0 AS mean_delay
    FROM (SELECT * FROM (SELECT 'All' AS page UNION SELECT line FROM line_names), lookbacks) AS pages
    LEFT JOIN night_by_page
        ON night_by_page.page = pages.page
        AND planned_at > coalesce(TIMESTAMP '2025-04-08 04:30' - to_days(span), TIMESTAMP '-infinity')
    GROUP BY ALL
)
LEFT JOIN (
    SELECT page, lookback,
           (10 * floor(least(min(daily), min(rolling) FILTER (span IS NULL OR planned_date >= DATE '2025-04-08' - span))))
               ::INTEGER AS y_min
    FROM lookbacks, (
        SELECT page, planned_date,
               10 * count(*) FILTER (delay <= 3) / count(*) AS daily,
               if(count(*) OVER week = 7,
                  10 * sum(count(*) FILTER (delay <= 3)) OVER week / nullif(sum(count(delay)) OVER week, 0),
                  NULL) AS rolling
        FROM night_by_page
        WHERE ran
        GROUP BY page, planned_date
        WINDOW week AS (PARTITION BY page ORDER BY planned_date ROWS 6 PRECEDING)
    )
    GROUP BY page, lookback
) USING (page, lookback)
