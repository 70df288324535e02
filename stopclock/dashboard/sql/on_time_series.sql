-- Per page, date and limit, the daily and seven-day rates on time in tenths of a percent.
-- uses: departures_by_page
SELECT line, planned_date, minutes,
       1000 * count(*) FILTER (delay <= minutes) / count(*) AS daily,
       if(count(*) OVER week = 7,
          1000 * sum(count(*) FILTER (delay <= minutes)) OVER week / nullif(sum(count(delay)) OVER week, 0),
          NULL) AS rolling
FROM (SELECT *, unnest([3, 7, 15]) AS minutes FROM departures_by_page WHERE ran AND span IS NULL)
GROUP BY line, planned_date, minutes
WINDOW week AS (PARTITION BY line, minutes ORDER BY planned_date ROWS 6 PRECEDING)
