-- Each line's runs of dates without a row, found by listing every date of the history's span.
-- uses: dated_departures
SELECT line,
       min(planned_date) AS gap_start,
       max(planned_date) AS gap_end,
       count(*)::INTEGER AS gap_days,
       (count(*) - count(recorded))::INTEGER AS network_gap_days
FROM (
    SELECT *, planned_date - (row_number() OVER (PARTITION BY line ORDER BY planned_date))::INTEGER AS gap
    FROM (
        SELECT line,
               unnest((SELECT generate_series(min(planned_date), max(planned_date), INTERVAL 1 DAY)
                       FROM dated_departures))::DATE AS planned_date
        FROM (SELECT DISTINCT line FROM dated_departures WHERE line IS NOT NULL AND planned_date IS NOT NULL)
    )
    ANTI JOIN dated_departures USING (line, planned_date)
)
LEFT JOIN (SELECT DISTINCT planned_date, true AS recorded FROM dated_departures) USING (planned_date)
GROUP BY line, gap
