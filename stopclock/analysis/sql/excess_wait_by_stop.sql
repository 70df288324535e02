-- The planned and actual mean wait of a passenger who turns up at random.
-- uses: service_day_departures
SELECT origin_id, line,
       count(gap) FILTER (planned) AS planned_gaps,
       count(gap) FILTER (NOT planned) AS actual_gaps,
       sum(gap * gap) FILTER (planned) / (2 * sum(gap) FILTER (planned)) AS planned_wait,
       sum(gap * gap) FILTER (NOT planned) / (2 * sum(gap) FILTER (NOT planned)) AS actual_wait,
       actual_wait - planned_wait AS excess_wait
FROM (
    SELECT *,
           date_diff('minute', lag(moment) OVER (PARTITION BY origin_id, line, planned_date, planned ORDER BY moment),
                     moment)::HUGEINT AS gap
    FROM (
        SELECT origin_id, line, planned_date, true AS planned, planned_at AS moment FROM service_day_departures
        UNION
        SELECT origin_id, line, planned_date, false, actual_at FROM service_day_departures WHERE ran
    )
    WHERE line IS NOT NULL AND moment IS NOT NULL
)
GROUP BY origin_id, line
HAVING planned_gaps > 0
