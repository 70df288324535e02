-- Each row once for every lookback that holds it.
-- uses: service_day_departures, lookbacks
SELECT *
FROM service_day_departures
JOIN lookbacks ON span IS NULL OR planned_at > TIMESTAMP '2025-04-03 04:30' - to_days(span)
