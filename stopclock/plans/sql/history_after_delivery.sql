-- The history with each delivered day in place of the stored one.
-- uses: incoming_departures
SELECT * FROM departures ANTI JOIN daily_extracts USING (planned_departure_date)
UNION ALL
SELECT * FROM incoming_departures
