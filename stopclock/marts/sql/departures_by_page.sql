-- Each row of each lookback under its line, if it has one, and under the whole network.
-- uses: departures_by_lookback
SELECT * REPLACE ('All' AS line) FROM departures_by_lookback
UNION ALL
SELECT * FROM departures_by_lookback WHERE line <> 'All'
