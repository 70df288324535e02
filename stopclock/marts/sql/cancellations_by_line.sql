-- Cancelled and running departures per line.
-- uses: departures_by_lookback
SELECT lookback, line,
       if(bool_or(NOT ran), count(delay) FILTER (NOT ran), NULL) AS count_true,
       if(bool_or(ran), count(delay) FILTER (ran), NULL) AS count_false,
       round_even(1000 * count_true / nullif(count_true + count_false, 0), 0) / 10 AS cancellation_percentage
FROM departures_by_lookback
WHERE is_cancelled IN ('True', 'False') AND line IS NOT NULL
GROUP BY lookback, line
