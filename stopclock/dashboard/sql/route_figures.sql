-- The route table's four figures per lookback, for each line and for each service.
-- uses: departures_by_lookback
SELECT line, service, lookback,
       round_even(10 * sum(delay) FILTER (ran) / count(delay) FILTER (ran), 0) / 10 + 0 AS mean_delay,
       if(bool_or(ran), count(delay), NULL) AS delays,
       round_even(100 * count(*) FILTER (ran AND delay <= 5) / nullif(count(*) FILTER (ran), 0), 0)::INTEGER AS on_time,
       if(bool_or(is_cancelled = 'False'),
          round_even(round_even(1000 * count(delay) FILTER (NOT ran)
                                / nullif(count(delay) FILTER (is_cancelled IN ('True', 'False')), 0), 0) / 10, 0),
          0)::INTEGER AS cancelled
FROM departures_by_lookback
GROUP BY GROUPING SETS ((line, lookback), (service, lookback))
