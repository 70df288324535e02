-- The headline box. Scaling before the one division keeps ties exact for half-even rounding.
-- uses: departures_by_page
SELECT lookback, line,
       format('{:,}', count(*)) AS count_text,
       format('{:,}', count(*) FILTER (NOT ran)) AS cancelled_text,
       round_even(10 * sum(delay) FILTER (ran) / count(delay) FILTER (ran), 0) / 10 + 0 AS mean_delay,
       round_even(100 * count(*) FILTER (ran AND delay <= 5) / nullif(count(*) FILTER (ran), 0), 0)::INTEGER AS perc_lte5,
       round_even(100 * count(*) FILTER (NOT ran) / count(*), 0)::INTEGER AS cancellation_perc
FROM departures_by_page
GROUP BY lookback, line
