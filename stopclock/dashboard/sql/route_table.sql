-- The route figures with a column for each lookback.
-- uses: route_figures
SELECT line, service,
       max(mean_delay) FILTER (lookback = 'OneWeek') AS mean_one_week,
       max(mean_delay) FILTER (lookback = 'TwoWeeks') AS mean_two_weeks,
       max(mean_delay) FILTER (lookback = 'FourWeeks') AS mean_four_weeks,
       max(mean_delay) FILTER (lookback = 'TwelveWeeks') AS mean_twelve_weeks,
       max(mean_delay) FILTER (lookback = 'SinceRecordsBegan') AS mean_since_records_began,
       max(delays) FILTER (lookback = 'OneWeek') AS count_one_week,
       max(delays) FILTER (lookback = 'TwoWeeks') AS count_two_weeks,
       max(delays) FILTER (lookback = 'FourWeeks') AS count_four_weeks,
       max(delays) FILTER (lookback = 'TwelveWeeks') AS count_twelve_weeks,
       max(delays) FILTER (lookback = 'SinceRecordsBegan') AS count_since_records_began,
       coalesce(max(on_time) FILTER (lookback = 'OneWeek'), 0) AS perc_lte5_one_week,
       coalesce(max(on_time) FILTER (lookback = 'TwoWeeks'), 0) AS perc_lte5_two_weeks,
       coalesce(max(on_time) FILTER (lookback = 'FourWeeks'), 0) AS perc_lte5_four_weeks,
       coalesce(max(on_time) FILTER (lookback = 'TwelveWeeks'), 0) AS perc_lte5_twelve_weeks,
       coalesce(max(on_time) FILTER (lookback = 'SinceRecordsBegan'), 0) AS perc_lte5_since_records_began,
       coalesce(max(cancelled) FILTER (lookback = 'OneWeek'), 0) AS cancel_perc_one_week,
       coalesce(max(cancelled) FILTER (lookback = 'TwoWeeks'), 0) AS cancel_perc_two_weeks,
       coalesce(max(cancelled) FILTER (lookback = 'FourWeeks'), 0) AS cancel_perc_four_weeks,
       coalesce(max(cancelled) FILTER (lookback = 'TwelveWeeks'), 0) AS cancel_perc_twelve_weeks
FROM route_figures
GROUP BY line, service
