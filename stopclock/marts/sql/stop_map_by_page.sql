-- The map markers of each line and of the network.
-- uses: departures_by_page, registered_stops
SELECT lookback, line, origin_id, delay_count, mean_delay, latitude_mean, longitude_mean,
       list_aggregate(name_list, 'string_agg', '<br>') AS stop_names,
       coalesce(list_aggregate([ltrim(route, '0') FOR route IN list_sort(padded)], 'string_agg', ' '), '') AS routes,
       tenths
FROM (
    SELECT lookback, line, origin_id,
           count(delay) AS delay_count,
           avg(delay) AS mean_delay,
           round_even(10 * sum(delay) / count(delay), 0)::BIGINT AS tenths,
           list(DISTINCT lpad(service, greatest(length(service), 3)::INTEGER, '0')) AS padded
    FROM departures_by_page
    WHERE ran
    GROUP BY ALL
)
JOIN registered_stops USING (origin_id)
WHERE latitude_mean IS NOT NULL
