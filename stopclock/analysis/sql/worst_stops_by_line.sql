-- The ten well-observed stops with the highest mean delay on each page.
-- uses: departures_by_page
SELECT lookback, line,
       (row_number() OVER (PARTITION BY lookback, line ORDER BY mean_delay DESC, origin_id))::INTEGER AS stop_rank,
       origin_id, delay_count, mean_delay, line_mean_delay
FROM (
    SELECT lookback, line, origin_id,
           count(delay) AS delay_count,
           sum(delay) / count(delay) AS mean_delay,
           sum(sum(delay)) OVER page / sum(count(delay)) OVER page AS line_mean_delay
    FROM departures_by_page
    WHERE ran
    GROUP BY lookback, line, origin_id
    WINDOW page AS (PARTITION BY lookback, line)
)
WHERE delay_count >= 20
QUALIFY stop_rank <= 10
