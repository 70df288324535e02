-- Each planned date's totals in the folded history.
-- uses: timed_folded_history
SELECT planned_departure_date,
       count(*) AS departure_count,
       count(*) FILTER (NOT ran) AS cancelled_count,
       coalesce(sum(delay) FILTER (ran), 0)::BIGINT AS delay_sum,
       max(query_date_unix) AS latest_poll_unix
FROM timed_folded_history
GROUP BY ALL
