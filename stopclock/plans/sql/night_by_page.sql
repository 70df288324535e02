-- The rows that marts count after the night, under their line and under the whole network.
-- uses: timed_history_after_night
SELECT *, unnest(['All', nullif(line, 'All')]) AS page FROM timed_history_after_night WHERE hour(planned_at) >= 5
