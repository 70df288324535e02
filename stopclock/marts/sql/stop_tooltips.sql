-- The hover text of the network's map markers.
-- uses: stop_map_by_page
SELECT lookback, origin_id,
       '<b>Stop Name(s):</b> ' || stop_names || '<br><b>Routes:</b> ' || routes
           || '<br><b>Departures Recorded:</b> ' || delay_count
           || '<br><b>Average Delay:</b> ' || (tenths * 0.1) || ' minutes' AS tooltip_text
FROM stop_map_by_page
WHERE line = 'All'
